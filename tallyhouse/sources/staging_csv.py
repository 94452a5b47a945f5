"""CSV staging between the cleaning and loading steps, configured so that values round-trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    # Escape quotes by doubling them, so backslashes are treated as literal characters.
    "escape": '"',
    # By default, the reader treats a NUL before a quote as an escape character and drops it.
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator prevents carriage returns in values from being parsed as line endings.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Values may contain newlines, so files are not splittable. Cap their size to balance read tasks.
ROWS_PER_FILE = 1_000_000


def write_staging_csv(lines: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, replacing earlier output only on success."""
    with Folder(lines.sparkSession, path).publication() as temp_folder:
        lines.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            temp_folder.path
        )


def read_staging_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged CSV files. Empty strings become null; an invalid header or record fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    current_path = Folder(spark, path).current().path
    return reader.csv(
        current_path, multiLine=True, mode="FAILFAST", enforceSchema=False
    )


def read_staging_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the staged CSV files."""
    current_path = Folder(spark, path).current().path
    return spark.read.options(**_CSV_OPTIONS).csv(current_path).columns
