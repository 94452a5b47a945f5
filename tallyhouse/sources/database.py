"""Warehouse tables in a relational database, accessed through JDBC.

Spark commits each partition of a JDBC write separately. A failed job would leave a partial write,
and a task retried after committing would insert duplicates. Rows are therefore written to a staging
table, validated by row count, and moved to the target table in a single transaction.

Timestamps are read and written as strings, because Spark would otherwise convert them through the
JVM time zone. The target table stores them as native timestamps.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import TIMESTAMP_NTZ
from tallyhouse.scratch import create_scratch_dir, get_shared_folder, staged
from tallyhouse.session import is_local_mode, create_small_dataframe

_MAX_WRITE_ATTEMPTS = 3
_TIMESTAMP_TO_STRING_SQL = "CAST({0} AS VARCHAR(32)) AS {0}"
_STRING_TO_TIMESTAMP_SQL = "CAST(CAST({0} AS VARCHAR(32)) AS TIMESTAMP)"
_TRUNCATE_TO_SECOND_SQL = "SUBSTR(CAST({0} AS VARCHAR(32)), 1, 19)"


@dataclass(frozen=True)
class Database:
    """Database connection settings.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``.
    ``connections`` limits how many tasks read or write a table concurrently. ``column_names`` maps
    DataFrame column names to database column names where an existing schema differs. Set
    ``generates_ids`` if the dimension tables generate their surrogate keys, e.g. as identity columns.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)
    generates_ids: bool = False

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {
            "url": self.url,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty Derby database in the scratch directory for local testing.

    Derby ships with Spark and needs no server, but only the process that opened it can access it.
    """
    if not is_local_mode(spark) or not get_shared_folder(spark).path.startswith(
        "file:"
    ):
        raise RuntimeError(
            "an embedded database needs local mode and a local disk; name another"
        )
    db_dir = create_scratch_dir(spark, "database").removeprefix("file:")
    java_system = getattr(spark._jvm, "java.lang.System")
    java_system.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    return Database(f"jdbc:derby:{db_dir}/warehouse;create=true")


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push a query down to the database, in its native SQL dialect, and return the result."""
    return _jdbc_reader(spark, database).option("query", query).load()


def _jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    return spark.read.format("jdbc").options(**database.options())


class DatabaseTable:
    """A JDBC table. Reads are range-partitioned on the numeric column ``split_by``.

    The database populates the ``generated_id`` column; input values only set the insert order.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        split_by: str,
        generated_id: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.split_by = split_by
        self.generated_id = generated_id
        self._times = [
            column.name for column in schema if column.dataType == TIMESTAMP_NTZ
        ]

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. The result is empty if the table does not exist."""
        if not self._exists(self.name):
            return create_small_dataframe(self.spark, [], self.schema)
        column_mapping = self._stored_names()
        partition_column = self._quoted(column_mapping[self.split_by])
        lower_bound, upper_bound = self._numbers(
            f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {self.name}"
        )
        reader = _jdbc_reader(self.spark, self.database).options(
            dbtable=f"(SELECT {self._columns(_TIMESTAMP_TO_STRING_SQL)} FROM {self.name}) stored_rows",
            partitionColumn=column_mapping[self.split_by],
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )
        return reader.load().select(
            *[
                F.col(column_mapping[col.name]).cast(col.dataType).alias(col.name)
                for col in self.schema
            ]
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._exists(self.name):
            if self.generated_id:
                raise LookupError(
                    f"{self.name} must exist for the database to generate its ids"
                )
            self._write(create_small_dataframe(self.spark, [], self.schema), self.name)

    def append(self, df: DataFrame) -> int:
        """Atomically append ``df`` and return the number of rows written."""
        return self._store(df, keep_stored=True)

    def replace(self, df: DataFrame) -> int:
        """Atomically overwrite the table with ``df`` and return the number of rows written."""
        return self._store(df, keep_stored=False)

    def amend(self, delete_keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete the rows matching ``delete_keys`` and insert ``df``."""
        self.replace(
            lookup(
                self.read(), delete_keys, delete_keys.columns, "left_anti"
            ).unionByName(df)
        )

    def _store(self, df: DataFrame, keep_stored: bool) -> int:
        # Stage the input to get a stable row count and finish any read of this table before writing.
        with staged(df.select(*self.schema.names).to(self.schema)) as staged_df:
            row_count = staged_df.count()
            if keep_stored and not row_count:
                return 0
            string_casts = {name: F.col(name).cast("string") for name in self._times}
            output_df = staged_df.withColumns(string_casts).repartition(
                self.database.connections
            )
            for _ in range(_MAX_WRITE_ATTEMPTS):
                with self._work_table() as staging_table:
                    self._write(output_df, staging_table)
                    if self._numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                        row_count
                    ]:
                        self._check_clock_times(staging_table)
                        self._execute(*self._handover(staging_table, keep_stored))
                        return row_count
        raise RuntimeError(
            f"repeated tasks kept doubling rows on their way to {self.name}"
        )

    def _check_clock_times(self, staging_table: str) -> None:
        """Raise if a timestamp would not round-trip, as can happen in a daylight saving gap."""
        for name in self._times:
            column = self._quoted(self._stored_names()[name])
            original_sql, round_trip_sql = map(
                _TRUNCATE_TO_SECOND_SQL.format,
                (column, _STRING_TO_TIMESTAMP_SQL.format(column)),
            )
            (mismatch_count,) = self._numbers(
                f"SELECT COUNT(*) FROM {staging_table} WHERE {original_sql} <> {round_trip_sql}"
            )
            if mismatch_count:
                raise ValueError(
                    f"the database would shift {mismatch_count} values of {self.name}.{name}, so nothing"
                    " was stored; run it in a time zone without daylight saving, such as UTC"
                )

    def _handover(self, staging_table: str, keep_stored: bool) -> list[str]:
        """Return the SQL statements that move rows from the staging table into this table."""
        if not self._exists(self.name) and not self._times and not self.generated_id:
            source = self._identifier(staging_table)
            target = self._identifier(self.name)
            return [self._dialect().renameTable(source, target)]
        self.create()
        select_sql = f"SELECT {self._columns(_STRING_TO_TIMESTAMP_SQL, but=self.generated_id)} FROM {staging_table}"
        if self.generated_id:
            select_sql += (
                f" ORDER BY {self._quoted(self._stored_names()[self.generated_id])}"
            )
        insert_sql = f"INSERT INTO {self.name} ({self._columns(but=self.generated_id)}) {select_sql}"
        return [insert_sql] if keep_stored else [f"DELETE FROM {self.name}", insert_sql]

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.toDF(*self._stored_names().values()).write.format("jdbc")
        writer.options(**self.database.options(), dbtable=table).save()

    @contextmanager
    def _work_table(self) -> Iterator[str]:
        name = f"{self.name}_work_{uuid.uuid4().hex[:12]}"
        try:
            yield name
        finally:
            if self._exists(name):
                self._execute(f"DROP TABLE {name}")

    def _stored_names(self) -> dict[str, str]:
        """Map DataFrame column names to database column names, using the database's casing."""
        column_mapping = {
            name: self.database.column_names.get(name, name)
            for name in self.schema.names
        }
        if not self._exists(self.name):
            return column_mapping
        db_columns = (
            _jdbc_reader(self.spark, self.database)
            .option("dbtable", self.name)
            .load()
            .columns
        )
        names_by_lowercase = {name.lower(): name for name in db_columns}
        return {
            name: names_by_lowercase.get(db_name.lower(), db_name)
            for name, db_name in column_mapping.items()
        }

    def _columns(self, timestamp_template: str = "{0}", but: str | None = None) -> str:
        """Build a SQL column list excluding ``but``, applying the template to timestamp columns."""
        return ", ".join(
            (timestamp_template if name in self._times else "{0}").format(
                self._quoted(db_name)
            )
            for name, db_name in self._stored_names().items()
            if name != but
        )

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            name = _normalize_table_name(connection, table)
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            return result.next()

    def _identifier(self, table: str) -> Any:
        identifier_class = getattr(
            self.spark._jvm, "org.apache.spark.sql.connector.catalog.Identifier"
        )
        empty_namespace = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.String, 0
        )
        with self._connection() as connection:
            return identifier_class.of(
                empty_namespace, _normalize_table_name(connection, table)
            )

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a connection with Spark's connection factory. Roll back uncommitted work on exit."""
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        settings = jvm.PythonUtils.toScalaMap(
            self.database.options() | {"dbtable": self.name}
        )
        connection = (
            self._dialect().createConnectionFactory(options_class(settings)).apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _dialect(self) -> Any:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.database.url)

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)


def _normalize_table_name(connection: Any, table: str) -> str:
    """Uppercase a table name if the database stores unquoted identifiers in uppercase."""
    return (
        table.upper()
        if connection.getMetaData().storesUpperCaseIdentifiers()
        else table
    )
