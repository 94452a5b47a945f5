"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "score predicted fingerprint component_id id_key text_key document added kept spans ranges ids"
    " n_tokens row piece start length offset count lang_pred item_id a.b"
).split()


def generate_words(
    seed: int, count: int, syllables: str = "ba ke di mo lu ne ra si to wu"
) -> list[str]:
    """Generate words from random syllables. Short words repeat more often than long ones."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, **kwargs) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(generate_words(seed, count, **kwargs))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long text, duplicate rows and IDs, and special characters."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "Two WORDS"),
        (
            9005,
            "ÉTÉ été İ ΟΔΟΣ ß e\u0301 東京タワー 🙂\u00a0nbsp\u2003 em \x00 nul \x1c\x85 end.",
        ),
        (
            9006,
            "it's  <|endoftext|> a  <|startoftext|>b <|ENDOFTEXT|>,\n\n 1,250.5 ...\n",
        ),
        (9007, generate_text(9007, 70_000)),
        (9008, "z" * 3000),
        (9009, generate_text(9009, 80)),
        (9009, generate_text(9009, 80)),
        (9010, generate_text(9010, 80)),
        (9010, generate_text(9011, 80)),
        (None, generate_text(9012, 80)),
        (None, None),
        (-5, "123 456 !!!"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang])`` plus columns that test name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, None)[2] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    """Return a document's fold, using the same hash-based split as the queries."""
    return zlib.crc32(str(doc_id).encode()) % num_folds
