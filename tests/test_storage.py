"""Tests for Parquet tables, staging CSV files and the scratch directory."""

from itertools import product
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.schemas import (
    LONG,
    STAGED_LINES_SCHEMA,
    TEXT_FILES_SCHEMA,
    build_schema,
)
from tallyhouse.scratch import create_scratch_dir, get_shared_folder, staged
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.inbox import unpack_archive
from tallyhouse.sources.staging_csv import read_staging_csv, write_staging_csv
from tallyhouse.sources.tables import ParquetTable, publish_tables_atomically
from tallyhouse.sources.warehouse import Warehouse
from tests import tables
from tests.compare import rows_of
from tests.failures import InjectedFailure, stopping_at

ID_SCHEMA = build_schema(id=LONG)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "ids"), ID_SCHEMA)


def ids(table: ParquetTable) -> list[int]:
    return [value for (value,) in rows_of(table.read())]


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )


def test_empty_append_does_not_create_table(spark, table):
    assert table.append(spark.range(0)) == 0
    assert ids(table) == [] and not table.folder.exists()


def test_table_is_readable_as_plain_parquet(spark, table):
    assert [table.append(spark.range(2)), table.append(spark.range(1))] == [2, 1]
    assert rows_of(spark.read.parquet(table.folder.path), "id") == [(0,), (0,), (1,)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_write_with_load_id_is_idempotent(spark, table, write):
    getattr(table, write)(spark.range(1), "monday")
    getattr(table, write)(spark.range(5), "monday")
    assert ids(table) == [0]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        getattr(table, write)(make_failing_df(spark))
    assert ids(table) == [0]


def test_replace_can_read_from_same_table_and_retains_previous_version(
    spark, table, tmp_path
):
    table.append(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2]
    (previous_version,) = (tmp_path / "_versions/replaced/ids").iterdir()
    assert spark.read.parquet(str(previous_version)).count() == 3


def test_table_instance_prunes_only_its_own_versions(spark, table, tmp_path):
    table.append(spark.range(9))
    pruning_table = ParquetTable(spark, table.folder.path, ID_SCHEMA, keep_versions=1)
    generations = {pruning_table.generation()}
    for size in range(1, 5):
        pruning_table.replace(spark.range(size))
        generations.add(pruning_table.generation())
    retained_versions = (tmp_path / "_versions/replaced/ids").iterdir()
    assert sorted(
        spark.read.parquet(str(path)).count() for path in retained_versions
    ) == [3, 9]
    assert len(generations) == 5


def test_replace_recovers_from_failure_between_renames(spark, table):
    table.append(spark.range(1))
    with stopping_at(Folder, "move_to", "/ready/"), pytest.raises(InjectedFailure):
        table.replace(spark.range(5, 7))
    assert not table.folder.exists() and ids(table) == [5, 6]
    table.append(spark.range(1))
    assert ids(table) == [0, 5, 6]


@pytest.mark.parametrize("stop", [None, "/drafts/", "/load=b"])
def test_amend_atomically_rewrites_only_affected_loads(spark, table, stop):
    for index, load_id in enumerate("abc"):
        table.append(spark.range(2 * index, 2 * index + 2), load_id)
    amend_args = spark.range(1, 3), spark.range(9, 10)
    if stop:
        with stopping_at(Folder, "move_to", stop), pytest.raises(InjectedFailure):
            table.amend(*amend_args)
    if stop != "/load=b":
        assert ids(table) == [0, 1, 2, 3, 4, 5]
        table.amend(*amend_args)
    assert ids(table) == [0, 3, 4, 5, 9] and table.generation()
    table.append(spark.range(0))
    assert [table.has_load(load_id) for load_id in "abc"] == [False, False, True]
    assert spark.read.parquet(table.folder.path).count() == 5


def test_writes_to_shallow_clone_leave_base_table_unchanged(spark, table, tmp_path):
    table.append(spark.range(2))
    clone = ParquetTable(
        spark, str(tmp_path / "copy"), ID_SCHEMA, base=table.folder.path
    )
    clone.append(spark.range(9, 10))
    assert ids(clone) == [0, 1, 9] and rows_of(clone.read_own()) == [(9,)]
    clone.replace(clone.read().filter("id > 0"))
    clone.append(spark.range(20, 21))
    assert ids(clone) == [1, 9, 20] and ids(table) == [0, 1]


def test_multi_table_publish_is_atomic(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    publish_tables_atomically(
        spark, {"a": spark.range(1), "b": spark.range(1)}, output_dir
    )
    with pytest.raises(SPARK_ERRORS):
        publish_tables_atomically(
            spark, {"a": spark.range(5), "b": make_failing_df(spark)}, output_dir
        )
    assert spark.read.parquet(f"{output_dir}/a").count() == 1


def test_unpack_archive_is_idempotent_and_never_overwrites(spark, tmp_path):
    def unpack(content: str) -> None:
        unpack_archive(
            create_small_dataframe(spark, [("a", content)], TEXT_FILES_SCHEMA),
            str(tmp_path),
        )

    unpack("first")
    unpack("first")
    with pytest.raises(SPARK_ERRORS, match="FileExistsError"):
        unpack("second")
    assert [file.read_text() for file in tmp_path.iterdir()] == ["first"]


@pytest.mark.parametrize("name", ["mistyped", ""])
def test_opening_missing_warehouse_fails(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / name))


def test_csv_write_does_not_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "accounts.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "accounts.txt"):
        with pytest.raises(FileExistsError):
            write_staging_csv(spark.range(1), str(path))
    assert (tmp_path / "accounts.txt").read_text() == "keep"


def test_csv_round_trips_edge_case_strings_and_overwrites_previous_output(
    spark, tmp_path
):
    texts = [
        "a\r\nb",
        "\r",
        " x ",
        "\\",
        '\\"',
        '"',
        '""',
        "#a",
        "\x00",
        "null",
        "\\N",
        "\ufeffa",
    ]
    lines = tables.make_staged_df(
        spark,
        *[
            {"invoice_no": text, "country": text, "unit_price": 0.1 + 0.2}
            for text in texts
        ],
    )
    output_dir = str(tmp_path / "csv")
    write_staging_csv(tables.make_staged_df(spark, {}), output_dir)
    write_staging_csv(lines, output_dir)
    assert rows_of(read_staging_csv(spark, output_dir, STAGED_LINES_SCHEMA)) == rows_of(
        lines
    )


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    special_chars = '\x00"\\,\r\n a\ufeff'
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(special_chars, repeat=length)
    ]
    lines = tables.make_staged_df(
        spark, *[{"invoice_no": text, "country": text} for text in texts]
    )
    write_staging_csv(lines, output_dir := str(tmp_path / "csv"))
    assert rows_of(read_staging_csv(spark, output_dir, STAGED_LINES_SCHEMA)) == rows_of(
        lines
    )


# Intentionally malformed records.
@pytest.mark.parametrize("content", ["id\nseven\n", "id\n1,2\n", "other\n1\n"])
def test_csv_read_fails_on_malformed_record_or_header(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(SPARK_ERRORS):
        read_staging_csv(spark, str(tmp_path), ID_SCHEMA).collect()


def test_intermediate_results_are_stored_in_shared_folder(spark):
    shared_dir = get_shared_folder(spark).path
    assert create_scratch_dir(spark, "trial").startswith(shared_dir)
    with staged(spark.range(1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(shared_dir.removeprefix("file:")) and file.exists()
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
