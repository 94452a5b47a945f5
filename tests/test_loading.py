"""Tests for star schema loads, restarts and upserts in Parquet and an embedded database."""

from dataclasses import replace
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tallyhouse.plans import load
from tallyhouse.plans.refresh import run_nightly_load
from tallyhouse.queries import inputs
from tallyhouse.schemas import COUNTRY_DIMENSION_SCHEMA
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.database import (
    DatabaseTable,
    create_embedded_database,
    read_query,
)
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import STAR_TABLE_SCHEMAS, Warehouse
from tests import tables
from tests.compare import rows_of
from tests.failures import InjectedFailure, stopping_at

NEXT_DAY = tables.NOON + timedelta(days=1)
LINES_WITH_DIFFERENT_PRICES = {"quantity": 2}, {
    "quantity": 3,
    "unit_price": 2.0,
    "invoice_date": NEXT_DAY,
}


@pytest.fixture
def parquet(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["parquet", "database"])
def warehouse(request, spark, parquet):
    if request.param == "parquet":
        return parquet
    return Warehouse.in_database(spark, create_embedded_database(spark))


def contents(warehouse: Warehouse) -> list[list[tuple]]:
    return [
        rows_of(df) for df in (*warehouse.read(), warehouse.rejected_customers.read())
    ]


def test_merge_load_is_idempotent(spark, warehouse):
    staged_df = tables.make_staged_df(
        spark, *LINES_WITH_DIFFERENT_PRICES, {"invoice_no": ""}
    )
    assert [result.inserted for result in load.load_batch(staged_df, warehouse)] == [
        1,
        1,
        2,
        2,
        2,
    ]
    assert [result.inserted for result in load.load_batch(staged_df, warehouse)] == [
        0
    ] * 5
    assert rows_of(warehouse.facts.read(), "total_price") == [(2,), (6,)]


def test_append_by_code_inserts_one_fact_per_product_variant_on_every_run(
    spark, warehouse
):
    for _ in range(2):
        load.load_batch(
            tables.make_staged_df(spark, *LINES_WITH_DIFFERENT_PRICES),
            warehouse,
            load.APPEND_BY_CODE,
        )
    assert rows_of(warehouse.facts.read(), "total_price") == [(2,)] * 4 + [(6,)] * 4


def test_customer_keeps_first_country_and_conflicts_are_logged(spark, warehouse):
    staged_df = tables.make_staged_df(
        spark, {"country": ""}, {"country": "Borvenia"}, {"country": None}
    )
    assert load.load_batch(staged_df, warehouse)[1] == load.LoadResult(
        "customer_dimension", 1, 1
    )
    load.load_batch(tables.make_staged_df(spark, {"country": "Avelmark"}), warehouse)
    assert rows_of(warehouse.countries.read()) == [
        (1, None),
        (2, "Borvenia"),
        (3, "Avelmark"),
    ]
    assert rows_of(warehouse.customers.read()) == [(1, 1)]
    assert rows_of(warehouse.rejected_customers.read(), "country") == [("Borvenia",)]


def test_upsert_updates_facts_and_is_idempotent(spark, warehouse):
    load.load_batch(
        tables.make_staged_df(spark, {}, {"invoice_no": "other"}), warehouse
    )
    warehouse.facts.append(warehouse.facts.read())
    batch_df = tables.make_staged_df(spark, {"quantity": 5}, {"invoice_no": "new"})
    expected = [("100", 5), ("new", 1), ("other", 1), ("other", 1)]
    for expected_actions in ([(0, "inserted"), (2, "updated")], [(1, "unchanged")] * 2):
        assert (
            rows_of(load.upsert_batch(batch_df, warehouse), "matched_rows", "action")
            == expected_actions
        )
        assert rows_of(warehouse.facts.read(), "invoice_no", "quantity") == expected


@pytest.mark.parametrize("table", STAR_TABLE_SCHEMAS)
def test_restart_completes_interrupted_load(spark, parquet, tmp_path, table):
    staged_df = tables.make_staged_df(
        spark, *LINES_WITH_DIFFERENT_PRICES, {"customer_id": 2}, {"country": None}
    )
    baseline = Warehouse.at(spark, str(tmp_path / "undisturbed"))
    load.load_batch(staged_df, baseline)
    with stopping_at(ParquetTable, "append", f"{table}.parquet"), pytest.raises(
        InjectedFailure
    ):
        load.load_batch(staged_df, parquet)
    assert parquet.facts.read().isEmpty()
    load.load_batch(staged_df, parquet)
    assert contents(parquet) == contents(baseline)


def test_null_customer_id_fails_load_without_writing_customers_or_facts(spark, parquet):
    with pytest.raises((PySparkException, Py4JJavaError), match="has no customer_id"):
        load.load_batch(
            tables.make_staged_df(spark, {}, {"customer_id": None}), parquet
        )
    assert parquet.customers.read().isEmpty() and parquet.facts.read().isEmpty()


def test_batch_above_broadcast_threshold_skips_existing_facts(
    spark, parquet, configure
):
    load.load_batch(
        tables.make_staged_df(spark, LINES_WITH_DIFFERENT_PRICES[0]), parquet
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert (
        load.load_batch(
            tables.make_staged_df(spark, *LINES_WITH_DIFFERENT_PRICES), parquet
        )[-1].inserted
        == 1
    )


def test_nightly_load_is_idempotent(spark, awkward_dir, tmp_path):
    raw_df = inputs.invoice_lines(spark, awkward_dir)
    target = inputs.create_warehouse_copy(spark, awkward_dir)

    def run_load() -> tuple:
        report_df = run_nightly_load(
            raw_df, target, str(tmp_path / "monthly"), inputs.RULES
        )
        return rows_of(report_df), contents(target)

    assert run_load() == run_load()


@pytest.fixture
def machine_in_new_york(spark):
    timezone_class = getattr(spark._jvm, "java.util.TimeZone")
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_database_preserves_wall_clock_times_regardless_of_jvm_timezone(
    spark, machine_in_new_york
):
    # Interpreted as UTC, both map to 01:30 in New York, where DST ends that night.
    timestamps = [datetime(2021, 11, 7, 5, 30), datetime(2021, 11, 7, 6, 30)]
    database = create_embedded_database(spark)
    target = Warehouse.in_database(spark, database)
    load.load_batch(
        tables.make_staged_df(spark, *[{"invoice_date": ts} for ts in timestamps]),
        target,
    )
    assert rows_of(target.times.read(), "invoice_date") == list(zip(timestamps))
    hours_df = read_query(
        spark, database, 'SELECT HOUR("invoice_date") AS h FROM time_dimension'
    )
    assert rows_of(hours_df) == [(5,), (6,)]


def test_database_load_rejects_timestamp_in_dst_gap(spark, machine_in_new_york):
    target = Warehouse.in_database(spark, create_embedded_database(spark))
    with pytest.raises(
        ValueError, match="would shift 1 values of time_dimension.invoice_date"
    ):
        load.load_batch(
            tables.make_staged_df(
                spark, {}, {"invoice_date": tables.DST_GAP_TIMESTAMP}
            ),
            target,
        )
    assert target.times.read().isEmpty() and target.facts.read().isEmpty()


def test_append_to_externally_created_table_is_atomic(spark):
    countries = Warehouse.in_database(spark, create_embedded_database(spark)).countries
    countries._execute(
        "CREATE TABLE country_dimension (country VARCHAR(40), country_id INT PRIMARY KEY, note INT)"
    )
    countries.append(
        create_small_dataframe(
            spark, [(1, "Avelmark"), (2, None)], COUNTRY_DIMENSION_SCHEMA
        )
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        countries.append(
            create_small_dataframe(
                spark, [(3, "Borvenia"), (1, "Again")], COUNTRY_DIMENSION_SCHEMA
            )
        )
    assert rows_of(countries.read()) == [(1, "Avelmark"), (2, None)]


def test_repeated_task_commit_does_not_duplicate_database_rows(spark):
    target = Warehouse.in_database(spark, create_embedded_database(spark))
    original_write = DatabaseTable._write
    duplicate_flags = iter([True])

    def duplicate_first_write(table, df, name):
        original_write(
            table, df.union(df) if next(duplicate_flags, False) else df, name
        )

    with patch.object(DatabaseTable, "_write", duplicate_first_write):
        target.customers.append(spark.sql("SELECT 7 AS customer_id, 1 AS country_id"))
    assert rows_of(target.customers.read()) == [(7, 1)]
