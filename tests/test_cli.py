"""Test the CLI end to end, chaining commands as an operator would run them."""

import shlex

import pytest

from tallyhouse import cli
from tallyhouse.queries import inputs, streams_sql
from tallyhouse.sources.database import create_embedded_database
from tallyhouse.sources.inbox import unpack_archive
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.figures import get_feature_table
from tests.compare import assert_matches_sql, rows_of
from tests.exports import HEADER, make_workbook


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        cli.main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def total(df, column: str):
    return df.agg({column: "sum"}).first()[0]


def test_pipeline_from_raw_export_to_reports(spark, run, sample_dir, tmp_path):
    export_path = f"{sample_dir}/invoice_lines.parquet"
    warehouse_path = f"{tmp_path}/warehouse"
    run(
        f"clean {export_path} {tmp_path}/cleaned --as-of 2025-01-01 --rejects {tmp_path}/rejects"
    )
    assert "sales_fact" in run(f"load {tmp_path}/cleaned {warehouse_path}")
    assert "inserted" not in run(
        f"load {tmp_path}/cleaned {warehouse_path} --mode upsert"
    )
    assert "Avelmark" in run(
        f"build {export_path} {tmp_path}/direct --as-of 2025-01-01"
    )
    csv_warehouse = Warehouse.open(spark, warehouse_path)
    direct_warehouse = Warehouse.open(spark, f"{tmp_path}/direct")
    assert [*map(rows_of, csv_warehouse.read())] == [
        *map(rows_of, direct_warehouse.read())
    ]

    run(f"nightly {export_path} {warehouse_path} {tmp_path}/monthly --as-of 2025-01-01")
    revenue = total(spark.read.parquet(f"{tmp_path}/monthly"), "total_sales")
    assert f"${revenue:,}" in run(f"dashboard {warehouse_path} {tmp_path}/panels")
    assert "$0.00" in run(
        f"dashboard {warehouse_path} {tmp_path}/panels --first-day 2030-01-01"
    )
    assert str(revenue) in run(
        f"sql {warehouse_path} 'SELECT sum(total_price) FROM sales_fact'"
    )

    run(f"export {warehouse_path} {tmp_path}/sales")
    run(f"export {warehouse_path} {tmp_path}/sales --month 2024-02")
    assert total(spark.read.parquet(f"{tmp_path}/sales"), "total_price") == revenue

    run(f"mine {warehouse_path} {tmp_path}/mining --segments 4")
    assert spark.read.parquet(f"{tmp_path}/mining/centres").count() == 4
    lines_path = f"{sample_dir}/staged_lines.parquet"
    assert "segment" in run(
        f"assign {lines_path} {warehouse_path} {tmp_path}/mining {tmp_path}/newcomers"
    )


def test_pipeline_from_workbooks_through_database_to_warehouse(
    spark, run, sample_dir, tmp_path
):
    inbox = unpack_archive(
        inputs.workbook_files(spark, sample_dir), f"{tmp_path}/inbox"
    ).path
    database_url = shlex.quote(create_embedded_database(spark).url)
    run(f"clean-workbooks {inbox} {tmp_path}/cleaned {tmp_path}/unusable")
    for _ in range(2):
        run(f"load {tmp_path}/cleaned {database_url} --mode append-by-code")
    run(f"audit {database_url} {tmp_path}/audit")
    findings = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/audit/integrity").drop("total_price"))
    )

    run(f"repair {database_url} {tmp_path}/removed")
    run(f"publish {database_url} {tmp_path}/warehouse")
    facts_df = Warehouse.open(spark, f"{tmp_path}/warehouse").facts.read()
    assert (
        0 < findings["repeated_row"] == facts_df.count() == facts_df.distinct().count()
    )
    sql_args = "'SELECT COUNT(*) AS n FROM sales_fact' --in-database"
    assert f"|{facts_df.count()}" in run(f"sql {database_url} {sql_args}")


def test_loads_deliveries_and_workbooks_from_directories(
    spark, run, sample_dir, tmp_path
):
    deliveries_dir = unpack_archive(
        inputs.staging_files(spark, sample_dir), f"{tmp_path}/csv"
    ).path
    assert "refused" in run(f"load-deliveries {deliveries_dir} {tmp_path}/warehouse")
    workbooks_dir = unpack_archive(
        inputs.workbook_files(spark, sample_dir), f"{tmp_path}/xlsx"
    ).path
    run(
        f"stream-workbooks {workbooks_dir} {tmp_path}/raw {tmp_path}/unusable {tmp_path}/progress"
    )
    run(f"clean {tmp_path}/raw {tmp_path}/cleaned")
    assert "sales_fact" in run(f"load {tmp_path}/cleaned {tmp_path}/warehouse")


def test_chained_streams_produce_consistent_totals(spark, run, awkward_dir, tmp_path):
    def run_stream(name: str, *subdirs: str) -> None:
        run(
            " ".join(
                [
                    f"stream-{name}",
                    *(f"{tmp_path}/{subdir}" for subdir in (*subdirs, f"_{name}")),
                ]
            )
        )

    inputs.invoice_lines(spark, awkward_dir).filter("quantity < 99").write.parquet(
        f"{tmp_path}/raw"
    )
    run_stream("validate", "raw", "valid", "invalid")
    run_stream("dedup", "valid", "distinct")
    run_stream("load", "distinct", "warehouse")
    run_stream("days", "distinct", "days")
    run_stream("customers", "warehouse", "features")
    run_stream("products", "warehouse", "products")

    revenue = total(
        Warehouse.open(spark, f"{tmp_path}/warehouse").facts.read(), "total_price"
    )
    assert total(spark.read.parquet(f"{tmp_path}/days"), "total_price") == revenue > 0
    assert (
        total(get_feature_table(spark, f"{tmp_path}/features").read(), "total_price")
        == revenue
    )
    assert not spark.read.parquet(f"{tmp_path}/products/ranking").isEmpty()


def test_all_workbook_ingestion_paths_produce_same_facts(spark, run, tmp_path):
    def make_line(invoice_no: str, quantity: int) -> tuple:
        return (
            invoice_no,
            "A",
            "Mug",
            quantity,
            "2024-01-01 10:00:00",
            1.5,
            7.0,
            "Avelmark",
        )

    def run_command(name: str, *args: str) -> None:
        run(
            " ".join(
                [name, *(arg if arg[0] == "-" else f"{tmp_path}/{arg}" for arg in args)]
            )
        )

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.xlsx").write_bytes(
        make_workbook([HEADER, make_line("bad", -1), make_line("first", 2)])
    )
    (tmp_path / "inbox/b.xlsx").write_bytes(
        make_workbook([HEADER, make_line("repeat", 2)])
    )
    run_command("stream-workbooks", "inbox", "raw", "unusable", "_workbooks")
    run_command("stream-validate", "raw", "valid", "invalid", "_validate")
    run_command("stream-dedup", "valid", "distinct", "_dedup")
    run_command("stream-load", "distinct", "chained", "_load")
    run_command("stream-warehouse", "inbox", "streamed", "quarantine", "_warehouse")
    run_command("load-workbooks", "inbox", "loaded", "set-aside")
    run_command("build", "inbox", "built", "--workbooks", "set-aside")
    for name in ("chained", "streamed", "loaded", "built"):
        facts_df = Warehouse.open(spark, f"{tmp_path}/{name}").facts.read()
        assert rows_of(facts_df, "invoice_no", "quantity", "total_price") == [
            ("first", 2, 3)
        ]


def test_streamed_country_kpis_match_reference_sql(spark, run, awkward_dir, tmp_path):
    inputs.staged_lines(spark, awkward_dir).write.parquet(f"{tmp_path}/lines")
    run(f"stream-countries {tmp_path}/lines {tmp_path}/countries {tmp_path}/progress")
    kpis_df = spark.read.parquet(f"{tmp_path}/countries").drop("load")
    assert_matches_sql(kpis_df, streams_sql.STAGED_KPIS_PER_COUNTRY, awkward_dir)
