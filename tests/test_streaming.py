"""Streams that are cut differently, or fail between storing a batch and noting that they did."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.load import load_batch, upsert_batch
from tallyhouse.queries import inputs, streams
from tallyhouse.schemas import (
    LONG,
    SALES_FACT_SCHEMA,
    STAGED_LINES_SCHEMA,
    TEXT,
    WORKBOOK_LINES_SCHEMA,
    build_schema,
)
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import INVALID_FILES_SCHEMA
from tallyhouse.streaming import figures, intake
from tallyhouse.streaming.replay import replay_files, replay_table
from tallyhouse.streaming.runner import (
    Batch,
    RewrittenSource,
    StreamRun,
    read_parquet_stream,
)
from tallyhouse.streaming.state import UpsertTable
from tests import tables
from tests.compare import assert_matches_sql, rows_of
from tests.failures import with_batch_redelivery
from tests.test_queries_match_sql import SQL_BY_QUERY

STREAMING_QUERIES = [
    query for query in SQL_BY_QUERY if query.__module__ == streams.__name__
]


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_other_cuts_and_repeated_batches_give_the_same_result(
    spark, awkward_dir, query
):
    def unsteady_replay(rows, order, job):
        replay_table(rows, order, with_batch_redelivery(job), batches=2)

    with patch.object(streams, "replay_table", unsteady_replay):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


def test_each_workbook_is_taken_or_set_aside_once(spark, awkward_dir, tmp_path):
    lines = ParquetTable(spark, str(tmp_path / "lines"), WORKBOOK_LINES_SCHEMA)
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), INVALID_FILES_SCHEMA)
    job = partial(intake.watch_workbooks, lines=lines, quarantine=quarantine)
    replay_files(
        inputs.workbook_files(spark, awkward_dir), with_batch_redelivery(job), batches=2
    )
    places = rows_of(lines.read(), "file_name", "sheet_row")
    assert (
        len(set(places))
        == len(places)
        == len(tables.read(awkward_dir, "invoice_lines"))
    )
    set_aside = rows_of(quarantine.read(), "file_name")
    assert set_aside == [("cut.xlsx",), ("empty.xlsx",), ("narrow.xlsx",)]


def test_a_running_stream_corrects_a_past_day(spark, tmp_path):
    days = ParquetTable(spark, f"{tmp_path}/days", figures.DAILY_SALES_SCHEMA)
    arrivals = tmp_path / "lines"
    arrivals.mkdir()
    old = tables.NOON.replace(year=2012)
    new = tables.NOON
    run = StreamRun(str(tmp_path / "progress"), interval="100 milliseconds")
    query = figures.track_daily_sales(
        read_parquet_stream(spark, str(arrivals), STAGED_LINES_SCHEMA), run, days
    )
    try:
        for moment, expected in [(old, [1]), (new, [1, 1]), (old, [2, 1])]:
            tables.make_staged_df(spark, {"invoice_date": moment}).write.parquet(
                str(arrivals), "append"
            )
            query.processAllAvailable()
            assert [count for _, count, _ in rows_of(days.read())] == expected
        states = [
            state for step in query.recentProgress for state in step.stateOperators
        ]
        assert states and all(
            "rocksdbPutCount" in state.customMetrics for state in states
        )
    finally:
        query.stop()


def test_facts_find_members_that_were_loaded_after_the_stream_began(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"))
    warehouse.create()
    features = figures.get_feature_table(spark, str(tmp_path / "features"))
    facts = read_parquet_stream(spark, warehouse.facts.folder.path, SALES_FACT_SCHEMA)
    run = StreamRun(str(tmp_path / "progress"), interval="100 milliseconds")
    query = figures.track_customer_features(facts, run, warehouse, features)
    try:
        for moment in (tables.NOON, tables.DST_GAP_TIMESTAMP):
            load_batch(
                tables.make_staged_df(spark, {"invoice_date": moment}), warehouse
            )
            query.processAllAvailable()
    finally:
        query.stop()
    stored = rows_of(
        features.read(), "transaction_count", "first_purchase", "last_purchase"
    )
    assert stored == [(2, tables.DST_GAP_TIMESTAMP, tables.NOON)]


def test_a_stream_of_facts_refuses_to_count_a_rewritten_table_again(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"))
    load_batch(tables.make_staged_df(spark, {}, {"invoice_no": "other"}), warehouse)
    features = figures.get_feature_table(spark, str(tmp_path / "features"))
    facts = read_parquet_stream(spark, warehouse.facts.folder.path, SALES_FACT_SCHEMA)
    run = StreamRun(str(tmp_path / "progress"), interval="100 milliseconds")
    query = figures.track_customer_features(facts, run, warehouse, features)
    try:
        query.processAllAvailable()
        upsert_batch(tables.make_staged_df(spark, {"quantity": 5}), warehouse)
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(RewrittenSource):
        figures.track_customer_features(facts, run, warehouse, features)
    assert rows_of(features.read(), "total_price", "transaction_count") == [(2, 2)]

    afresh = figures.get_feature_table(spark, str(tmp_path / "new features"))
    run = StreamRun(str(tmp_path / "new progress"))
    figures.track_customer_features(facts, run, warehouse, afresh).awaitTermination()
    assert rows_of(afresh.read(), "total_price", "transaction_count") == [(6, 2)]


def test_deduplication_remembers_keys_and_not_lines(spark, tmp_path):
    tables.make_staged_df(spark, {"description": "long " * 1000}, {}).write.parquet(
        f"{tmp_path}/lines"
    )
    kept = ParquetTable(spark, f"{tmp_path}/kept", STAGED_LINES_SCHEMA)
    lines = read_parquet_stream(spark, f"{tmp_path}/lines", STAGED_LINES_SCHEMA)
    intake.drop_repeated_lines(
        lines, StreamRun(f"{tmp_path}/progress"), kept
    ).awaitTermination()
    (entry,) = spark.read.format("statestore").load(f"{tmp_path}/progress").collect()
    assert rows_of(kept.read(), "row_id") == [(1,)] and "long" not in str(entry)


def test_a_line_without_a_place_stops_the_stream(spark, tmp_path):
    tables.make_staged_df(spark, {"row_id": None}).write.parquet(f"{tmp_path}/lines")
    kept = ParquetTable(spark, f"{tmp_path}/kept", STAGED_LINES_SCHEMA)
    lines = read_parquet_stream(spark, f"{tmp_path}/lines", STAGED_LINES_SCHEMA)
    with pytest.raises(StreamingQueryException, match="neither a row_id nor"):
        intake.drop_repeated_lines(
            lines, StreamRun(f"{tmp_path}/progress"), kept
        ).awaitTermination()
    assert kept.read().isEmpty()


@patch("tallyhouse.streaming.state.BATCHES_PER_COMPACTION", 2)
def test_upserts_survive_compaction_and_repeats(spark, tmp_path):
    schema = build_schema(key=TEXT, value=LONG)
    table = UpsertTable(spark, str(tmp_path / "latest"), schema, ["key"])
    changes = [[("a", 1), (None, 1)], [("a", 3), ("b", 2)], [(None, 4)]]
    for number in (0, 0, 1, 1, 2):
        rows = create_small_dataframe(spark, changes[number], schema)
        table.upsert(Batch(rows, number, f"batch-{number}"))
    assert rows_of(table.read()) == [(None, 4), ("a", 3), ("b", 2)]
    assert spark.read.parquet(str(tmp_path / "latest")).count() == 4
