"""Tests for dashboard filters, job output files and the error bounds of approximate queries."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import cleaning, cohorts, metrics, sketches
from tallyhouse.operators.sales import Selection
from tallyhouse.plans.dashboard import MonthlyExport, refresh_panels
from tallyhouse.plans.load import load_batch
from tallyhouse.queries import dashboard, dashboard_sql, inputs
from tallyhouse.queries.cleaning import approx_iqr_fences
from tallyhouse.schemas import DATE, LONG, MONEY, TEXT, build_schema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.warehouse import Warehouse
from tests import tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_sql,
    to_tuples,
)


def test_monthly_curves_skip_months_without_a_new_customer(spark):
    purchases = [(1, 1, 10), (1, 1, 20), (2, 1, 50), (1, 2, 40), (3, 3, 60)]
    sales_df = create_small_dataframe(
        spark,
        [
            (customer_id, date(2021, month, 9), Decimal(amount))
            for customer_id, month, amount in purchases
        ],
        build_schema(customer_id=LONG, invoice_date=DATE, total_price=MONEY),
    )
    expected = [(date(2021, 1, 1), 40.0, 200 / 3), (date(2021, 3, 1), 60.0, 100 / 3)]
    assert_same_rows(rows_of(cohorts.monthly_curves(sales_df)), expected)


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["5", "4.99", "90.01"], [(5.0, False), (4.99, True), (90.01, False)]),
        (["5", "-5", "0"], [(None, False), (None, True), (None, False)]),
    ],
)
def test_minor_country_share_is_strictly_below_five_percent(spark, amounts, expected):
    schema = build_schema(country=TEXT, total_price=MONEY)
    sales_df = create_small_dataframe(spark, zip("abc", map(Decimal, amounts)), schema)
    assert [row[2:] for row in rows_of(metrics.country_shares(sales_df))] == expected


def test_sales_filter_applies_to_panels_but_not_filter_options(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse.open(spark, sample_dir)
    output_dir = str(tmp_path / "panels")
    sales_filter = Selection(country="Borvenia", product="Ochre Otter Linen Apron")
    refresh_panels(warehouse, output_dir)
    panels = refresh_panels(warehouse, output_dir, sales_filter)

    filtered_sql = f"""
        FROM ({dashboard_sql.SALES_DETAIL})
        WHERE country = '{sales_filter.country}' AND product_description = '{sales_filter.product}'
    """
    assert_matches_sql(panels["sales"], filtered_sql, sample_dir)
    assert_matches_sql(
        panels["filter_options"], dashboard_sql.FILTER_OPTIONS, sample_dir
    )
    assert rows_of(panels["countries"], "country", "pct") == [("Borvenia", 100.0)]
    customer_ids = pq.read_table(f"{output_dir}/sales")["customer_id"].to_pylist()
    assert customer_ids and customer_ids == sorted(customer_ids)


def test_rewrite_month_leaves_other_partitions_unchanged(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"))
    june = tables.NOON.replace(month=6, day=30)
    july = tables.NOON.replace(day=31)
    load_batch(
        tables.make_staged_df(spark, {"invoice_date": june}, {"invoice_date": july}),
        warehouse,
    )
    export = MonthlyExport(warehouse, str(tmp_path / "sales"))
    with pytest.raises(FileNotFoundError):
        export.rewrite_month(july.date())
    export.write_all()
    june_files = set((tmp_path / "sales/sales_month=2022-06").iterdir())

    late_records = [
        {"invoice_date": timestamp, "invoice_no": "late"} for timestamp in (june, july)
    ]
    load_batch(tables.make_staged_df(spark, *late_records), warehouse)
    export.rewrite_month(july.date())
    assert rows_of(export.contents(), "month", "row_count") == [
        ("2022-06", 1),
        ("2022-07", 2),
    ]
    assert set((tmp_path / "sales/sales_month=2022-06").iterdir()) == june_files


def test_warehouse_sql_supports_named_parameters(spark, awkward_dir):
    sql = "SELECT country_id FROM country_dimension WHERE country = :name"
    assert rows_of(
        Warehouse.open(spark, awkward_dir).sql(sql, {"name": "Borvenia"})
    ) == [(2,)]


def test_approx_kpis_have_exact_revenue_and_counts_within_tolerance(spark, any_dir):
    sql = f"""
        WITH {dashboard_sql.SALES}
        SELECT country, month, coalesce(sum(total_price), 0), count(DISTINCT invoice_no),
               count(DISTINCT customer_id)
        FROM sales GROUP BY CUBE (country, month)
        HAVING grouping(country) = 1 OR country IS NOT NULL
    """
    exact_kpis = {row[:2]: row[2:] for row in to_tuples(run_sql(sql, any_dir))}
    estimates = rows_of(dashboard.approx_sales_kpis(spark, any_dir))
    assert len(estimates) == len(exact_kpis)
    for country, month, revenue, *counts in estimates:
        exact_revenue, *exact_counts = exact_kpis[country, month]
        assert revenue == exact_revenue
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_frequent_items(frequent_items: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    names = {name for name, _, _ in frequent_items}
    assert {
        name for name, count in exact_counts.items() if count > 0.005 * total
    } <= names
    for name, estimate, line_count in frequent_items:
        assert line_count == total and exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_approx_top_products_finds_all_frequent_products(spark, any_dir):
    descriptions = run_sql(dashboard_sql.SALES_DETAIL, any_dir)[
        "product_description"
    ].drop_null()
    frequent_items = rows_of(dashboard.approx_top_products(spark, any_dir))
    assert_frequent_items(frequent_items, Counter(descriptions.to_pylist()))


def test_finds_frequent_products_when_cardinality_far_exceeds_sketch_size(spark):
    product_expr = (
        "CASE WHEN id % 199 < 3 THEN id % 199 WHEN id % 251 = 0 THEN 251 ELSE id END"
    )
    sales_df = spark.range(400_000).selectExpr(
        f"string({product_expr}) AS product_description"
    )
    exact_counts = Counter(sales_df.toArrow()[0].to_pylist())
    assert_frequent_items(
        rows_of(sketches.find_frequent_products(sales_df)), exact_counts
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, any_dir):
    sales = cleaning.filter_candidate_sales(
        inputs.invoice_lines(spark, any_dir)
    ).toArrow()
    estimates = rows_of(approx_iqr_fences(spark, any_dir))
    assert [row[0] for row in estimates] == ["quantity", "unit_price"]
    for column, count, q1, q3, lower, upper, outlier_count in estimates:
        values = sales[column].to_numpy()
        assert count == len(values)
        if not count:
            assert (q1, q3, lower, upper, outlier_count) == (None, None, None, None, 0)
            continue
        for probability, estimate in ((0.25, q1), (0.75, q3)):
            assert np.sum(values < estimate) <= (probability + 0.001) * count + 1
            assert np.sum(values <= estimate) >= (probability - 0.001) * count - 1
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert outlier_count == np.sum((values < lower) | (values > upper))
