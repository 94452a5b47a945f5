"""Tests that queries with a SQL equivalent match DuckDB on realistic, edge-case and empty tables."""

import pytest

from tallyhouse.queries import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    files,
    files_sql,
    mining,
    mining_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    cleaning.clean_sales: cleaning_sql.CLEANED_LINES,
    cleaning.cleaning_counts: cleaning_sql.ROWS_PER_STAGE,
    cleaning.cleaning_rejects: cleaning_sql.REJECTED_LINES,
    cleaning.impute_descriptions: cleaning_sql.IMPUTED_DESCRIPTIONS,
    cleaning.undescribed_codes: cleaning_sql.CODES_WITHOUT_DESCRIPTION,
    cleaning.iqr_fences: cleaning_sql.OUTLIER_FENCES,
    cleaning.filter_iqr: cleaning_sql.LINES_WITHIN_FENCES,
    cleaning.normalize_descriptions: cleaning_sql.NORMALIZED_DESCRIPTIONS,
    cleaning.parse_invoice_dates: cleaning_sql.PARSED_DATES,
    cleaning.price_lines: cleaning_sql.LINE_TOTALS,
    cleaning.dedup_rows: cleaning_sql.DISTINCT_RAW_LINES,
    cleaning.dedup_by_key: cleaning_sql.FIRST_LINE_PER_KEY,
    files.staging_csv_round_trip: files_sql.STAGED_LINES_WITHOUT_EMPTY_TEXT,
    dashboard.refresh_dashboard: dashboard_sql.PANEL_METRICS,
    dashboard.sales_detail: dashboard_sql.SALES_DETAIL,
    dashboard.filtered_sales_listing: dashboard_sql.NUMBERED_HOME_MARKET_SALES,
    dashboard.filter_options: dashboard_sql.FILTER_OPTIONS,
    dashboard.sales_kpis: dashboard_sql.KPIS_PER_SELECTION,
    dashboard.sales_by_country: dashboard_sql.REVENUE_BY_COUNTRY,
    dashboard.country_share: dashboard_sql.COUNTRY_SHARES,
    dashboard.top_products: dashboard_sql.TOP_PRODUCTS,
    dashboard.top_customers: dashboard_sql.TOP_CUSTOMERS,
    dashboard.daily_sales: dashboard_sql.DAILY_REVENUE,
    dashboard.first_purchase: dashboard_sql.FIRST_PURCHASES_OF_LEAD_PRODUCT,
    dashboard.monthly_metrics: dashboard_sql.MONTHLY_CURVES,
    dashboard.monthly_clv: dashboard_sql.MONTHLY_ACTIVITY,
    dashboard.kpis_for_every_selection: dashboard_sql.KPI_CUBE,
    dashboard.top_products_per_country: dashboard_sql.TOP_PRODUCTS_PER_COUNTRY,
    dashboard.top_customers_per_product: dashboard_sql.TOP_CUSTOMERS_PER_PRODUCT,
    dashboard.country_share_per_product: dashboard_sql.COUNTRY_SHARES_PER_PRODUCT,
    dashboard.monthly_metrics_per_country: dashboard_sql.MONTHLY_CURVES_PER_COUNTRY,
    dashboard.sales_trend_per_country: dashboard_sql.TREND_PER_COUNTRY,
    dashboard.cohort_retention: dashboard_sql.COHORT_RETENTION,
    dashboard.order_size_mix: dashboard_sql.ORDER_SIZE_MIX,
    dashboard.seasonal_profile: dashboard_sql.SEASONAL_PROFILE,
    mining.customer_features: mining_sql.CUSTOMER_FEATURES,
    mining.standardize_features: mining_sql.STANDARD_SCORES,
    mining.regression_features: mining_sql.SPEND_MODEL_INPUTS,
    mining.train_test_split: mining_sql.HELD_OUT_CUSTOMERS,
    mining.forecast_baseline: mining_sql.FORECAST_BASELINE,
    streams.stream_validate_lines: streams_sql.LINE_STATUSES,
    streams.stream_dedup_lines: streams_sql.FIRST_DELIVERED_LINES,
    streams.stream_load_warehouse: streams_sql.FACTS_BY_VARIANT,
    streams.stream_daily_sales: streams_sql.STAGED_REVENUE_PER_DAY,
    streams.stream_country_kpis: streams_sql.STAGED_KPIS_PER_COUNTRY,
    streams.stream_top_products: streams_sql.TOP_PRODUCTS_PER_MONTH,
    streams.stream_customer_features: streams_sql.RUNNING_CUSTOMER_FEATURES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), SQL_BY_QUERY[query], any_dir)
