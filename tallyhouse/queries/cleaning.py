"""Cleaning queries for the raw export: the full job, its audit trail, and individual rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT
from tallyhouse.functions.text import clean_text
from tallyhouse.operators import cleaning, quantiles
from tallyhouse.operators.dedup import deduplicate_rows, deduplicate_by_key
from tallyhouse.plans.clean import clean_export, quarantine_rejects
from tallyhouse.queries.inputs import (
    RULES,
    invoice_lines,
    make_output_path,
    staged_lines,
)
from tallyhouse.schemas import LINE_KEY


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, write it as CSV for the loader, and return the cleaned lines."""
    return clean_export(
        invoice_lines(spark, data_dir), make_output_path(spark, "cleaned"), RULES
    ).lines


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage, to show where rows are dropped."""
    return cleaning.count_rows_per_stage(invoice_lines(spark, data_dir), RULES)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines and return the first rule that each one failed."""
    raw_df = invoice_lines(spark, data_dir)
    rejects = quarantine_rejects(raw_df, make_output_path(spark, "rejects"), RULES)
    return rejects.select("row_id", "reason")


def impute_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing descriptions for lines with a customer and date, recording each origin."""
    lines_with_keys = invoice_lines(spark, data_dir).filter(
        cleaning.has_required_keys()
    )
    return cleaning.fill_descriptions(lines_with_keys).select(
        "row_id", "stock_code", "description", "origin"
    )


def undescribed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes with no description, so they can be fixed in the catalogue."""
    return cleaning.find_codes_without_description(invoice_lines(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and IQR fences applied to quantity and then to unit price."""
    return quantiles.build_fence_table(
        spark, cleaning.compute_outlier_bounds(invoice_lines(spark, data_dir))
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences from sketches, with outlier counts."""
    sales = cleaning.filter_candidate_sales(invoice_lines(spark, data_dir))
    return quantiles.estimate_fences(sales, list(cleaning.OUTLIER_REASONS))


def filter_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove quantity and price outliers from sales, before date validation and deduplication."""
    sales = cleaning.filter_candidate_sales(invoice_lines(spark, data_dir))
    return quantiles.remove_outliers(sales, list(cleaning.OUTLIER_REASONS))


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each line's description and convert it to title case."""
    description = clean_text(F.col("description")).alias("description")
    return invoice_lines(spark, data_dir).select("row_id", description)


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ISO or day-first invoice dates, adding a validation status and calendar columns."""
    rules = replace(RULES, date_layouts=(ISO_FORMAT, DAY_FIRST_FORMAT))
    dates = invoice_lines(spark, data_dir).select("row_id", "invoice_date")
    return cleaning.add_date_columns(dates, rules)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw line's total, the amount the warehouse would store, and its size bucket."""
    lines_with_totals = cleaning.add_line_totals(invoice_lines(spark, data_dir))
    return lines_with_totals.select(
        "row_id", "total_price", "booked_total", "order_size"
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export and count the occurrences of each line."""
    return deduplicate_rows(cleaning.nullify_non_finite(invoice_lines(spark, data_dir)))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first staged line per customer, timestamp and stock code, counting those dropped."""
    return deduplicate_by_key(
        staged_lines(spark, data_dir), LINE_KEY, dropped_lines=F.count("*") - 1
    )
