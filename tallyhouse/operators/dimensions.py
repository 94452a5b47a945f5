"""Identify new star schema dimension members in a batch of invoice lines."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.dedup import ROW_ORDER, build_order_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import NumberedRows, number_rows
from tallyhouse.schemas import TEXT, TYPED_COLUMNS, VARIANT


class ProductMatch(Enum):
    """The join key between invoice lines and the product dimension.

    ``VARIANT`` stores each sale once. ``STOCK_CODE`` ignores new prices and names for known codes
    and stores a sale under every variant of its code, which overstates revenue; it exists for
    backward compatibility with warehouses already loaded that way.
    """

    VARIANT = VARIANT
    STOCK_CODE = ("stock_code",)


def prepare_lines_for_load(
    lines: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Select the load columns, convert empty strings to null and add the ``arrival`` sort key.

    Only text columns are nullable. Any other null means cleaning was skipped, and fails the load.
    """

    def prepare_column(name: str) -> Column:
        if TYPED_COLUMNS[name] == TEXT:
            return empty_to_null(F.col(name))
        return F.coalesce(name, F.raise_error(f"a line to be loaded has no {name}"))

    columns = [prepare_column(name).alias(name) for name in TYPED_COLUMNS]
    return lines.select(build_order_key(order_by).alias("arrival"), *columns)


def get_distinct_members(lines: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``attributes``, each with its earliest ``arrival``."""
    return lines.groupBy(*attributes).agg(F.min("arrival").alias("arrival"))


def find_new_members(
    lines: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return distinct members whose ``keys`` (default: all attributes) are not in the dimension."""
    keys = keys or attributes
    existing_keys = dimension.select(*keys)
    if set(keys) != set(attributes):
        existing_keys = existing_keys.distinct()
    return lookup(
        get_distinct_members(lines, attributes), existing_keys, keys, "left_anti", lines
    )


def get_max_id(id_column: str, *tables: DataFrame) -> Column:
    """Return a scalar subquery for the maximum id across the tables, or 0 if there is none."""
    ids = tables[0].select(id_column)
    for table in tables[1:]:
        ids = ids.union(table.select(id_column))
    return F.coalesce(ids.agg(F.max(id_column)).scalar(), F.lit(0))


def assign_ids(members: DataFrame, id_column: str, max_id: Column) -> NumberedRows:
    """Assign consecutive surrogate keys in arrival order, starting after ``max_id``."""
    numbered, row_count = number_rows(members, ["arrival"], id_column)
    return NumberedRows(
        numbered.withColumn(id_column, F.col(id_column) + max_id).drop("arrival"),
        row_count,
    )


def get_customer_candidates(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each new customer's purchase countries, flagging the earliest as ``is_home``."""
    customer_countries = get_distinct_members(lines, ["customer_id", "country"])
    new_customers = customer_countries.join(customers, "customer_id", "left_anti")
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("arrival")) == 1
    )
    return new_customers.select("customer_id", "country", is_first.alias("is_home"))
