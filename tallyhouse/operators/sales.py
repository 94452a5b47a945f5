"""The denormalized sales table used by every dashboard panel, and its filters."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    Lookup,
    fits_broadcast,
    lookup,
    lookup_all,
    find_orphan_ids,
)
from tallyhouse.operators.ranking import number_rows, range_partition_and_sort
from tallyhouse.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    TEXT,
    StarSchema,
    build_schema,
)
from tallyhouse.scratch import materialize

SALES_SCHEMA = build_schema(
    customer_id=LONG,
    product_description=TEXT,
    unit_price=DOUBLE,
    quantity=LONG,
    total_price=MONEY,
    invoice_no=TEXT,
    time_id=LONG,
    invoice_date=DATE,
    year=INT,
    month=INT,
    day=INT,
    country=TEXT,
)

ALL = "All"


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. ``All`` or None disables a filter; the date range is inclusive."""

    country: str | None = ALL
    product: str | None = ALL
    first_day: date | None = None
    last_day: date | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the active filter predicates, keyed by sales column name."""
        filter_values = {"country": self.country, "product_description": self.product}
        conditions = {
            name: F.col(name) == value
            for name, value in filter_values.items()
            if value not in (ALL, None)
        }
        if self.first_day or self.last_day:
            date_range = [
                str(self.first_day or date.min),
                str(self.last_day or date.max),
            ]
            conditions["invoice_date"] = F.col("invoice_date").between(*date_range)
        return conditions

    def matches(self) -> Column:
        """Return a predicate that is true for sales matching all active filters."""
        return reduce(and_, self.conditions().values(), F.lit(True))


NO_FILTER = Selection()


def select_sales(
    star: StarSchema,
    sales_filter: Selection = NO_FILTER,
    *,
    dates: bool = True,
    products: bool = True
) -> DataFrame:
    """Return the filtered facts, inner-joined to the country, time and product dimensions.

    ``country`` is the country of the sale, not of the customer. Dimensions that can be broadcast
    after filtering are joined first, to reduce the facts before any shuffle. Otherwise products are
    joined last, which keeps their long descriptions out of the other shuffles.

    Setting ``dates`` or ``products`` to False omits that dimension's columns. The same rows are
    returned, but the facts need not be shuffled to join that dimension, regardless of its size.
    """
    dimensions = {
        "country_id": star.countries,
        "time_id": star.times.withColumn(
            "invoice_date", F.col("invoice_date").cast("date")
        ),
        "product_id": star.products.withColumnRenamed(
            "description", "product_description"
        ),
    }
    filtered_dims = {
        key: _filter_dimension(dimension, sales_filter)
        for key, dimension in dimensions.items()
    }
    include_columns = {"country_id": True, "time_id": dates, "product_id": products}
    lookups = []
    for key in sorted(
        filtered_dims, key=lambda key: not fits_broadcast(filtered_dims[key])
    ):
        ids = filtered_dims[key].select(key)
        if include_columns[key]:
            lookups.append(Lookup(filtered_dims[key], [key]))
        elif filtered_dims[key] is not dimensions[key] or fits_broadcast(ids):
            lookups.append(Lookup(ids, [key], "left_semi"))
        else:
            lookups.append(
                Lookup(find_orphan_ids(star.facts, ids, key), [key], "left_anti")
            )
    sales = lookup_all(star.facts, lookups)
    return sales.select(*[name for name in SALES_SCHEMA.names if name in sales.columns])


def aggregate_orders_with_dates(star: StarSchema) -> DataFrame:
    """Sum ``total_price`` by timestamp, invoice and customer, and add ``invoice_date``.

    Order lines are aggregated first, so the time dimension join processes one row per order.
    """
    sales = select_sales(star, dates=False, products=False)
    total = F.sum("total_price").alias("total_price")
    orders = sales.groupBy("time_id", "invoice_no", "customer_id").agg(total)
    time_dim = star.times.select("time_id", F.col("invoice_date").cast("date"))
    return lookup(orders, time_dim, ["time_id"], source=star.facts)


def _filter_dimension(dimension: DataFrame, sales_filter: Selection) -> DataFrame:
    """Filter a dimension, materializing large ones so that Spark knows the filtered size."""
    for name, condition in sales_filter.conditions().items():
        if name in dimension.columns:
            dimension = dimension.filter(condition)
            return dimension if fits_broadcast(dimension) else materialize(dimension)
    return dimension


def with_string_ids(df: DataFrame) -> DataFrame:
    """Cast customer and time ids to strings so that dashboards display and sort them as labels."""
    id_columns = [name for name in ("customer_id", "time_id") if name in df.columns]
    return df.withColumns({name: F.col(name).cast("string") for name in id_columns})


def build_sales_listing(sales: DataFrame) -> DataFrame:
    """Add ``line_no`` for pagination, ordered by customer id as a string, then date and invoice.

    The remaining columns break ties, so a page shows the same rows after every refresh.
    """
    return number_rows(
        with_string_ids(sales), _get_listing_sort_columns(sales), "line_no"
    ).rows


def sorted_sales(sales: DataFrame) -> DataFrame:
    """Sort sales as :func:`build_sales_listing` does, skipping the row numbering pass."""
    return range_partition_and_sort(
        with_string_ids(sales), _get_listing_sort_columns(sales)
    )


def _get_listing_sort_columns(sales: DataFrame) -> list[str]:
    leading_columns = ["customer_id", "invoice_date", "invoice_no", "time_id"]
    return [
        *leading_columns,
        *(name for name in sales.columns if name not in leading_columns),
    ]


def get_filter_options(sales: DataFrame) -> DataFrame:
    """Return the available filter values: the date range and each country and product with sales."""
    option = F.explode(
        F.create_map(
            F.lit("country"), "country", F.lit("product"), "product_description"
        )
    )
    # The dropna removes no rows. It stops Spark from pruning the date columns in one branch of the
    # union, so both branches reuse the same shuffle.
    options = (
        sales.select("invoice_date", option.alias("field", "value"))
        .groupBy("field", "value")
        .agg(
            F.min("invoice_date").alias("min_date"),
            F.max("invoice_date").alias("max_date"),
        )
        .dropna(subset=["min_date", "max_date"])
    )
    date_range = options.agg(
        F.min("min_date").cast("string").alias("min_date"),
        F.max("max_date").cast("string").alias("max_date"),
    )
    return date_range.unpivot([], None, "field", "value").union(
        options.select("field", "value")
    )
