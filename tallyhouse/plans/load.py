"""Load a batch of invoice lines into the star schema.

Each table write is atomic, only new members are inserted into dimensions, and facts are written
last. An interrupted load can therefore be completed by rerunning it, and surrogate keys that were
already assigned are preserved. Except for :func:`load_batch` and :func:`upsert_batch`, the
functions here expect lines preprocessed by ``prepare_lines_for_load``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_parts
from tallyhouse.operators.dedup import ROW_ORDER
from tallyhouse.operators.dimensions import (
    ProductMatch,
    assign_ids,
    get_customer_candidates,
    get_max_id,
    prepare_lines_for_load,
    find_new_members,
)
from tallyhouse.operators.facts import (
    contemporaries,
    resolved_facts,
    unstored_facts,
    upsert_actions,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import FACT_KEY, SALES_FACT_SCHEMA, VARIANT
from tallyhouse.scratch import checkpoint, materialize, staged
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPolicy:
    """How lines are matched to products, and whether existing facts are skipped."""

    match: ProductMatch
    skip_stored: bool


# Idempotent: reloading a batch does not duplicate sales.
MERGE = LoadPolicy(ProductMatch.VARIANT, skip_stored=True)
# Appends each line once per variant of its stock code, without checking for existing facts.
APPEND_BY_CODE = LoadPolicy(ProductMatch.STOCK_CODE, skip_stored=False)


@dataclass(frozen=True)
class LoadResult:
    """Inserted and rejected row counts for one table."""

    table: str
    inserted: int
    rejected: int = 0


def load_batch(
    lines: DataFrame,
    warehouse: Warehouse,
    policy: LoadPolicy = MERGE,
    order_columns: Sequence[str] = ROW_ORDER,
) -> list[LoadResult]:
    """Load a batch and return a result for each of the five tables.

    ``lines`` is read several times, so it should be materialized.
    """
    lines = prepare_lines_for_load(lines, order_columns)
    used_ids = get_max_used_ids(warehouse)
    dimension_results = load_dimensions(lines, warehouse, policy.match, used_ids)
    return [*dimension_results, load_facts(lines, warehouse, policy, used_ids)]


def load_dimensions(
    lines: DataFrame,
    warehouse: Warehouse,
    match: ProductMatch,
    used_ids: DataFrame | None = None,
) -> list[LoadResult]:
    """Load the four dimensions concurrently.

    New surrogate keys start above those in ``used_ids``, which defaults to :func:`get_max_used_ids`.
    """
    used_id_dfs = [get_max_used_ids(warehouse) if used_ids is None else used_ids]
    country_and_customer_results, product_result, time_result = run_concurrently(
        warehouse.spark,
        lambda: load_customers(lines, warehouse, used_id_dfs),
        lambda: load_products(lines, warehouse, match, used_id_dfs),
        lambda: load_times(lines, warehouse, used_id_dfs),
    )
    return [*country_and_customer_results, product_result, time_result]


def get_max_used_ids(warehouse: Warehouse) -> DataFrame:
    """Return one row with the maximum surrogate keys referenced by facts and customers.

    Computed in a single pass. Some keys may be orphaned (missing from their dimension), and reusing
    one would attribute existing sales to the new member.
    """
    fact_ids = warehouse.facts.read().select("country_id", "product_id", "time_id")
    customer_country_ids = warehouse.customers.read().select("country_id")
    referenced_ids = fact_ids.unionByName(
        customer_country_ids, allowMissingColumns=True
    )
    max_ids = referenced_ids.agg(*map(F.max, referenced_ids.columns)).collect()
    return create_small_dataframe(warehouse.spark, max_ids, fact_ids.schema)


def load_countries(
    lines: DataFrame, warehouse: Warehouse, used_ids: Sequence[DataFrame] = ()
) -> LoadResult:
    """Append new countries to the country dimension."""
    inserted = _append_new_members(
        lines, warehouse.countries, "country_id", used_ids, ["country"]
    )
    return _report_load_result("country_dimension", inserted)


def load_products(
    lines: DataFrame,
    warehouse: Warehouse,
    match: ProductMatch,
    used_ids: Sequence[DataFrame] = (),
) -> LoadResult:
    """Append the product variants whose ``match`` key is not yet in the product dimension."""
    inserted = _append_new_members(
        lines, warehouse.products, "product_id", used_ids, VARIANT, match.value
    )
    return _report_load_result("product_dimension", inserted)


def load_times(
    lines: DataFrame, warehouse: Warehouse, used_ids: Sequence[DataFrame] = ()
) -> LoadResult:
    """Append new invoice timestamps and their calendar attributes to the time dimension."""
    calendar_columns = date_parts(F.col("invoice_date"))
    inserted = _append_new_members(
        lines,
        warehouse.times,
        "time_id",
        used_ids,
        ["invoice_date"],
        derived=calendar_columns,
    )
    return _report_load_result("time_dimension", inserted)


def load_customers(
    lines: DataFrame, warehouse: Warehouse, used_ids: Sequence[DataFrame] = ()
) -> list[LoadResult]:
    """Append new countries, then new customers with their first country, and return both results.

    A customer's other countries are logged as rejected. The rejection log is written first because
    a rerun does not detect conflicts for existing customers. Rows already logged are skipped.
    """
    country_result, new_customers = run_concurrently(
        warehouse.spark,
        lambda: load_countries(lines, warehouse, used_ids),
        lambda: checkpoint(get_customer_candidates(lines, warehouse.customers.read())),
    )
    candidates = lookup(new_customers, warehouse.countries.read(), ["country"])
    reason = F.lit("an earlier line gives this customer another country")
    conflicts = candidates.filter(~F.col("is_home")).withColumn("reason", reason)
    existing_rejects = warehouse.rejected_customers.read()
    new_rejects = lookup(
        conflicts, existing_rejects, ["customer_id", "country"], "left_anti"
    )
    rejected = warehouse.rejected_customers.append(new_rejects)
    inserted = warehouse.customers.append(candidates.filter("is_home"))
    return [
        country_result,
        _report_load_result("customer_dimension", inserted, rejected),
    ]


def load_facts(
    lines: DataFrame,
    warehouse: Warehouse,
    policy: LoadPolicy,
    used_ids: DataFrame | None = None,
) -> LoadResult:
    """Append facts once the dimensions are loaded. An unresolved foreign key fails the load."""
    star = warehouse.read()
    facts = resolved_facts(lines, star, policy.match)
    if policy.skip_stored and not star.facts.isEmpty():
        facts = unstored_facts(facts, contemporaries(lines, star, used_ids))
    return _report_load_result("sales_fact", warehouse.facts.append(facts))


def upsert_batch(
    lines: DataFrame, warehouse: Warehouse, order_columns: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Upsert a batch into the warehouse and return each fact with its ``action``.

    Only earlier loads containing an updated fact are rewritten. Fact changes commit atomically.
    """
    lines = prepare_lines_for_load(lines, order_columns)
    used_ids = get_max_used_ids(warehouse)
    load_dimensions(lines, warehouse, ProductMatch.VARIANT, used_ids)
    star = warehouse.read()
    incoming_facts = resolved_facts(lines, star, ProductMatch.VARIANT)
    actions = materialize(
        upsert_actions(incoming_facts, contemporaries(lines, star, used_ids))
    )

    action = F.col("action")
    changed_facts = actions.filter(action != "unchanged").select(
        *SALES_FACT_SCHEMA.names
    )
    # Staging gives Spark size statistics for the updated keys, so it can broadcast them if small.
    with staged(actions.filter(action == "updated").select(*FACT_KEY)) as updated_keys:
        if updated_keys.isEmpty():
            warehouse.facts.append(changed_facts)
        else:
            warehouse.facts.amend(updated_keys, changed_facts)
    return actions


def _append_new_members(
    lines: DataFrame,
    table: Table,
    id_column: str,
    used_ids: Sequence[DataFrame],
    attributes: Sequence[str],
    key_columns: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> int:
    existing_members = table.read()
    new_members = find_new_members(lines, existing_members, attributes, key_columns)
    members, count = assign_ids(
        new_members, id_column, get_max_id(id_column, existing_members, *used_ids)
    )
    return table.append(members.withColumns(derived or {})) if count else 0


def _report_load_result(
    table_name: str, inserted: int, rejected: int = 0
) -> LoadResult:
    log.info("%s: %d rows inserted, %d rejected", table_name, inserted, rejected)
    return LoadResult(table_name, inserted, rejected)
