"""Exactly-once ingestion of a folder of CSV deliveries, with a ledger that tracks every file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import generate_unique_name
from tallyhouse.functions.money import checked_line_total
from tallyhouse.operators.dimensions import ProductMatch, prepare_lines_for_load
from tallyhouse.operators.facts import resolved_facts
from tallyhouse.plans.load import load_dimensions
from tallyhouse.schemas import LONG, MONEY_SUM, TEXT, build_schema
from tallyhouse.scratch import materialize, staged
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import (
    decode_deliveries,
    get_delivery_lines,
    validate_deliveries,
)
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import ParquetTable, publish_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_ORDER = ("file_name", "record_no")
LEDGER_SCHEMA = build_schema(
    file_name=TEXT,
    status=TEXT,
    records=LONG,
    loaded_lines=LONG,
    revenue=MONEY_SUM,
    reason=TEXT,
    digest=TEXT,
)


@dataclass(frozen=True)
class DeliveryIngestResult:
    """Lines from the valid deliveries in a folder, and the rejected files."""

    lines: DataFrame
    refused: DataFrame


def ingest_deliveries(
    spark: SparkSession, inbox: Inbox, quarantine: str
) -> DeliveryIngestResult:
    """Read each delivery once, and list rejected files in ``quarantine`` with the reason."""
    decoded = materialize(decode_deliveries(inbox, inbox.read(spark)))
    rejected = publish_table(
        validate_deliveries(decoded).dropna(subset="reason").drop("digest"), quarantine
    )
    return DeliveryIngestResult(get_delivery_lines(decoded, rejected), rejected)


def load_deliveries(spark: SparkSession, inbox: Inbox, root: str) -> DataFrame:
    """Load files not yet in the ledger into the Parquet warehouse at ``root``.

    Returns the ledger, in which each file is ``loaded``, ``refused`` or a ``duplicate`` of a loaded
    one. A run records its entries as pending, writes its facts under the same load ID, and only
    then commits the entries to the ledger. After an interruption, pending entries whose facts were
    written are committed, and the remaining files are reprocessed.
    """
    warehouse = Warehouse.at(spark, root)
    ledger = ParquetTable(spark, f"{root}/delivery_ledger.parquet", LEDGER_SCHEMA)
    pending = ParquetTable(spark, f"{root}/pending_deliveries.parquet", LEDGER_SCHEMA)
    for load_id in pending.load_ids():
        if warehouse.facts.has_load(load_id):
            ledger.adopt(pending, load_id)

    ledger_df = ledger.read()
    new_files = _find_new_files(inbox.read(spark), ledger_df)
    if new_files is None:
        log.info("no new deliveries in %s", inbox.path)
        return ledger_df

    load_id = generate_unique_name()
    with (
        staged(decode_deliveries(inbox, new_files)) as decoded,
        staged(_with_status(validate_deliveries(decoded), ledger_df)) as file_statuses,
    ):
        accepted = get_delivery_lines(
            decoded, file_statuses.filter(F.col("status") != "loaded")
        )
        lines = prepare_lines_for_load(accepted, DELIVERY_ORDER)
        run_concurrently(
            spark,
            lambda: pending.append(
                _build_ledger_entries(file_statuses, accepted), load_id
            ),
            lambda: load_dimensions(lines, warehouse, ProductMatch.VARIANT),
        )
        facts = resolved_facts(lines, warehouse.read(), ProductMatch.VARIANT)
        log.info("sales_fact: %d rows inserted", warehouse.facts.append(facts, load_id))
    ledger.adopt(pending, load_id)
    return ledger.read()


def _find_new_files(files: DataFrame, ledger_df: DataFrame) -> DataFrame | None:
    """Return files not in the ledger, or None. Files older than every new file are never opened."""
    new_files = files.join(ledger_df, "file_name", "left_anti")
    (min_modified,) = new_files.agg(F.min(F.unix_micros("modified"))).first()
    if min_modified is None:
        return None
    return new_files.filter(
        F.col("modified") >= F.timestamp_micros(F.lit(min_modified))
    )


def _with_status(validation_results: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, deduplicating by content digest.

    The first file by name for each digest is loaded, unless that digest was already loaded.
    """
    valid_files = validation_results.dropna(subset="digest")
    first_per_digest = valid_files.groupBy("digest").agg(
        F.min("file_name").alias("file_name")
    )
    files_to_load = first_per_digest.join(
        ledger_df.filter(F.col("status") == "loaded"), "digest", "left_anti"
    )
    flags = files_to_load.select("file_name", F.lit(True).alias("new"))
    flagged = validation_results.join(flags, "file_name", "left")
    status = F.when(F.col("reason").isNotNull(), "refused").when(F.col("new"), "loaded")
    return flagged.withColumn("status", status.otherwise("duplicate")).drop("new")


def _build_ledger_entries(file_statuses: DataFrame, accepted: DataFrame) -> DataFrame:
    file_metrics = accepted.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count("invoice_no").alias("loaded_lines"),
        F.sum(F.when(F.col("invoice_no").isNotNull(), checked_line_total())).alias(
            "revenue"
        ),
    )
    return file_statuses.join(file_metrics, "file_name", "left").fillna(0)
