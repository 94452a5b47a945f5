"""Customer feature helpers for comparing Spark models with in-memory reference models."""

import hashlib
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pandas as pd

from tallyhouse.queries import mining_sql
from tests import tables
from tests.compare import run_sql


def load_customer_features(data_dir: str) -> pd.DataFrame:
    """Load all features and model inputs, indexed by customer ID, in seeded shuffle order."""
    sql = f"""
        SELECT f.* REPLACE (f.total_price::DOUBLE AS total_price),
               fractional_year, month_sin, month_cos
        FROM ({mining_sql.CUSTOMER_FEATURES}) f
        JOIN ({mining_sql.SPEND_MODEL_INPUTS}) USING (customer_id)
    """
    features = run_sql(sql, data_dir).to_pandas().set_index("customer_id")
    features["recency_days"] = (
        features.last_purchase.max() - features.last_purchase
    ).dt.days
    return features.loc[
        sorted(
            features.index,
            key=lambda customer_id: hashlib.md5(f"42:{customer_id}".encode()).digest(),
        )
    ]


def write_customer_spend_data(output_dir: Path, *amounts: int) -> str:
    """Write one single-purchase customer per amount and return the data directory."""
    timestamps = [tables.NOON + timedelta(days=40 * n) for n in range(len(amounts))]
    return tables.write(
        output_dir,
        time_dimension=[
            (n, ts, ts.year, ts.month, ts.day) for n, ts in enumerate(timestamps)
        ],
        sales_fact=[
            (n, 1, n, "100", 1, 1, Decimal(amount)) for n, amount in enumerate(amounts)
        ],
    )
