"""Z-score scaling with the population stddev; MLlib's ``StandardScaler`` uses the sample stddev."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tallyhouse.session import create_small_dataframe

SCALER_SCHEMA = build_schema(
    position=INT, feature=TEXT, mean=DOUBLE, deviation=DOUBLE, row_count=LONG
)


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation (0 if constant) over ``row_count`` rows."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the feature statistics in a single pass."""
        means = [
            F.coalesce(F.avg(F.col(name).cast("double")), F.lit(0.0))
            for name in features
        ]
        # Detect constant features by min and max, since their stddev may come out as 1e-16.
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in features
        ]
        stats = df.agg(F.array(*means), F.array(*stddevs), F.count("*")).first()
        return cls(tuple(features), tuple(stats[0]), tuple(stats[1]), stats[2])

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Load a scaler from the output of :meth:`to_table`."""
        _, features, means, stddevs, counts = zip(*sorted(stats_df.collect()))
        return cls(features, means, stddevs, counts[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature."""
        indexed_stats = enumerate(zip(self.features, self.means, self.deviations))
        return create_small_dataframe(
            spark,
            [(i, *stats, self.row_count) for i, stats in indexed_stats],
            SCALER_SCHEMA,
        )

    @property
    def factors(self) -> list[float]:
        """The scale factor of each feature: 1 / stddev, or 0 for a constant feature."""
        return [1 / stddev if stddev else 0.0 for stddev in self.deviations]

    def scores(self) -> list[Column]:
        """Return a z-score expression for each feature."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_z`` column for each feature."""
        return df.withColumns(
            {f"{name}_z": z for name, z in zip(self.features, self.scores())}
        )
