"""Star schema warehouse with four dimensions and one fact table, in Parquet or a database."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.schemas import StarSchema
from tallyhouse.sources.database import Database, DatabaseTable
from tallyhouse.sources.tables import ParquetTable, Table

# In load order: dimension rows are written before the facts that reference them.
STAR_TABLE_SCHEMAS = {
    "country_dimension": schemas.COUNTRY_DIMENSION_SCHEMA,
    "customer_dimension": schemas.CUSTOMER_DIMENSION_SCHEMA,
    "product_dimension": schemas.PRODUCT_DIMENSION_SCHEMA,
    "time_dimension": schemas.TIME_DIMENSION_SCHEMA,
    "sales_fact": schemas.SALES_FACT_SCHEMA,
}
_ALL_TABLE_SCHEMAS = STAR_TABLE_SCHEMAS | {
    "rejected_customers": schemas.REJECTED_CUSTOMERS_SCHEMA
}
_SURROGATE_KEYS = {
    f"{name}_dimension": f"{name}_id" for name in ("country", "product", "time")
}

Stored = TypeVar("Stored", bound=Table)


@dataclass(frozen=True)
class Warehouse(Generic[Stored]):
    """The five star schema tables, plus a log of customer rows rejected during loads."""

    spark: SparkSession
    countries: Stored
    customers: Stored
    products: Stored
    times: Stored
    facts: Stored
    rejected_customers: Stored

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, copy_of: str | None = None
    ) -> Warehouse[ParquetTable]:
        """Return a warehouse backed by ``<root>/<name>.parquet`` tables, which need not exist yet.

        With ``copy_of``, the warehouse starts as a shallow clone of the one at that path. It shares
        the source files until it rewrites them, so a trial load only stores the data it adds.
        """
        tables = [
            ParquetTable(
                spark,
                f"{root}/{name}.parquet",
                schema,
                copy_of and f"{copy_of}/{name}.parquet",
            )
            for name, schema in _ALL_TABLE_SCHEMAS.items()
        ]
        return cls(spark, *tables)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse[ParquetTable]:
        """Open an existing Parquet warehouse. A wrong path raises instead of reading as empty."""
        warehouse = cls.at(spark, root)
        if not any(
            table.folder.current().exists() for table in warehouse.tables().values()
        ):
            raise FileNotFoundError(f"no warehouse at {root}")
        return warehouse

    @classmethod
    def in_database(
        cls, spark: SparkSession, database: Database
    ) -> Warehouse[DatabaseTable]:
        """Return a warehouse backed by database tables, which need not exist yet."""
        # Partition fact reads by time, because the data may be heavily skewed by customer.
        partition_columns = {"sales_fact": "time_id"}
        generated_keys = _SURROGATE_KEYS if database.generates_ids else {}
        tables = []
        for name, schema in _ALL_TABLE_SCHEMAS.items():
            key = partition_columns.get(name, schema.names[0])
            tables.append(
                DatabaseTable(
                    spark, database, name, schema, key, generated_keys.get(name)
                )
            )
        return cls(spark, *tables)

    def tables(self) -> dict[str, Stored]:
        """Return the star schema tables by name, dimensions first."""
        tables = self.countries, self.customers, self.products, self.times, self.facts
        return dict(zip(STAR_TABLE_SCHEMAS, tables))

    def create(self) -> None:
        """Create any missing star schema tables."""
        for table in self.tables().values():
            table.create()

    def read(self) -> StarSchema:
        """Read the current contents of the star schema.

        Parquet reads are snapshots. Fact files are listed first so that a concurrent load cannot
        leave orphaned facts in the result. Database tables are queried on every use.
        """
        facts = self.facts.read()
        dimensions = self.countries, self.customers, self.products, self.times
        return StarSchema(*[table.read() for table in dimensions], facts)

    def sql(self, query: str, parameters: dict | None = None) -> DataFrame:
        """Register each star schema table as a temporary view of the same name and run a query."""
        for name, df in zip(STAR_TABLE_SCHEMAS, self.read()):
            df.createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)
