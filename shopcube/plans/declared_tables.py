"""The store as declared tables of Spark's catalog, which can be dropped and recreated.

Every reset gives the tables new folders, so nothing stored before can be read
through them.  The old folders stay until the owner of the storage removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import store
from shopcube.plans.store_jobs import DEFAULT_BATCH_TS, judged_extracts
from shopcube.session import materialize, run_dir
from shopcube.sources import tables

#: Name and columns of each table; a table stands behind those it refers to.
DECLARED = {
    "customers": schemas.CUSTOMERS,
    "orders": schemas.ORDERS,
    "deliveries": schemas.DELIVERIES,
    "shopping_cart": schemas.SHOPPING_CART,
    "reviews": schemas.REVIEWS,
}


class DeclaredStore:
    """The tables of ``DECLARED`` in the catalog's ``database``, stored below ``base``."""

    def __init__(self, spark: SparkSession, database: str, base: str):
        self.spark = spark
        self.database = database
        self.base = base

    def reset(self) -> None:
        """Drop the tables that exist, referring ones first, and create all of them empty."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.base}'")
        for name in reversed(DECLARED):
            self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
        run = uuid.uuid4().hex[:12]
        for name, schema in DECLARED.items():
            # a table with a folder of its own is external: dropping it removes no files
            self.spark.catalog.createTable(f"`{self.database}`.`{name}`", f"{self.base}/{name}-{run}", "parquet", schema)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")

    def load(self, rows: dict[str, DataFrame]) -> None:
        """Append rows to the tables named, parents first."""
        for name in (n for n in DECLARED if n in rows):
            rows[name].select(*DECLARED[name].fieldNames()).write.insertInto(f"`{self.database}`.`{name}`")

    def counts(self, label: str) -> DataFrame:
        """One row per table: table_name and its number of rows as ``label``."""
        counted = [self.table(name).agg(F.count("*").alias(label)).select(F.lit(name).alias("table_name"), label) for name in DECLARED]
        return reduce(DataFrame.unionByName, counted)


def reset_and_reload(declared: DeclaredStore, rows: dict[str, DataFrame]) -> DataFrame:
    """Reset the filled store, load ``rows`` and count each table's rows at every step."""
    before = materialize(declared.counts("rows_before"))
    declared.reset()
    after = materialize(declared.counts("rows_after_reset"))
    declared.load(rows)
    return before.join(after, "table_name").join(declared.counts("rows_reloaded"), "table_name")


def store_table_reset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = lambda name: tables.load(spark, tables_dir, name)
    accepted, _ = judged_extracts(spark, tables_dir)
    extracts = {name.removeprefix("shop_"): rows for name, rows in accepted.items()}
    parents = load("shop_customers"), load("product_catalog")
    base = run_dir(spark, "declared_store")
    declared = DeclaredStore(spark, "shop_" + base[-12:], base)
    declared.reset()
    declared.load({**extracts, "shopping_cart": store.append_cart_items(*parents, load("cart_adds"), DEFAULT_BATCH_TS).accepted,
                   "reviews": store.append_reviews(*parents, load("review_rows")).accepted})
    return reset_and_reload(declared, extracts)
