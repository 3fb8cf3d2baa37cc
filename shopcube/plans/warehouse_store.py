"""A stored warehouse that takes in calls load by load.

A call can only change what comes after it in its own key's history.  So a load
replays the dimension calls of the keys that it touches, and binds its own orders
and those stored orders that stand behind a new call of their customer or product.
Everything else stays as it is; a load's cost follows its calls.

Each load is committed as one version that holds only changed rows: the histories
of the touched keys, the bound orders and the outcomes of the replayed calls.
Readers take the newest rows of each key.  What depends on the whole warehouse is
left to them: numbering the versions, and which of several orders with one id counts.
A version is known by ``seq`` of the call that opened it until then.  An order is
stored with what the reports need of its customer and product, so that they need not
join every order again after each load: a call that changes a version comes before the
orders bound to it, which are then bound anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import facts as fact_ops
from shopcube.operators import scd2
from shopcube.operators.keys import dense_ids
from shopcube.plans import warehouse
from shopcube.session import materialize
from shopcube.sources import snapshots

DIMENSIONS = {"customers": scd2.CUSTOMERS, "products": scd2.PRODUCTS}
#: What an order keeps of the versions it is bound to.
BOUND = {"customers": {"name": "customer_name", "city": "customer_city"},
         "products": {"name": "product_name", "price": "product_price"}}


def _position() -> Column:
    return F.struct("logged_at", "seq")


def _newest_of_key(rows: DataFrame, key: str) -> DataFrame:
    newest = F.max("load").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where(F.col("load") == F.col("_newest")).drop("_newest")


def _newest_of_call(rows: DataFrame) -> DataFrame:
    return rows.groupBy("seq").agg(F.max_by(F.struct(*rows.columns), "load").alias("_row")).select("_row.*")


def _once(calls: DataFrame) -> DataFrame:
    return calls.dropDuplicates(["seq"])


class StoredWarehouse:
    """Dimensions, facts and rejected calls below the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _rows(self, table: str) -> DataFrame | None:
        paths = snapshots.batch_paths(self.spark, self.base, table)
        return self.spark.read.parquet(*paths) if paths else None

    def _with_stored(self, new: DataFrame, table: str, touched: DataFrame, key: str) -> DataFrame:
        stored = self._rows(table)
        return new if stored is None else new.unionByName(stored.join(touched, key, "left_semi")).dropDuplicates(["seq"])

    def is_empty(self) -> bool:
        return snapshots.latest_version(self.spark, self.base) is None

    def load(self, calls: DataFrame, number: int | None = None) -> int | None:
        """Take in ``calls``; returns the committed version, None without calls.

        Calls may come in any order and repeatedly.  A ``number`` that is committed
        already is left as it is, which makes a repeated load harmless."""
        if number is None:
            number = snapshots.next_version(self.spark, self.base)
        elif snapshots.is_committed(self.spark, self.base, number):
            return number
        calls = materialize(_once(calls))
        if calls.isEmpty():
            return None
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            replays = dict(zip(DIMENSIONS, pool.map(partial(self._replay, calls), DIMENSIONS)))
        changed = {name: versions for name, (versions, _, _) in replays.items()}
        orders = self._orders_to_bind(calls, {name: since for name, (_, _, since) in replays.items()})
        bound = orders
        for name, dim in DIMENSIONS.items():
            versions, stored = changed[name], self._rows(name)
            if stored is not None:
                keys = orders.select(dim.key).distinct()
                unchanged = _newest_of_key(stored.join(keys, dim.key, "left_semi"), dim.key).drop("load")
                versions = materialize(versions.unionByName(unchanged.join(replays[name][2], dim.key, "left_anti")))
            positions = versions.select(F.col("opened_by").alias("id"), dim.key, F.col("start_date").alias("logged_at"), F.col("opened_by").alias("seq"))
            bound_id = f"{name[:-1]}_dim_id"
            kept = versions.select(F.col("opened_by").alias(bound_id), *(F.col(c).alias(as_) for c, as_ in BOUND[name].items()))
            bound = fact_ops.bind_as_of(bound, positions, dim.key, bound_id).join(kept, bound_id, "left")
        outcomes = replays["customers"][1].unionByName(replays["products"][1])
        dimension_calls = calls.where(F.col("kind") != "add_order")
        tables = {**changed, "orders": bound, "outcomes": outcomes}
        return snapshots.commit(self.spark, self.base, {
            "calls": dimension_calls, **{name: rows.withColumn("load", F.lit(number)) for name, rows in tables.items()}}, version=number)

    def _replay(self, calls: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The new histories of the keys that ``calls`` touch, the outcomes of these
        keys' calls, and each key's first new call."""
        dim = DIMENSIONS[name]
        own = F.col("kind").isin(dim.add_kind, dim.update_kind)
        since = materialize(calls.where(own).groupBy(dim.key).agg(F.min(_position()).alias(f"{name}_since")))
        known = materialize(self._with_stored(calls.where(own), "calls", since, dim.key).where(own))
        replay = scd2.replay_dimension(known, dim, numbered=False)
        versions = replay.versions.withColumnRenamed("id", "opened_by").drop("is_current")
        return versions, known.select("seq", "kind").join(replay.rejected.select("seq", "reason"), "seq", "left"), since

    def _orders_to_bind(self, calls: DataFrame, since: dict[str, DataFrame]) -> DataFrame:
        """The orders of ``calls`` and the stored ones behind a new call of their keys."""
        orders, stored = fact_ops.order_calls(calls), self._rows("orders")
        first = min((row[0] for name, keys in since.items() if (row := keys.agg(F.min(f"{name}_since.logged_at")).first())[0]), default=None)
        if stored is None or first is None:
            return orders
        behind = stored.select(orders.columns).where(F.col("logged_at") >= warehouse.instant(first))
        for name, keys in since.items():
            behind = behind.join(keys, DIMENSIONS[name].key, "left")
        moved = (_position() > F.col("customers_since")) | (_position() > F.col("products_since"))
        return materialize(orders.unionByName(behind.where(moved).select(orders.columns)).dropDuplicates(["seq"]))

    def compact(self) -> None:
        """Fold the loads so far into one version, which keeps reads fast."""
        snapshots.compact(self.spark, self.base, {
            "calls": _once, "orders": _newest_of_call, "outcomes": _newest_of_call,
            **{name: partial(_newest_of_key, key=dim.key) for name, dim in DIMENSIONS.items()}})

    def versions(self, name: str, numbered: bool = False) -> DataFrame:
        """The history of ``customers`` or ``products``.  ``id`` is the number of the
        call that opened a version or, if ``numbered``, the version's place in time."""
        dim = DIMENSIONS[name]
        rows = _newest_of_key(self._rows(name), dim.key)
        rows = dense_ids(rows, ["start_date", "opened_by"], "id") if numbered else rows.withColumn("id", F.col("opened_by"))
        return rows.select("id", dim.key, *dim.attributes, "start_date", "end_date", F.col("end_date").isNull().alias("is_current"), "opened_by")

    def _judged(self) -> DataFrame:
        return fact_ops.judge_orders(_newest_of_call(self._rows("orders")))

    def _accepted(self) -> DataFrame:
        """The orders that :meth:`_judged` accepts, found with a single shuffle."""
        of_order = self._rows("orders").where(F.col("order_id").isNotNull()).repartition("order_id")
        newest = F.row_number().over(Window.partitionBy("order_id", "seq").orderBy(F.col("load").desc()))
        first = F.row_number().over(Window.partitionBy("order_id").orderBy("logged_at", "seq"))
        valid = of_order.withColumn("_newest", newest).where("_newest = 1").where(fact_ops.own_reason().isNull())
        return valid.withColumn("_first", first).where("_first = 1").withColumn("order_date", F.coalesce("order_date", "logged_at"))

    def facts(self, numbered: bool = False) -> DataFrame:
        """One row per accepted order, bound to versions by their ``id`` (see ``versions``)."""
        facts = self._accepted()
        for name in DIMENSIONS if numbered else ():
            bound = f"{name[:-1]}_dim_id"
            ids = self.versions(name, numbered=True).select(F.col("opened_by").alias(bound), "id")
            facts = facts.join(ids, bound).drop(bound).withColumnRenamed("id", bound)
        return facts.select(*schemas.FACTS.fieldNames(), "logged_at")

    def rejected(self) -> DataFrame:
        """Every rejected call with its reason: seq, kind, reason."""
        calls = _newest_of_call(self._rows("outcomes")).select("seq", "kind", "reason")
        return calls.unionByName(self._judged().select("seq", "kind", "reason")).where(F.col("reason").isNotNull())

    def summary(self) -> DataFrame:
        """Every fact with its customer and product as they were, for the reports of
        :mod:`shopcube.plans.warehouse`, and ``logged_at`` of its call."""
        return self._accepted().select(*warehouse.DOCUMENT_COLUMNS, "logged_at")
