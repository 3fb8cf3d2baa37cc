"""Type-2 slowly changing dimensions replayed from a call log.

The warehouse receives calls in a log: adds that open a business key's
first version, and updates that change one tracked attribute (a customer's
city, a product's price).  Calls apply in the order of ``logged_at`` then
``seq``.  Replaying them one by one gives, per call, one of:

* ``invalid``     - a required value is null or a text is too long;
* ``key_exists``  - an add for a key that already has a current version;
* ``unknown_key`` - an update for a null key or one with no current version yet;
* no-op           - an update to the value the key already has, at any time;
* ``not_later``   - an update not later than the current version's start;
* accepted        - an add, or an update that closes the current version at
                    its instant and opens a new one there.

The replay here is set-based.  Every business key has exactly one accepted
add (its first valid one); the updates after it are grouped by instant.  The
outcome of a group depends only on the value the key holds when the group
starts: updates equal to it are no-ops, the first that differs opens a
version, and later updates at the same instant to yet another value are
``not_later``.  A
group whose updates all carry one value therefore always ends on that
value, whatever came before, so the value entering the next group is known
without looking further back.  Only runs of same-instant groups carrying
several values need their predecessor's result; they are resolved by doubling
(see ``_settle_groups``), whatever their length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcube.functions.columns import first_reason, too_long
from shopcube.operators.keys import dense_ids
from shopcube.operators.sequences import month_slice, next_in_key, previous_in_key
from shopcube.session import materialize

KEY_LIMIT = 20
TEXT_LIMIT = 100
POSITION = ("logged_at", "seq")


@dataclass(frozen=True)
class Dimension:
    """How one dimension is fed from the log."""
    key: str
    add_kind: str
    update_kind: str
    attributes: tuple[str, ...]   # stored on every version, in output order
    tracked: str                  # the attribute updates change
    required: tuple[str, ...]     # must be non-null on an add
    long_texts: tuple[str, ...]   # limited to TEXT_LIMIT characters
    update_required: tuple[str, ...]  # must be non-null on an update


CUSTOMERS = Dimension(
    key="customer_id", add_kind="add_customer", update_kind="update_city",
    attributes=("name", "email", "city"), tracked="city",
    required=("customer_id", "name"), long_texts=("name", "email", "city"),
    update_required=(),
)

PRODUCTS = Dimension(
    key="product_id", add_kind="add_product", update_kind="update_price",
    attributes=("name", "category", "price"), tracked="price",
    required=("product_id", "name", "price"), long_texts=("name", "category"),
    update_required=("price",),
)


class Replay(NamedTuple):
    versions: DataFrame   # id, key, attributes, start_date, end_date, is_current
    rejected: DataFrame   # seq, kind, reason
    noops: DataFrame      # seq, kind
    positions: DataFrame  # id, key, logged_at, seq of the call that opened the version


def distinct_calls(log: DataFrame) -> DataFrame:
    """The log with resent copies (same ``seq``) counted once."""
    return log.dropDuplicates(["seq"])


def _before(t: Column, s: Column, t2: Column, s2: Column) -> Column:
    """Position (t, s) strictly before (t2, s2)."""
    return (t < t2) | ((t == t2) & (s < s2))


def _accepted_adds(calls: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """Split the adds into the accepted first add per key and the rejected rest."""
    adds = calls.where(F.col("kind") == dim.add_kind)
    invalid = F.lit(False)
    for name in dim.required:
        invalid = invalid | F.col(name).isNull()
    invalid = invalid | too_long(dim.key, KEY_LIMIT)
    for name in dim.long_texts:
        invalid = invalid | F.coalesce(too_long(name, TEXT_LIMIT), F.lit(False))
    adds = adds.withColumn("_invalid", invalid)
    first = adds.where(~F.col("_invalid")).groupBy(dim.key).agg(
        F.min(F.struct(*POSITION)).alias("_first"))
    judged = materialize(adds.join(first, dim.key, "left").withColumn("reason", first_reason(
        (F.col("_invalid"), "invalid"),
        ((F.col("logged_at") != F.col("_first.logged_at")) | (F.col("seq") != F.col("_first.seq")),
         "key_exists"),
    )))
    accepted = judged.where(F.col("reason").isNull()).select(
        dim.key, *dim.attributes, *POSITION)
    rejected = judged.where(F.col("reason").isNotNull()).select("seq", "kind", "reason")
    return accepted, rejected


def replay_adds(log: DataFrame, dim: Dimension) -> Replay:
    """Versions opened by the add calls alone, numbered in apply order."""
    accepted, rejected = _accepted_adds(distinct_calls(log), dim)
    numbered = dense_ids(accepted, list(POSITION), "id")
    versions = numbered.select(
        "id", dim.key, *dim.attributes, F.col("logged_at").alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit(True).alias("is_current"))
    empty = rejected.limit(0).select("seq", "kind")
    return Replay(versions, rejected, empty, numbered.select("id", dim.key, *POSITION))


def _settle_groups(groups: DataFrame, dim: Dimension) -> DataFrame:
    """Give every same-instant group the value the key holds when it starts.

    ``groups`` has one row per (key, instant) with ``_first`` (value of its
    first update), ``_other`` (struct holding the first value that differs
    from ``_first``, null if all agree) and ``_start`` (struct of the add's
    value, set on the key's first group only).

    A group turns the value it meets into the one it leaves: "if it equals
    ``_if`` then ``_then``, else ``_else``".  Two such steps in a row are one
    step of the same form.  So each round joins every step with the one it
    waits for, which doubles its reach: a chain of n groups takes log2(n)
    rounds.  Groups whose updates agree wait for nothing.
    """
    v = dim.tracked
    boxed = lambda value: F.struct(value.alias(v))

    def leaves(meets: Column) -> Column:
        return F.when(meets[v].eqNullSafe(F.col(f"_if.{v}")), F.col("_then")).otherwise(F.col("_else"))

    first = boxed(F.col("_first"))
    steps = previous_in_key(groups, dim.key, ["logged_at"], "logged_at", "_waits", month_slice("logged_at"))
    steps = steps.select(
        dim.key, "logged_at", "_start", first.alias("_if"),
        F.coalesce("_other", first).alias("_then"), first.alias("_else"),
        F.when(F.col("_other").isNotNull(), F.col("_waits")).alias("_waits"))
    known = leaves(F.col("_start"))
    steps = steps.withColumns({c: F.when(F.col("_start").isNotNull(), known).otherwise(F.col(c)) for c in ("_then", "_else")})
    steps = materialize(steps.drop("_start"))
    while not steps.where(F.col("_waits").isNotNull()).isEmpty():
        before = steps.select(dim.key, F.col("logged_at").alias("_waits"), F.col("_if").alias("_if0"),
                              F.col("_then").alias("_then0"), F.col("_else").alias("_else0"), F.col("_waits").alias("_next"))
        joined = steps.join(before, [dim.key, "_waits"], "left")
        waited = F.col("_waits").isNotNull()
        steps = materialize(joined.select(
            dim.key, "logged_at", F.when(waited, F.col("_if0")).otherwise(F.col("_if")).alias("_if"),
            F.when(waited, leaves(F.col("_then0"))).otherwise(F.col("_then")).alias("_then"),
            F.when(waited, leaves(F.col("_else0"))).otherwise(F.col("_else")).alias("_else"),
            F.col("_next").alias("_waits")))
    left = steps.select(dim.key, "logged_at", F.col("_then").alias("_exit"))
    entered = previous_in_key(left, dim.key, ["logged_at"], "_exit", "_before", month_slice("logged_at"))
    return groups.join(entered.drop("_exit"), [dim.key, "logged_at"]).withColumn(
        "_enter", F.coalesce("_start", "_before")).drop("_before")


def _own_calls(log: DataFrame, dim: Dimension) -> DataFrame:
    """The calls that feed ``dim``, with the columns it needs."""
    return log.where(F.col("kind").isin(dim.add_kind, dim.update_kind)).select(
        "kind", dim.key, *dim.attributes, *POSITION)


def replay_dimension(log: DataFrame, dim: Dimension, numbered: bool = True) -> Replay:
    """Full version history of one dimension from its adds and updates.

    Versions are numbered in the order they were opened or, unless ``numbered``,
    take the ``seq`` of the call that opened them as their id."""
    return replay_calls(distinct_calls(_own_calls(log, dim)), dim, numbered)


def replay_calls(calls: DataFrame, dim: Dimension, numbered: bool = True) -> Replay:
    """:func:`replay_dimension` for ``calls`` that hold every call once."""
    calls = materialize(_own_calls(calls, dim))
    adds, add_rejects = _accepted_adds(calls, dim)
    v = dim.tracked
    add_pos = adds.select(dim.key, F.col("logged_at").alias("_add_t"),
                          F.col("seq").alias("_add_s"), F.col(v).alias("_add_value"))

    updates = calls.where(F.col("kind") == dim.update_kind).join(add_pos, dim.key, "left")
    invalid = F.lit(False)
    for name in dim.update_required:
        invalid = invalid | F.col(name).isNull()
    if v in dim.long_texts:
        invalid = invalid | F.coalesce(too_long(v, TEXT_LIMIT), F.lit(False))
    updates = updates.withColumn("reason", first_reason(
        (F.col("_add_t").isNull() | _before(F.col("logged_at"), F.col("seq"),
                                            F.col("_add_t"), F.col("_add_s")), "unknown_key"),
        (invalid, "invalid"),
        ((F.col("logged_at") == F.col("_add_t")) & F.col(v).eqNullSafe(F.col("_add_value")), "noop"),
        (F.col("logged_at") == F.col("_add_t"), "not_later"),
    ))
    updates = materialize(updates)
    early_rejects = updates.where("reason <> 'noop'").select("seq", "kind", "reason")
    live = updates.where(F.col("reason").isNull()).drop("reason")

    # Per (key, instant): the first value and the first value that differs from it.
    in_group = Window.partitionBy(dim.key, "logged_at").orderBy("seq")
    live = live.withColumn("_first", F.first(v).over(
        in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    live = live.withColumn("_differs", ~F.col(v).eqNullSafe(F.col("_first")))
    groups = live.groupBy(dim.key, "logged_at").agg(
        F.first("_first").alias("_first"),
        F.min(F.when(F.col("_differs"), F.struct("seq", F.struct(F.col(v).alias(v)).alias("s"))))
        .alias("_d"),
        F.first("_add_value").alias("_add_value"),
        F.min("seq").alias("_first_seq"),
    ).withColumn("_other", F.col("_d.s")).withColumn("_other_seq", F.col("_d.seq"))
    first_t = groups.groupBy(dim.key).agg(F.min("logged_at").alias("_first_t"))
    groups = groups.join(first_t, dim.key).withColumn("_start", F.when(
        F.col("logged_at") == F.col("_first_t"), F.struct(F.col("_add_value").alias(v)))
    ).drop("_first_t")
    settled = _settle_groups(groups.drop("_d"), dim).select(
        dim.key, "logged_at", "_enter", "_first", "_first_seq", "_other", "_other_seq")

    judged = materialize(live.join(settled.drop("_first"), [dim.key, "logged_at"]).withColumn(
        "_outcome",
        F.when(~F.col(f"_enter.{v}").eqNullSafe(F.col("_first")),
               F.when(F.col("seq") == F.col("_first_seq"), "opens")
               .when(F.col("_differs"), "not_later").otherwise("noop"))
        .when(F.col("_other_seq").isNull(), "noop")
        .when(F.col("seq") < F.col("_other_seq"), "noop")
        .when(F.col("seq") == F.col("_other_seq"), "opens")
        .when(F.col(v).eqNullSafe(F.col(f"_other.{v}")), "noop")
        .otherwise("not_later")))
    late_rejects = judged.where(F.col("_outcome") == "not_later").select(
        "seq", "kind", F.lit("not_later").alias("reason"))
    noops = judged.where(F.col("_outcome") == "noop").select("seq", "kind") \
        .unionByName(updates.where("reason = 'noop'").select("seq", "kind"))
    carried = [a for a in dim.attributes if a != v]
    opened = judged.where(F.col("_outcome") == "opens").select(dim.key, v, *POSITION).join(
        adds.select(dim.key, *carried), dim.key)
    all_versions = adds.select(dim.key, *dim.attributes, *POSITION).unionByName(
        opened.select(dim.key, *dim.attributes, *POSITION))
    with_ids = dense_ids(all_versions, list(POSITION), "id") if numbered else all_versions.withColumn("id", F.col("seq"))
    history = materialize(next_in_key(with_ids, dim.key, list(POSITION), "logged_at",
                                      "end_date", month_slice("logged_at")))
    versions = history.select(
        "id", dim.key, *dim.attributes, F.col("logged_at").alias("start_date"), "end_date",
        F.col("end_date").isNull().alias("is_current"))
    rejected = add_rejects.unionByName(early_rejects).unionByName(late_rejects)
    return Replay(versions, rejected, noops, history.select("id", dim.key, *POSITION))
