"""Joins: lookups with defaults, key overlap counts, keyed and point-in-time feature lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint

MOST_BROADCAST = 1_000_000  # narrow rows

def join_lookup_default(df: DataFrame, lookup: DataFrame, on: str, value_col: str, out_col: str,
                        default: int = -1) -> DataFrame:
    """Attach ``lookup.value_col`` by exact match on ``on``; no match (or NULL) gives ``default``.

    ``lookup`` must be a literal table of bounded size, so it is broadcast.
    """
    small = lookup.select(F.col(on).alias("_lk_key"), F.col(value_col).alias("_lk_val"))
    joined = df.join(F.broadcast(small), df[on] == small["_lk_key"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_lk_val"), F.lit(default)).cast("int")) \
        .drop("_lk_key", "_lk_val")


def key_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys in ``a``, in ``b`` and in both (a full outer join of distinct keys)."""
    ka = a.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_in_a", F.lit(True))
    kb = b.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_in_b", F.lit(True))
    j = ka.join(kb, "_k", "full")
    return j.agg(
        F.count_if(F.col("_in_a").isNotNull()).cast("bigint").alias("in_a"),
        F.count_if(F.col("_in_b").isNotNull()).cast("bigint").alias("in_b"),
        F.count_if(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()).cast("bigint").alias("in_both"),
    )


def key_coverage(base: DataFrame, first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Counts of base keys, and of base keys also in ``first``, in ``second`` and in both.

    Only keys of ``base`` are ever counted (chained left joins of distinct keys).
    """
    kb = base.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    k1 = first.select(F.col(key).alias("_k")).distinct().withColumn("_in_1", F.lit(True))
    k2 = second.select(F.col(key).alias("_k")).distinct().withColumn("_in_2", F.lit(True))
    j = kb.join(k1, "_k", "left").join(k2, "_k", "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("in_base"),
        F.count_if(F.col("_in_1").isNotNull()).cast("bigint").alias("in_first"),
        F.count_if(F.col("_in_2").isNotNull()).cast("bigint").alias("in_second"),
        F.count_if(F.col("_in_1").isNotNull() & F.col("_in_2").isNotNull()).cast("bigint").alias("in_both"),
    )


def join_match_flag(df: DataFrame, other: DataFrame, key: str, flag_col: str = "matched") -> DataFrame:
    """Left join ``df`` to the distinct keys of ``other`` and record whether each row matched."""
    keys = other.select(F.col(key).alias("_mk")).distinct().withColumn("_m", F.lit(True))
    return df.join(keys, df[key] == keys["_mk"], "left") \
        .withColumn(flag_col, F.col("_m").isNotNull()).drop("_mk", "_m")


@dataclass(frozen=True)
class FeatureLookup:
    """Which features to take from a feature table and how to find the row.

    ``lookup_key`` pairs by position with the table's primary keys (names may differ);
    ``timestamp_lookup_key`` makes the lookup point-in-time against the table's timestamp key.
    ``feature_names`` defaults to every non-key column of the table.
    """

    table_name: str
    lookup_key: tuple[str, ...]
    feature_names: tuple[str, ...] | None = None
    timestamp_lookup_key: str | None = None
    rename: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> dict:
        return {"table_name": self.table_name, "lookup_key": list(self.lookup_key),
                "feature_names": list(self.feature_names) if self.feature_names else None,
                "timestamp_lookup_key": self.timestamp_lookup_key, "rename": dict(self.rename)}

    @staticmethod
    def from_json(d: dict) -> "FeatureLookup":
        return FeatureLookup(d["table_name"], tuple(d["lookup_key"]),
                             tuple(d["feature_names"]) if d.get("feature_names") else None,
                             d.get("timestamp_lookup_key"), dict(d.get("rename") or {}))


def keyed_lookup(base: DataFrame, features: DataFrame, base_keys: Sequence[str], table_keys: Sequence[str],
                 feature_names: Sequence[str]) -> DataFrame:
    """Left equi-join of pruned feature columns; base rows are never lost or multiplied.

    The feature side must be unique on its keys (feature tables enforce it). NULL base
    keys match nothing.
    """
    if len(base_keys) != len(table_keys):
        raise ValueError(f"lookup key {list(base_keys)} does not pair with primary keys {list(table_keys)}")
    clash = set(feature_names) & set(base.columns)
    if clash:
        raise ValueError(f"feature columns already present in the base rows: {sorted(clash)}")
    right = features.select(*[F.col(t).alias(f"_lk_{i}") for i, t in enumerate(table_keys)], *feature_names)
    cond = [base[b] == right[f"_lk_{i}"] for i, b in enumerate(base_keys)]
    out = base.join(right, cond, "left")
    return out.drop(*[f"_lk_{i}" for i in range(len(table_keys))])


def _time_bucket(c: str, bucket_hours: int):
    """Monotone integer bucket of a timestamp: hours since 1970-01-01 divided by ``bucket_hours``.

    Built from the calendar fields, so TIMESTAMP_NTZ values need no time zone.
    """
    hours = F.datediff(F.to_date(F.col(c)), F.lit("1970-01-01")).cast("bigint") * 24 + F.hour(F.col(c))
    return F.floor(hours / F.lit(bucket_hours))


def _busy_buckets(asked: DataFrame, rows_per_task: int) -> DataFrame | None:
    """Buckets of more than ``rows_per_task`` rows with the number of tasks that each needs; None if there are none."""
    busy = checkpoint(asked.groupBy(*asked.columns).agg(F.ceil(F.count("*") / rows_per_task).alias("_tasks")).where("_tasks > 1"))
    found = busy.limit(MOST_BROADCAST + 1).count()
    return None if not found else F.broadcast(busy) if found <= MOST_BROADCAST else busy


def point_in_time_lookup(base: DataFrame, features: DataFrame, base_keys: Sequence[str], base_ts: str,
                         table_keys: Sequence[str], table_ts: str, feature_names: Sequence[str],
                         strict: bool = False, bucket_hours: int = 24, rows_per_task: int = 2_000_000,
                         counted: DataFrame | None = None) -> DataFrame:
    """As-of join: for each base row, the latest feature row with the same key and ``ts <= row time``.

    The whole matched feature row is taken, so a NULL in the newest row is not filled from
    an older one. No match, a NULL key or a NULL time gives NULL features; base rows are
    never lost or multiplied. With ``strict`` the feature time must be before the row time.

    Plan: base and feature rows are unioned and a running ``last(struct, ignorenulls)`` is
    taken over rows ordered by time. To keep one hot key from landing in one task, the
    window is partitioned by (key, time bucket); each bucket is seeded with the latest
    feature row of earlier buckets, found from per-(key, bucket) maxima, which are small.
    Base rows travel through the union whole, so no join back is needed. No inequality
    join and no cross join is used. The base rows of a bucket with more than
    ``rows_per_task`` are spread over several tasks, each with a copy of its feature rows.

    Base rows are counted first. Where ``base`` is costly to compute, as after another lookup,
    ``counted`` may give other rows with the same keys and times; then ``base`` is read once.
    """
    if len(base_keys) != len(table_keys):
        raise ValueError(f"lookup key {list(base_keys)} does not pair with primary keys {list(table_keys)}")
    clash = set(feature_names) & set(base.columns)
    if clash:
        raise ValueError(f"feature columns already present in the base rows: {sorted(clash)}")
    ts_type = dict(base.dtypes)[base_ts]
    feat_ts_type = dict(features.dtypes)[table_ts]
    if ts_type != feat_ts_type:
        raise TypeError(f"time column {base_ts} is {ts_type} but the feature table's {table_ts} is {feat_ts_type}")
    keys = [f"_k{i}" for i in range(len(base_keys))]
    base_cols = base.columns

    valid = F.col(base_ts).isNotNull()
    for b in base_keys:
        valid = valid & F.col(b).isNotNull()

    # Feature rows sort before base rows at equal times (after them when strict); seeds first.
    feat_kind, base_kind = (1, 0) if strict else (0, 1)
    feat_struct = F.struct(*[F.col(f) for f in feature_names])
    feats = features.select(
        *[F.col(t).alias(keys[i]) for i, t in enumerate(table_keys)],
        F.col(table_ts).alias("_ts"), F.lit(feat_kind).alias("_kind"), feat_struct.alias("_feat"),
    ).where(F.col("_ts").isNotNull())
    for k in keys:
        feats = feats.where(F.col(k).isNotNull())
    feats = feats.withColumn("_bucket", _time_bucket("_ts", bucket_hours))
    feat_type = feats.schema["_feat"].dataType
    base_struct = F.struct(*[F.col(c) for c in base_cols])
    # Rows with a NULL key or time match nothing: their keys become NULL and they are spread
    # over negative salt buckets, so they neither meet feature rows nor pile into one task.
    salt = F.pmod(F.xxhash64(base_struct), F.lit(1024))
    base_all = base.select(
        *[F.when(valid, F.col(b)).alias(keys[i]) for i, b in enumerate(base_keys)],
        F.col(base_ts).alias("_ts"), F.lit(base_kind).alias("_kind"),
        F.lit(None).cast(feat_type).alias("_feat"), base_struct.alias("_base"),
        F.when(valid, _time_bucket(base_ts, bucket_hours)).otherwise(F.lit(-1) - salt).alias("_bucket"),
    )
    asked = (base if counted is None else counted).select(
        *[F.col(b).alias(k) for b, k in zip(base_keys, keys, strict=True)], _time_bucket(base_ts, bucket_hours).alias("_bucket")).dropna()
    busy = _busy_buckets(asked, rows_per_task)
    base_type = base_all.schema["_base"].dataType

    # Seeds: for each (key, bucket) holding base rows, the newest feature row of earlier buckets.
    last_per_bucket = feats.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct("_ts", "_feat"), F.col("_ts")).alias("_last"))
    last_type = last_per_bucket.schema["_last"].dataType
    base_buckets = asked.distinct()
    grid = (last_per_bucket.unionByName(base_buckets.withColumn("_last", F.lit(None).cast(last_type)))
            .groupBy(*keys, "_bucket").agg(F.max("_last").alias("_last")))
    w_prev = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (grid.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(w_prev).alias("_prev"))
             .where(F.col("_prev").isNotNull())
             .join(base_buckets, [*keys, "_bucket"], "left_semi")
             .select(*keys, "_bucket", F.col("_prev._ts").alias("_ts"), F.lit(-1).alias("_kind"),
                     F.col("_prev._feat").alias("_feat")))

    cols = [*keys, "_bucket", "_ts", "_kind", "_feat"]
    no_base = F.lit(None).cast(base_type).alias("_base")
    known, asking = feats.select(*cols, no_base).unionByName(seeds.select(*cols, no_base)), base_all.select(*cols, "_base")
    spread = [*keys, "_bucket"]
    if busy is not None:
        spread.append("_task")
        tasks = F.coalesce("_tasks", F.lit(1).cast("long"))
        known = known.join(busy, [*keys, "_bucket"], "left").withColumn("_task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("_tasks")
        asking = asking.join(busy, [*keys, "_bucket"], "left").withColumn("_task", F.pmod(F.xxhash64("_base"), tasks)).drop("_tasks")
    unioned = known.unionByName(asking)
    w = (Window.partitionBy(*spread)
         .orderBy(F.when(F.col("_kind") == -1, 0).otherwise(1), "_ts", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (unioned.select("_kind", "_base", F.last("_feat", ignorenulls=True).over(w).alias("_m"))
               .where(F.col("_kind") == base_kind))
    return matched.select(*[F.col(f"_base.{c}").alias(c) for c in base_cols],
                          *[F.col(f"_m.{f}").alias(f) for f in feature_names])

