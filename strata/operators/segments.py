"""Segment profiles: sizes, flag rates, demographic match rates, silhouettes per labelled row.

Every function takes a DataFrame of labelled rows (a segment column beside the data),
so it works on any stored cluster assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import clustering
from strata.session import checkpoint


def segment_sizes(labelled: DataFrame, segment: str = "segment") -> DataFrame:
    return labelled.groupBy(segment).agg(F.count(F.lit(1)).cast("bigint").alias("households"))


def flag_rates(labelled: DataFrame, flags: Sequence[str], segment: str = "segment") -> DataFrame:
    """Share of rows with each 0/1 flag at 0 and at 1 per segment; both values always appear."""
    long = labelled.select(segment, F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("v")) for f in flags])).alias("_e")) \
        .select(segment, "_e.flag", "_e.v")
    per = long.groupBy(segment, "flag").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("v") == 1).alias("ones"))
    return per.select(segment, "flag", F.explode(F.array(F.lit(0), F.lit(1))).alias("value"), "n", "ones") \
        .select(segment, "flag", "value",
                F.when(F.col("value") == 1, F.col("ones") / F.col("n"))
                .otherwise((F.col("n") - F.col("ones")) / F.col("n")).alias("share"))


def demographic_match(labelled: DataFrame, demographics: DataFrame, key: str, segment: str = "segment") -> DataFrame:
    """Per segment: rows, rows with a demographics row on file, the rest, and the matched share."""
    keys = demographics.select(F.col(key).alias("_dk")).distinct().withColumn("_has", F.lit(1))
    j = labelled.join(keys, labelled[key] == keys["_dk"], "left")
    agg = j.groupBy(segment).agg(F.count(F.lit(1)).cast("bigint").alias("households"),
                                 F.count("_has").cast("bigint").alias("matched"))
    return agg.select(segment, "households", "matched", (F.col("households") - F.col("matched")).alias("unmatched"),
                      (F.col("matched") / F.col("households")).alias("matched_share"))


def labelled_with_category(labelled: DataFrame, demographics: DataFrame, key: str, category: str,
                           segment: str = "segment") -> DataFrame:
    """Labelled rows joined to one demographic column; rows without demographics drop out."""
    d = demographics.select(F.col(key).alias("_dk"), F.col(category).alias("category"))
    return labelled.join(d, labelled[key] == d["_dk"], "inner").select(segment, "category")


def rank_within_groups(df: DataFrame, group: str, order: Sequence[str], out: str = "rank",
                       small_limit: int = 200_000) -> DataFrame:
    """1-based row number within each group by ``order`` (ascending, unique within a group).

    When there are at most ``small_limit`` rows (counted first) a window per group is
    used. Above that, rows are range-partitioned on (group, order), so one large group is
    spread over many tasks; the rows per (partition, group) are counted (a number per
    pair, which is small when groups are few, as segments are), turned into offsets, and
    added to a row number inside each partition.
    """
    spark = df.sparkSession
    base = checkpoint(df)
    if base.count() <= small_limit:
        w = Window.partitionBy(group).orderBy(*order)
        return base.withColumn(out, F.row_number().over(w).cast("int"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = checkpoint(base.repartitionByRange(parts, group, *order).withColumn("_pid", F.spark_partition_id()))
    counts = sorted((r["_pid"], r[group], r["n"]) for r in
                    tagged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("n")).collect())
    seen: dict = {}
    offsets = []
    for pid, g, n in counts:
        offsets.append((pid, g, seen.get(g, 0)))
        seen[g] = seen.get(g, 0) + n
    off = spark.createDataFrame(offsets, f"_pid int, {group} {dict(df.dtypes)[group]}, _off bigint")
    w = Window.partitionBy("_pid", group).orderBy(*order)
    return (tagged.join(F.broadcast(off), ["_pid", group])
            .withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("int")).drop("_pid", "_off"))


def silhouette_by_segment(points: DataFrame, key: str, columns: Sequence[str], segment: str = "segment",
                          per_cluster: int | None = None, seed: int = 7) -> DataFrame:
    """Plain-Euclidean silhouette per row with its rank within the segment (1 = highest, ties by key)."""
    pts = clustering.prepare_points(points, key, columns)
    labels = points.select(F.col(key).cast("bigint").alias("_id"), F.col(segment).cast("int").alias("cluster"))
    rows, _ = clustering.silhouette_samples(pts, len(columns), labels, per_cluster=per_cluster, seed=seed)
    ranked = rank_within_groups(rows.withColumn("_neg", -F.col("silhouette")), "cluster", ["_neg", "_id"])
    return ranked.select(F.col("_id").alias(key), F.col("cluster").alias(segment), "silhouette", "rank")


def silhouette_score(points: DataFrame, key: str, columns: Sequence[str], segment: str = "segment",
                     per_cluster: int | None = None, seed: int = 7) -> DataFrame:
    """Mean silhouette and the number of rows; exact, or from per-segment samples of ``per_cluster``."""
    pts = clustering.prepare_points(points, key, columns)
    labels = points.select(F.col(key).cast("bigint").alias("_id"), F.col(segment).cast("int").alias("cluster"))
    rows, _ = clustering.silhouette_samples(pts, len(columns), labels, per_cluster=per_cluster, seed=seed)
    return rows.agg(F.avg("silhouette").alias("score"), F.count(F.lit(1)).cast("bigint").alias("rows"))
