"""Exact quantiles of many groups at once, and mapping columns onto a normal distribution by them.

Order statistics come from a sort over the cluster: equal values are counted first, the counts are
range-partitioned by group and value, and what earlier partitions hold gives every value its ranks. So no
task needs all values of a group.

The landmarks of a column are ``min(1000, n)`` evenly spaced quantiles, exact or sketched; the mapping runs
as a vectorised pandas UDF. Ties average the upward and downward interpolation, the minimum and maximum map
to 0 and 1, and probabilities are clipped to ``[1e-7, 1 - 1e-7]`` before the inverse normal. NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from strata.session import checkpoint, ship_package

CLIP = 1e-7
_inv_cdf = np.vectorize(NormalDist().inv_cdf, otypes=[float])


def count_values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """``name``, ``value`` and ``n`` for every distinct non-NULL value of each column, within each ``keep``."""
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns)))
    return df.select(*keep, cells.alias("_cell")).select(*keep, "_cell.*").where("value IS NOT NULL").groupBy(*keep, "name", "value").agg(F.count("*").alias("n"))


def rank_values(counted: DataFrame) -> DataFrame:
    """Rows (name, value, n) with ``first``, the number of smaller values under the name, and ``total``, that of all.

    A name and value may occur once only.
    """
    placed = checkpoint(counted.select("name", "value", "n").repartitionByRange("name", "value").withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy("name", "_part").agg(F.sum("n").alias("_n"))  # one row for each name in a task
    earlier = Window.partitionBy("name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("name", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy("name")).alias("total"))
    below = Window.partitionBy("name", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("_below", F.coalesce(F.sum("n").over(below), F.lit(0))).join(parts, ["name", "_part"])
    return ranked.select("name", "total", "value", "n", (F.col("_before") + F.col("_below")).alias("first"))


def add_scores(df: DataFrame, scores: dict[str, str], steps: int = 5) -> DataFrame:
    """Rate columns from 1 to ``steps`` by the share of rows with a smaller value; ``scores`` maps a column to its score's name.

    Equal values get equal scores, and NULL counts as smaller than any value.
    """
    value = {c: F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in scores}
    ranked = rank_values(count_values(df.select(*(v.alias(c) for c, v in value.items())), list(scores)))
    score = F.floor(F.lit(steps) * F.col("first") / F.col("total")).cast("int") + 1
    starts = ranked.groupBy("name", score.alias("score")).agg(F.min("value").alias("start")).collect()  # at most ``steps`` rows for each column

    def rate(c: str) -> Column:
        return F.greatest(F.lit(1), *(F.when(value[c] >= r.start, r.score) for r in starts if r.name == c), F.lit(1))

    return df.select("*", *(rate(c).cast("int").alias(name) for c, name in scores.items()))


def exact_quantiles(counted: DataFrame, levels: Sequence[float]) -> DataFrame:
    """``name``, ``total``, ``level`` (the place in ascending ``levels``) and ``quantile`` from rows (name, value, n).

    Quantiles interpolate linearly between order statistics. A name and value may occur once only.
    """
    wanted = np.asarray(levels, dtype=np.float64)

    def pick(batches):
        for pdf in batches:
            for (name, total), own in pdf.groupby(["name", "total"], sort=False):
                at = wanted * (total - 1)
                low, high = np.floor(at), np.ceil(at)
                first, value = own["first"].to_numpy(), own["value"].to_numpy()
                last = first + own["n"].to_numpy() - 1
                for ranks, weights in ((low, np.where(high > low, high - at, 1)), (high, at - low)):
                    a, b = np.searchsorted(ranks, first, "left"), np.searchsorted(ranks, last, "right")
                    level = np.concatenate([np.arange(i, j) for i, j in zip(a, b, strict=True) if j > i] or [np.zeros(0, int)])
                    part = pd.DataFrame({"name": name, "total": total, "level": level, "part": weights[level] * np.repeat(value, b - a)})
                    yield part[weights[level] > 0]

    return rank_values(counted).mapInPandas(pick, "name string, total bigint, level int, part double").groupBy("name", "total", "level").agg(F.sum("part").alias("quantile"))


def fit_landmarks(df: DataFrame, columns: Sequence[str], n_quantiles: int = 1000, exact: bool = True,
                  accuracy: int = 10000) -> dict[str, np.ndarray | None]:
    """Quantiles at ``min(n_quantiles, rows)`` evenly spaced levels for each column."""
    levels = np.linspace(0.0, 1.0, max(2, min(n_quantiles, df.count())))
    if exact:
        found = exact_quantiles(count_values(df, columns), levels).toArrow().to_pandas().sort_values("level")
        marks = {c: own["quantile"].to_numpy() for c, own in found.groupby("name")}
        return {c: marks.get(c) for c in columns}
    r = df.agg(*[F.percentile_approx(F.col(c).cast("double"), levels.tolist(), accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    return {c: np.array(r[f"q{i}"], dtype=np.float64) if r[f"q{i}"] is not None else None
            for i, c in enumerate(columns)}


def normal_scores(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Map values through landmarks ``q`` to standard-normal scores; NaN stays NaN."""
    refs = np.linspace(0.0, 1.0, len(q))
    out = np.full(x.shape, np.nan)
    ok = ~np.isnan(x)
    v = x[ok]
    up = np.interp(v, q, refs)
    down = -np.interp(-v, -q[::-1], -refs[::-1])
    u = 0.5 * (up + down)
    u = np.where(v <= q[0], 0.0, u)
    u = np.where(v >= q[-1], 1.0, u)
    out[ok] = _inv_cdf(np.clip(u, CLIP, 1 - CLIP))
    return out


def _scores_udf(q: np.ndarray):
    @pandas_udf("double")
    def scores(s: pd.Series) -> pd.Series:
        return pd.Series(normal_scores(s.to_numpy(dtype="float64", na_value=np.nan), q))

    return scores


def quantile_normalize(df: DataFrame, columns: Sequence[str], landmarks: dict[str, np.ndarray]) -> DataFrame:
    ship_package(df.sparkSession)
    out = []
    for c in df.columns:
        if c in columns and landmarks.get(c) is not None:
            out.append(_scores_udf(landmarks[c])(F.col(c).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
