"""Profiling and statistics: each chart of an exploratory notebook as a table of numbers.

Statistics are computed with native aggregates in as few passes as possible; results
that must be reshaped (one row per column) are built from one aggregated row, which
has a fixed size. Where a quantity needs per-partition vector arithmetic (kernel
density), ``mapInPandas`` emits partial sums that Spark adds up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.operators.quantiles import count_values, exact_quantiles
from strata.operators.segments import rank_within_groups
from strata.session import checkpoint, ship_package

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _long_from_struct_array(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode one aggregated row holding an array of per-column structs into rows."""
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type, rows, present and missing counts (one aggregation pass)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                        F.col("_rows").cast("bigint").alias("rows"), F.col(f"_p{i}").cast("bigint").alias("present"),
                        (F.col("_rows") - F.col(f"_p{i}")).cast("bigint").alias("missing"))
               for i, c in enumerate(cols)]
    return _long_from_struct_array(agg, structs)


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, over non-NULL values.

    ``exact`` quartiles interpolate linearly between order statistics; the approximate ones use a
    quantile sketch whose rank error is at most ``1/accuracy`` of the count.
    """
    levels = [0.25, 0.5, 0.75]
    exactly = {(r.name, r.level): r["quantile"] for r in exact_quantiles(count_values(df, columns), levels).collect()} if exact else {}
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        q = F.array(*(F.lit(exactly.get((c, k))).cast("double") for k in range(3))) if exact else F.percentile_approx(v, levels, accuracy)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), q.alias(f"q{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"), F.col(f"lo{i}").alias("min"),
        F.col(f"q{i}")[0].cast("double").alias("q25"), F.col(f"q{i}")[1].cast("double").alias("q50"),
        F.col(f"q{i}")[2].cast("double").alias("q75"), F.col(f"hi{i}").alias("max"),
    ) for i, c in enumerate(columns)]
    return _long_from_struct_array(row, structs)


def skew_kurtosis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (the sample estimators G1 and G2)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g1_{i}"), F.kurtosis(v).alias(f"g2_{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}").cast("double")
        g1, g2 = F.col(f"g1_{i}"), F.col(f"g2_{i}")
        skew = F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
        structs.append(F.struct(F.lit(c).alias("column_name"), skew.alias("skewness"), kurt.alias("excess_kurtosis")))
    return _long_from_struct_array(row, structs)


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, value) with values cast to text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_u")).select("_u.*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, share and rank of every non-NULL value of each column, most frequent first."""
    counts = (unpivot_as_text(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    # Columns are few and their distinct values may be many: rank with range partitioning.
    ranked = rank_within_groups(counts.withColumn("_neg", -F.col("count")), "column_name", ["_neg", "value"])
    return ranked.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share"), "rank")


def cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values per column and whether any value is NULL.

    Distinct counts come from one shuffle of (column, value) pairs rather than one
    distinct aggregate per column, which Spark would run by copying every row.
    """
    cols = df.columns
    distinct = (unpivot_as_text(df, cols).where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct")))
    nulls_row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    nulls = _long_from_struct_array(nulls_row, [
        F.struct(F.lit(c).alias("column_name"), (F.col(f"_p{i}") < F.col("_rows")).alias("has_null"))
        for i, c in enumerate(cols)])
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct"), F.lit(0).cast("bigint")).alias("distinct"), "has_null")


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Min, max, count and sample deviation of each column: one small row collected to the driver."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}"),
                 F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def bin_index(v: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of ``v`` on [lo, hi]; the maximum falls in the last bin."""
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")


def auto_bins(df: DataFrame, columns: Sequence[str], rng: dict[str, tuple]) -> dict[str, int]:
    """Bin count per column from the smaller of the Sturges and Freedman-Diaconis widths."""
    quartiles = {(r.name, r.level): r["quantile"] for r in exact_quantiles(count_values(df, columns), [0.25, 0.75]).collect()}
    out = {}
    for c in columns:
        lo, hi, n, _ = rng[c]
        if lo is None or hi == lo:
            out[c] = 1
            continue
        span = hi - lo
        sturges = span / (math.log2(n) + 1.0)
        fd = 2.0 * (quartiles[c, 1] - quartiles[c, 0]) * n ** (-1.0 / 3.0)
        width = min(fd, sturges) if fd > 0 else sturges
        out[c] = max(1, int(math.ceil(span / width)))
    return out


def histogram(df: DataFrame, columns: Sequence[str], bins: int | str = 10) -> DataFrame:
    """Equal-width bin counts per column; empty bins appear with count 0.

    ``bins`` is a count, or ``"auto"`` for the smaller of the Sturges and
    Freedman-Diaconis widths per column.
    """
    spark = df.sparkSession
    rng = _ranges(df, columns)
    counts_per = auto_bins(df, columns, rng) if bins == "auto" else {c: int(bins) for c in columns}
    cells, grids = [], []
    for c in columns:
        lo, hi, n, _ = rng[c]
        if lo is None:
            continue
        bins_c = 1 if hi == lo else counts_per[c]
        width = (hi - lo) / bins_c
        value = F.when(F.col(c).isNotNull(), bin_index(F.col(c).cast("double"), lo, hi, bins_c))
        cells.append(F.struct(F.lit(c).alias("column_name"), value.alias("bin")))
        grids.append(F.struct(F.lit(c).alias("column_name"), F.lit(bins_c).alias("bins"), F.lit(lo).cast("double").alias("first"), F.lit(width).alias("width")))
    if not cells:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, count bigint")
    counts = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("bin IS NOT NULL").groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = spark.range(1).select(F.explode(F.array(*grids)).alias("g")).select("g.*", F.explode(F.sequence(F.lit(1), F.col("g.bins"))).alias("bin")).select(
        "column_name", "bin", (F.col("first") + (F.col("bin") - 1) * F.col("width")).alias("lo"), (F.col("first") + F.col("bin") * F.col("width")).alias("hi"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"))


def pair_density(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Joint counts of two columns on equal-width bins, over rows where both are present."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rng = _ranges(both, [x, y])
    (xlo, xhi, _, _), (ylo, yhi, _, _) = rng[x], rng[y]
    if xlo is None:
        return df.sparkSession.createDataFrame([], "bin_x int, bin_y int, count bigint")
    return both.select(bin_index(F.col(x).cast("double"), xlo, xhi, bins).alias("bin_x"),
                       bin_index(F.col(y).cast("double"), ylo, yhi, bins).alias("bin_y")) \
        .groupBy("bin_x", "bin_y").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on ``points`` evenly spaced grid points.

    Bandwidth is the sample deviation times ``n^(-1/5)``; the grid runs from ``min - 3h`` to
    ``max + 3h``. Each partition adds up its kernel values per grid point with numpy and
    Spark sums the partial sums, so rows are never multiplied by the grid.
    """
    spark = df.sparkSession
    rng = _ranges(df, columns)
    params = []
    for c in columns:
        lo, hi, n, s = rng[c]
        if not n or s is None or s == 0 or n < 2:
            continue
        h = s * n ** (-0.2)
        params.append((c, lo - 3 * h, hi + 3 * h, h, n))
    if not params:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")
    names = [p[0] for p in params]
    grid = {c: np.linspace(a, b, points) for c, a, b, _, _ in params}
    bw = {c: h for c, _, _, h, _ in params}

    def partial_sums(batches):
        acc = {c: np.zeros(points) for c in names}
        for pdf in batches:
            for c in names:
                v = pdf[c].dropna().to_numpy(dtype="float64")
                for start in range(0, len(v), 4096):
                    chunk = v[start:start + 4096]
                    z = (grid[c][None, :] - chunk[:, None]) / bw[c]
                    acc[c] += np.exp(-0.5 * z * z).sum(axis=0)
        rows = [(c, i, float(acc[c][i])) for c in names for i in range(points)]
        yield pd.DataFrame(rows, columns=["column_name", "point", "ksum"])

    ship_package(spark)
    sums = (df.select(*[F.col(c).cast("double").alias(c) for c in names])
            .mapInPandas(partial_sums, "column_name string, point int, ksum double")
            .groupBy("column_name", "point").agg(F.sum("ksum").alias("ksum")))
    meta = spark.createDataFrame([(c, float(a), float(b), float(h), int(n)) for c, a, b, h, n in params],
                                 "column_name string, a double, b double, h double, n bigint")
    step = (F.col("b") - F.col("a")) / F.lit(points - 1)
    return sums.join(F.broadcast(meta), "column_name").select(
        "column_name", "point", (F.col("a") + F.col("point") * step).alias("x"),
        (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are present.

    NULL when fewer than two rows pair up or either column is constant on them; the diagonal is exactly 1
    where defined. Tasks sum products of the centred columns, and Spark adds them up.
    """
    p = len(columns)
    names = list(columns)

    def partial(batches):
        cnt = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        for pdf in batches:
            if not len(pdf):
                continue
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            m = (~np.isnan(x)).astype(np.float64)
            x0 = np.where(np.isnan(x), 0.0, x)
            cnt += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        i, j = np.triu_indices(p)
        yield pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "n": cnt[i, j], "sx": sx[i, j],
                            "sy": sx[j, i], "sxx": sxx[i, j], "syy": sxx[j, i], "sxy": sxy[i, j]})

    ship_package(df.sparkSession)
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in names]).first()
    sums = (df.select(*[(F.col(c).cast("double") - F.lit(m or 0.0)).alias(c) for c, m in zip(names, means, strict=True)])
            .mapInPandas(partial, "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double")
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    ok = (n >= 2) & (vx > F.lit(1e-12) * n * F.col("sxx")) & (vy > F.lit(1e-12) * n * F.col("syy"))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy)))))
    spark = df.sparkSession
    idx = spark.createDataFrame([(k, c) for k, c in enumerate(names)], "k int, name string")
    upper = sums.select("i", "j", r.alias("r"))
    both = upper.unionByName(upper.where(F.col("i") != F.col("j"))
                             .select(F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    return (both.join(F.broadcast(idx.withColumnRenamed("k", "i").withColumnRenamed("name", "x")), "i")
            .join(F.broadcast(idx.withColumnRenamed("k", "j").withColumnRenamed("name", "y")), "j")
            .select("x", "y", "r"))


def theils_u(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Theil's U for each ordered pair (x, y): ``(H(x) + H(y) - H(x,y)) / H(x)``, 1 when ``H(x) = 0``.

    Entropies (natural log) are over rows where both are non-NULL. Each row emits one
    (pair, x value, y value) entry per unordered pair; joint counts are pre-aggregated
    map-side, and marginals come from the joint counts.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    entries = df.select(F.explode(F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(k).alias("pair"), F.col(a).cast("string").alias("va"), F.col(b).cast("string").alias("vb")))
        for k, (a, b) in enumerate(pairs)])).alias("_e")).where(F.col("_e").isNotNull()).select("_e.*")
    joint = entries.groupBy("pair", "va", "vb").agg(F.count(F.lit(1)).cast("double").alias("c"))

    def clogc(col: Column) -> Column:
        return F.sum(col * F.log(col))

    hj = joint.groupBy("pair").agg(F.sum("c").alias("n"), clogc(F.col("c")).alias("sj"))
    ha = joint.groupBy("pair", "va").agg(F.sum("c").alias("c")).groupBy("pair").agg(clogc(F.col("c")).alias("sa"))
    hb = joint.groupBy("pair", "vb").agg(F.sum("c").alias("c")).groupBy("pair").agg(clogc(F.col("c")).alias("sb"))
    ent = hj.join(ha, "pair").join(hb, "pair").select(
        "pair", (F.log("n") - F.col("sj") / F.col("n")).alias("h_ab"),
        (F.log("n") - F.col("sa") / F.col("n")).alias("h_a"), (F.log("n") - F.col("sb") / F.col("n")).alias("h_b"))
    spark = df.sparkSession
    names = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, a string, b string")
    ent = ent.join(F.broadcast(names), "pair")

    def u(hx: Column, hy: Column) -> Column:
        return F.when(hx <= F.lit(1e-15), F.lit(1.0)).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), (hx + hy - F.col("h_ab")) / hx)))

    forward = ent.select(F.col("a").alias("x"), F.col("b").alias("y"), u(F.col("h_a"), F.col("h_b")).alias("u"))
    backward = ent.select(F.col("b").alias("x"), F.col("a").alias("y"), u(F.col("h_b"), F.col("h_a")).alias("u"))
    return forward.unionByName(backward)


def contingency_table(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row, col) over rows with both present, filled out to every cell with 0."""
    obs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = obs.groupBy(row, col).agg(F.count(F.lit(1)).cast("bigint").alias("households"))
    rows = counts.select(row).distinct()
    # One row holding the sorted list of column categories; its size is the category count.
    cats = counts.agg(F.array_sort(F.collect_set(col)).alias("_cats"))
    grid = rows.crossJoin(F.broadcast(cats)).select(row, F.explode("_cats").alias(col))
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col("households"), F.lit(0).cast("bigint")).alias("households"))


def pearson_residuals(cells: DataFrame, row: str, col: str, count: str = "households",
                      shift_zeros: float = 0.5) -> DataFrame:
    """Observed (empty cells shifted), expected under independence and Pearson residual per cell."""
    observed = F.when(F.col(count) == 0, F.lit(shift_zeros)).otherwise(F.col(count).cast("double"))
    c = cells.select(row, col, observed.alias("observed"))
    whole = Window.partitionBy()
    out = c.select(row, col, "observed",
                   (F.sum("observed").over(Window.partitionBy(row)) * F.sum("observed").over(Window.partitionBy(col))
                    / F.sum("observed").over(whole)).alias("expected"))
    return out.withColumn("residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected"))


def chi_squared_test(cells: DataFrame, row: str, col: str, count: str = "households",
                     shift_zeros: float = 0.5) -> DataFrame:
    """Statistic, degrees of freedom and upper-tail p-value of the chi-squared independence test."""
    ship_package(cells.sparkSession)
    res = pearson_residuals(cells, row, col, count, shift_zeros)
    stat = res.agg(F.sum(F.col("residual") * F.col("residual")).alias("statistic"),
                   ((F.count_distinct(row) - 1) * (F.count_distinct(col) - 1)).cast("int").alias("dof"))
    return stat.select("statistic", "dof", chi2_upper_tail(F.col("statistic"), F.col("dof")).alias("p_value"))


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-squared distribution, as a vectorised pandas UDF."""

    @pandas_udf("double")
    def _q(x: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series([chi2_sf(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None for a, b in zip(x, k)],
                         dtype="float64")

    return _q(stat, dof)


def chi2_sf(x: float, k: int) -> float:
    """P(X > x) for X ~ chi-squared(k): the regularised upper incomplete gamma Q(k/2, x/2)."""
    if k <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    # Continued fraction (modified Lentz) for the upper tail.
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-z + a * math.log(z) - gln) * h


def mosaic_shares(cells: DataFrame, row: str, col: str, count: str = "households") -> DataFrame:
    """Each row group's share of all counts and each column category's share within its row group."""
    nz = cells.where(F.col(count) > 0)
    return nz.select(row, col,
                     (F.sum(count).over(Window.partitionBy(row)) / F.sum(count).over(Window.partitionBy()))
                     .alias(f"{row}_share"),
                     (F.col(count) / F.sum(count).over(Window.partitionBy(row))).alias(f"{col}_share"))


def box_stats(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each column (``feature``) per group, and over all rows (group NULL).

    Only non-NULL values count. Quartiles interpolate linearly; whiskers end at the furthest values within
    1.5 times the interquartile range of the box. Values are counted before they are ranked or compared.
    """
    counted = count_values(df, columns, group)
    everywhere = counted.groupBy("name", "value").agg(F.sum("n").alias("n")).withColumn(group, F.lit(None).cast(df.schema[group].dataType))
    named = counted.where(F.col(group).isNotNull()).unionByName(everywhere).withColumnRenamed("name", "feature")
    named = checkpoint(named.withColumn("name", F.to_json(F.struct("feature", group))))
    quartile = lambda k: F.max(F.when(F.col("level") == k, F.col("quantile")))
    boxes = exact_quantiles(named, [0.25, 0.5, 0.75]).groupBy("name").agg(quartile(0).alias("q1"), quartile(1).alias("median"), quartile(2).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") >= F.col("q1") - reach) & (F.col("value") <= F.col("q3") + reach)
    return named.join(boxes, "name").groupBy("feature", group, "q1", "median", "q3").agg(
        F.sum("n").alias("n"), F.min(F.when(inside, F.col("value"))).alias("lower_whisker"), F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("outliers"),
    ).select("feature", group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
