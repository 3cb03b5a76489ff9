"""Fitted transforms: label and one-hot encoding, standard scaling, seeded hash split.

Each ``fit`` is one distributed aggregation that yields small state (a vocabulary,
means and deviations); applying it is a projection of native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import add_row_id


def vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each column, for columns whose values become columns or literals."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns)))
    found = df.select(pairs.alias("p")).select("p.*").where("v IS NOT NULL").distinct().orderBy("v").collect()
    return {c: [r.v for r in found if r.c == c] for c in columns}


def label_encode(df: DataFrame, columns: Sequence[str], vocab: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace each category by its 0-based index in the sorted list of its values; NULL stays NULL.

    An unseen value (with a vocabulary fitted elsewhere) also gives NULL. Values are numbered on the cluster and
    joined to the rows, however many there are.
    """
    out = df
    for c in columns:
        if vocab is None:
            levels = add_row_id(df.select(F.col(c).cast("string").alias("_value")).where("_value IS NOT NULL").distinct(), "_index")
        else:
            levels = df.sparkSession.createDataFrame(list(enumerate(vocab[c])), "_index long, _value string")
        joined = out.join(levels, F.col(c).cast("string") == F.col("_value"), "left")
        out = joined.select(*(F.col("_index").cast("int").alias(c) if x == c else x for x in df.columns))
    return out


def one_hot_columns(column: str, levels: Sequence[str], drop_first: bool = False) -> list[Column]:
    """One 0/1 column ``<column>_<level>`` per level; NULL gives all zeros."""
    use = list(levels)[1:] if drop_first else list(levels)
    return [F.when(F.col(column) == F.lit(v), 1).otherwise(0).alias(f"{column}_{v}") for v in use]


def one_hot_encode(df: DataFrame, columns: Sequence[str], keep: Sequence[str], drop_first: bool = False,
                   vocab: dict[str, list[str]] | None = None) -> DataFrame:
    vocab = vocab or vocabularies(df, columns)
    encoded = [c for col in columns for c in one_hot_columns(col, vocab[col], drop_first)]
    return df.select(*keep, *encoded)


def fit_standard_scale(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column over non-NULL values (one pass)."""
    row = df.agg(*[x for i, c in enumerate(columns) for x in (
        F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"))]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standard_scale(df: DataFrame, columns: Sequence[str], stats: dict | None = None) -> DataFrame:
    """(v - mean) / population deviation; a constant column gives 0 and NULL stays NULL."""
    stats = stats or fit_standard_scale(df, columns)
    out = []
    for c in df.columns:
        if c in columns:
            m, s = stats[c]
            v = F.col(c).cast("double")
            if m is None:
                out.append(F.lit(None).cast("double").alias(c))
            elif not s:
                out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((v - F.lit(m)) / F.lit(s)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def hash_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) from a key and a seed alone: repeatable whatever the partitioning."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def split_side(key: Column, test_share: float = 0.25, seed: int = 42) -> Column:
    """'test' for a share of keys chosen by hash of key and seed, else 'train'."""
    return F.when(hash_uniform(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
