"""Scalar feature expressions. Every function returns a native Spark ``Column``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title groups: rare titles mapped onto four common ones.
TITLE_GROUPS: dict[str, str] = {
    "Mlle": "Miss", "Mme": "Miss", "Ms": "Miss",
    "Lady": "Mrs", "Dona": "Mrs", "Countess": "Mrs",
    "Dr": "Mr", "Master": "Mr", "Major": "Mr", "Capt": "Mr", "Sir": "Mr", "Don": "Mr",
    "Jonkheer": "Other", "Col": "Other", "Rev": "Other",
}


def extract_title(name: Column) -> Column:
    """First maximal run of ASCII letters directly followed by a full stop; '' when none."""
    return F.regexp_extract(name, r"(^|[^A-Za-z])([A-Za-z]+)\.", 2)


def title_group(name: Column) -> Column:
    """Title of a name with rare titles grouped; other titles unchanged."""
    t = extract_title(name)
    mapping = F.create_map(*[x for k, v in TITLE_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, t), t)


def presence_flag(c: Column) -> Column:
    return c.isNotNull()


def row_sum_plus(cols: Sequence[str], constant: int | float = 0) -> Column:
    """Sum of columns plus a constant; NULL propagates."""
    total = F.lit(constant)
    for c in cols:
        total = total + F.col(c)
    return total


def row_mean(cols: Sequence[str]) -> Column:
    total = F.col(cols[0]).cast("double")
    for c in cols[1:]:
        total = total + F.col(c).cast("double")
    return total / F.lit(float(len(cols)))


def row_match_count(cols: Sequence[str], value) -> Column:
    """Number of listed columns equal to ``value`` (NULL never matches)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).eqNullSafe(F.lit(value)).cast("int")
    return total


def encode_binary(c: Column, one: str, zero: str) -> Column:
    """``one`` -> 1, ``zero`` -> 0, anything else NULL."""
    return F.when(c == F.lit(one), F.lit(1)).when(c == F.lit(zero), F.lit(0))


def coerce_double(c: Column) -> Column:
    """Text to number; blank or non-numeric text gives NULL instead of an error."""
    return F.trim(c).try_cast("double")


def weekend_flag(ts_utc: Column, zone: str = "America/New_York") -> Column:
    """1 when a zone-less UTC time, shown in ``zone``, falls on Saturday or Sunday, else 0."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc.cast("timestamp_ntz"))
    return F.when(F.dayofweek(local).isin(1, 7), 1).otherwise(0)


def truncate_to_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def log_positive(c: Column) -> Column:
    """Natural log; zero or less gives NULL."""
    return F.when(c > 0, F.log(c.cast("double")))


def hash_uniform(key: Column, seed: int, scale: float = 1.0) -> Column:
    """Uniform value in [0, scale) from a key and a seed alone, whatever the partitioning."""
    bits = F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 53)).cast("double")
    return bits / F.lit(float(1 << 53)) * F.lit(scale)


def round_half_up(c: Column, decimals: int = 2) -> Column:
    """Round halves away from zero (Spark's ``round``)."""
    return F.round(c, decimals)


def band_values(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by the first edge it is below; the last label for the rest."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < F.lit(edge), F.lit(label)) if expr is None else expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
