"""Feature tables on Parquet: keyed and time-series tables, merges, lookups and packaged models.

Layout under the store root::

    <root>/feature_tables/<name>/data/<id>  Parquet rows of one write (one folder for each date of a time series)
    <root>/feature_tables/<name>/meta/<id>  one JSON row for each version: its folders, keys, description, schema
    <root>/models/<name>/v<version>         saved PipelineModel
    <root>/models/<name>/registry/<version> one JSON row: feature lookups with their columns, label, columns
    <root>/models/<name>/claims/<version>   empty file of the job that took the version number

Merges are a full outer join of the stored rows with the source on the keys, with a
marker for source rows: on a match the source wins (even with NULL), columns the source
lacks keep their values and new columns are NULL on untouched rows. A time series keeps one folder
for each date. A merge reads and writes only the dates of its source; the new version names the old
folders for all others.

Every write makes a new version and then one small row that names it, so frames read
earlier stay valid and jobs that share a store don't see half-written tables. The last of
several writers at once wins. ``publish`` puts a table that was built under another name in place of
one that is in use. ``unused_folders`` lists what only old versions still need. Every table and model
file is written by Spark, so the store works on any shared file system the cluster can reach.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.joins import FeatureLookup, keyed_lookup, point_in_time_lookup
from strata.session import store_root
from strata.sources import tables

PART_COL = "_part_date"
META_SCHEMA = "version long, path string, parts map<string,string>, merged map<string,long>, primary_keys string, timestamp_keys string, description string, schema string"
MODEL_SCHEMA = "version int, spec string"


def _split(text: str | None) -> list[str]:
    return [x for x in (text or "").split(",") if x]


@dataclass
class FeatureTable:
    name: str
    primary_keys: list[str]
    timestamp_keys: list[str]
    description: str
    schema: StructType
    path: str
    parts: dict[str, str] = field(default_factory=dict)  # of a time series: the folder of each date
    merged: dict[str, int] = field(default_factory=dict)  # the last batch of each stream that is in the table

    @property
    def all_keys(self) -> list[str]:
        return self.primary_keys + self.timestamp_keys

    @property
    def partitioned(self) -> bool:
        return bool(self.timestamp_keys)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.all_keys]


class FeatureStore:
    """Create, merge, overwrite and read feature tables; package and score models."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "feature_store"):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.database = database

    # -- tables ------------------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/feature_tables/{name}"

    def _write_meta(self, t: FeatureTable) -> None:
        """Make ``t`` the current version: readers take the newest of these rows, each in a folder of its own."""
        version = time.time_ns()
        row = [(version, t.path, t.parts, t.merged, ",".join(t.primary_keys), ",".join(t.timestamp_keys), t.description, t.schema.json())]
        meta = self.spark.createDataFrame(row, META_SCHEMA)
        meta.coalesce(1).write.json(f"{self._table_dir(t.name)}/meta/{version}-{uuid.uuid4().hex}")
        tables.create_database(self.spark, self.database)
        schema = StructType(list(t.schema.fields)).add(PART_COL, "date") if t.partitioned else t.schema
        tables.register_table(self.spark, f"{self.database}.{t.name}", t.path, "parquet",
                              {"primary_keys": ",".join(t.primary_keys), "timestamp_keys": ",".join(t.timestamp_keys),
                               "description": t.description},
                              schema=schema, partition_by=PART_COL if t.partitioned else None, partitions=t.parts)

    def _versions(self, name: str) -> list[str]:
        """Folders of the finished version rows, newest first."""
        meta = f"{self._table_dir(name)}/meta"
        return [f"{meta}/{v}" for v in reversed(tables.child_names(self.spark, meta)) if tables.child_names(self.spark, f"{meta}/{v}")]

    def _load(self, name: str, folder: str) -> FeatureTable:
        r = self.spark.read.schema(META_SCHEMA).json(folder).first()
        return FeatureTable(name, _split(r.primary_keys), _split(r.timestamp_keys), r.description or "",
                            StructType.fromJson(json.loads(r.schema)), r.path, r.parts or {}, r.merged or {})

    def has_table(self, name: str) -> bool:
        return bool(self._versions(name))

    def get_table(self, name: str) -> FeatureTable:
        versions = self._versions(name)
        if not versions:
            raise KeyError(f"no feature table {name}")
        return self._load(name, versions[0])

    def unused_folders(self, name: str, keep: int = 1) -> list[str]:
        """Data folders that none of the newest ``keep`` versions needs. Frames read from older versions still do."""
        needed, known = set(), set()
        for i, folder in enumerate(self._versions(name)):
            t = self._load(name, folder)
            (needed if i < keep else known).update(t.parts.values() if t.partitioned else [t.path])
        return sorted(known - needed)

    def publish(self, built: str, name: str) -> FeatureTable:
        """Make the current rows of table ``built`` those of ``name`` at once, without copying them."""
        t = replace(self.get_table(built), name=name)
        self._write_meta(t)
        return t

    def read_table(self, name: str) -> DataFrame:
        t = self.get_table(name)
        return self._read(t)

    def _read(self, t: FeatureTable, dates: set[str] | None = None) -> DataFrame:
        """The rows of a table, or of some dates of a time series."""
        paths = [folder for date, folder in t.parts.items() if dates is None or date in dates] if t.partitioned else [t.path]
        return self.spark.read.schema(t.schema).parquet(*paths) if paths else self.spark.createDataFrame([], t.schema)

    @staticmethod
    def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
        """Raise when any key is NULL or repeated (one aggregation pass)."""
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        r = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.max("_n").alias("dup"), F.count_if(any_null).alias("nulls")).first())
        if r.nulls:
            raise ValueError(f"NULL values in key columns {list(keys)}")
        if r.dup and r.dup > 1:
            raise ValueError(f"repeated keys {list(keys)} in source rows")

    def _write(self, t: FeatureTable, df: DataFrame, others: dict[str, str] | None = None) -> FeatureTable:
        """Write a new version of the table; ``others`` are folders of dates that stay as they are."""
        t = replace(t, path=f"{self._table_dir(t.name)}/data/{uuid.uuid4().hex}")
        cols = [f.name for f in t.schema.fields]
        if t.partitioned:
            date = F.to_date(F.col(t.timestamp_keys[0])).alias(PART_COL)
            df.select(*cols, date).repartition(PART_COL, t.primary_keys[0]).write.partitionBy(PART_COL).parquet(t.path)
            written = {n.partition("=")[2]: f"{t.path}/{n}" for n in tables.child_names(self.spark, t.path)}
            t = replace(t, parts={**(others or {}), **written})
        else:
            df.select(*cols).write.parquet(t.path)
        self._write_meta(t)
        return t

    def create_table(self, name: str, primary_keys: Sequence[str], df: DataFrame | None = None,
                     schema: StructType | None = None, timestamp_keys: Sequence[str] = (),
                     description: str = "") -> FeatureTable:
        """Create (or replace) a table from rows, or empty from a schema; keys must be present and unique."""
        if df is None and schema is None:
            raise ValueError("give rows or a schema")
        schema = df.schema if df is not None else schema
        names = [f.name for f in schema.fields]
        missing = [k for k in [*primary_keys, *timestamp_keys] if k not in names]
        if missing:
            raise ValueError(f"key columns missing from the schema: {missing}")
        t = FeatureTable(name, list(primary_keys), list(timestamp_keys), description, schema, "")
        rows = df if df is not None else self.spark.createDataFrame([], schema)
        self.check_keys(rows, t.all_keys)
        return self._write(t, rows)

    def write_table(self, name: str, df: DataFrame, mode: str = "merge", batch: tuple[str, int] | None = None) -> FeatureTable:
        """Merge (upsert by key) or overwrite; a merge with new columns adds them to the table.

        ``batch`` is a stream's name and the number of one of its batches. The new version records it, and
        a batch that is not after the recorded one is left out.
        """
        t = self.get_table(name)
        if batch:
            if batch[1] <= t.merged.get(batch[0], -1):
                return t
            t = replace(t, merged={**t.merged, batch[0]: batch[1]})
        self.check_keys(df, t.all_keys)
        if mode == "overwrite":
            return self._overwrite(t, df)
        if mode != "merge":
            raise ValueError(f"unknown mode {mode}")
        return self._merge(t, df)

    def _overwrite(self, t: FeatureTable, df: DataFrame) -> FeatureTable:
        """Replace all rows; stored columns the source lacks stay in the schema as NULL."""
        extra = [f for f in df.schema.fields if f.name not in t.schema.names]
        schema = StructType(list(t.schema.fields) + extra)
        aligned = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                              else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self._write(replace(t, schema=schema), aligned)

    def _merge(self, t: FeatureTable, src: DataFrame) -> FeatureTable:
        keys = t.all_keys
        new_fields = [f for f in src.schema.fields if f.name not in t.schema.names]
        schema = StructType(list(t.schema.fields) + new_fields)
        dates = None
        if t.partitioned:
            dates = {str(r[0]) for r in src.select(F.to_date(F.col(t.timestamp_keys[0]))).distinct().collect()}
        stored = self._read(t, dates).withColumn("_old", F.lit(True))
        source = src.withColumn("_new", F.lit(True))
        j = stored.alias("s").join(source.alias("n"), keys, "full")
        cols = []
        for f in schema.fields:
            if f.name in keys:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.name in src.columns and f.name in t.schema.names:
                cols.append(F.when(F.col("n._new").isNotNull(), F.col(f"n.{f.name}"))
                            .otherwise(F.col(f"s.{f.name}")).cast(f.dataType).alias(f.name))
            elif f.name in src.columns:
                cols.append(F.col(f"n.{f.name}").cast(f.dataType).alias(f.name))
            else:
                cols.append(F.col(f"s.{f.name}").cast(f.dataType).alias(f.name))
        return self._write(replace(t, schema=schema), j.select(*cols), {d: folder for d, folder in t.parts.items() if d not in (dates or ())})

    def table_info(self, name: str) -> DataFrame:
        """One row: name, primary keys, timestamp keys, description and current row count."""
        t = self.get_table(name)
        n = self._read(t).count()
        return self.spark.createDataFrame(
            [(t.name, ",".join(t.primary_keys), ",".join(t.timestamp_keys), t.description, n)],
            "table_name string, primary_keys string, timestamp_keys string, description string, row_count bigint")

    # -- lookups -----------------------------------------------------------------------
    def resolve(self, lookup: FeatureLookup) -> tuple[FeatureTable, list[str]]:
        t = self.get_table(lookup.table_name)
        names = list(lookup.feature_names) if lookup.feature_names else t.feature_names
        return t, names

    def apply_lookups(self, base: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
        """Add each lookup's features: keyed left joins, or as-of joins when a time key is given."""
        out = base
        for lk in lookups:
            t, names = self.resolve(lk)
            feats = self._read(t)
            if lk.rename:
                feats = feats.select(*[F.col(c).alias(lk.rename.get(c, c)) for c in feats.columns])
                names = [lk.rename.get(c, c) for c in names]
            if lk.timestamp_lookup_key:
                if not t.timestamp_keys:
                    raise ValueError(f"{t.name} has no timestamp key")
                out = point_in_time_lookup(out, feats, lk.lookup_key, lk.timestamp_lookup_key, t.primary_keys,
                                           t.timestamp_keys[0], names, counted=base if set(base.columns) >= {*lk.lookup_key, lk.timestamp_lookup_key} else None)
            else:
                if t.timestamp_keys:
                    raise ValueError(f"{t.name} is a time-series table; give a timestamp lookup key")
                out = keyed_lookup(out, feats, lk.lookup_key, t.primary_keys, names)
        return out

    def create_training_set(self, base: DataFrame, lookups: Sequence[FeatureLookup], label: str | None,
                            exclude_columns: Sequence[str] = ()) -> DataFrame:
        """Base rows with looked-up features; excluded columns are dropped after the joins."""
        out = self.apply_lookups(base, lookups)
        keep = [c for c in out.columns if c not in set(exclude_columns)]
        if label and label in keep:
            keep = [c for c in keep if c != label] + [label]
        return out.select(*keep)

    # -- models ------------------------------------------------------------------------
    def _model_dir(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def versions(self, name: str) -> list[int]:
        """Versions that are complete, ascending."""
        registry = f"{self._model_dir(name)}/registry"
        return sorted(int(v) for v in tables.child_names(self.spark, registry) if tables.child_names(self.spark, f"{registry}/{v}"))

    def log_model(self, model, name: str, lookups: Sequence[FeatureLookup], label: str | None,
                  exclude_columns: Sequence[str] = (), output: dict | None = None) -> int:
        """Save a fitted PipelineModel with its lookups; returns the new version (highest + 1).

        Lookups that name no features get those that their tables have now, so columns added later
        don't change what the model is given.
        """
        folder = self._model_dir(name)
        version = 1 + max((int(v) for v in tables.child_names(self.spark, f"{folder}/claims")), default=0)
        while not tables.claim(self.spark, f"{folder}/claims/{version}"):
            version += 1
        model.write().save(f"{folder}/v{version}")
        fixed = [replace(lk, feature_names=tuple(self.resolve(lk)[1])) for lk in lookups]
        spec = {"lookups": [lk.to_json() for lk in fixed], "label": label,
                "exclude_columns": list(exclude_columns), "output": output or {}}
        registry = self.spark.createDataFrame([(version, json.dumps(spec))], MODEL_SCHEMA)
        registry.coalesce(1).write.json(f"{folder}/registry/{version}")
        return version

    def load_model(self, name: str, version: int | None = None):
        from pyspark.ml import PipelineModel

        existing = self.versions(name)
        if not existing:
            raise KeyError(f"no model {name}")
        version = version or max(existing)
        row = self.spark.read.schema(MODEL_SCHEMA).json(f"{self._model_dir(name)}/registry/{version}").first()
        return PipelineModel.load(f"{self._model_dir(name)}/v{version}"), json.loads(row.spec), version

    def score_batch(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Fetch the packaged lookups' features for ``df`` and add the model's ``prediction``.

        Output keeps the input columns, the fetched features and the prediction (plus a
        ``score`` column for classifiers that give a probability).
        """
        model, spec, _ = self.load_model(name, version)
        lookups = [FeatureLookup.from_json(x) for x in spec["lookups"]]
        feats = self.apply_lookups(df, lookups)
        fetched = [c for c in feats.columns if c not in df.columns]
        scored = model.transform(feats)
        out = [F.col(c) for c in df.columns] + [F.col(c) for c in fetched]
        kind = (spec.get("output") or {}).get("kind", "regression")
        if kind == "classification":
            out += [F.col("prediction").cast("int").alias("prediction"),
                    F.get(F.col("_probability_array"), 1).alias("score")]
            scored = scored.withColumn("_probability_array", vector_to_array("probability"))
        else:
            out += [F.col("prediction").cast("double").alias("prediction")]
        out += [F.col(c) for c in (spec.get("output") or {}).get("extra", [])]
        return scored.select(*out)


def update_matched(spark: SparkSession, table: str, path: str, source: DataFrame, key: str, column: str) -> DataFrame:
    """Add ``column`` to a stored table if missing and set it on rows whose key matches ``source``.

    Never inserts: source keys absent from the table add no rows. Unmatched rows keep
    their value (NULL for a new column). Source keys must be present and unique. The updated
    rows go to a new folder beside ``path``, so frames that read the table before stay valid.
    """
    FeatureStore.check_keys(source, [key])
    stored = spark.table(table)
    src = source.select(F.col(key).alias("_uk"), F.col(column).alias("_uv"), F.lit(True).alias("_hit"))
    joined = stored.join(src, stored[key] == src["_uk"], "left")
    new_type = source.schema[column].dataType
    value = F.when(F.col("_hit").isNotNull(), F.col("_uv"))
    if column in stored.columns:
        value = value.otherwise(F.col(column))
    cols = [F.col(c) for c in stored.columns if c != column] + [value.cast(new_type).alias(column)]
    if column in stored.columns:
        cols = [value.cast(new_type).alias(c) if c == column else F.col(c) for c in stored.columns]
    tables.replace_table(spark, joined.select(*cols), table, path)
    return spark.table(table)
