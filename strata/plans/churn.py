"""Churn jobs: cleaning and encoding of the telco table, a seeded hash split, a
time-budgeted search over tree learners with a trial log, and the log's history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import encoding, models
from strata.operators.cleaning import add_row_id
from strata.plans.trips import store_for
from strata.session import checkpoint, read_table
from strata.sources import tables

KEY = "customerID"
LABEL = "Churn"
YES_NO = ["Partner", "Dependents", "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
          "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling", "Churn"]
ADD_ON_SERVICES = ["OnlineSecurity", "DeviceProtection", "StreamingMovies", "TechSupport", "StreamingTV",
                   "OnlineBackup"]
DUMMIES = ["InternetService", "Contract", "PaymentMethod"]
CHURN_MODEL = "churn_classifier"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telco_customers")


def preparation(df: DataFrame, levels: dict[str, list[str]]) -> list[str]:
    """SQL expressions of the prepared columns; only the levels of the one-hot columns come from data."""
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    group = lambda c: f"CASE WHEN `{c}` IN ('No internet service', 'No phone service') THEN 'No' ELSE `{c}` END" if c in strings else f"`{c}`"
    out = []
    for c in df.columns:
        if c == KEY:
            out.append(c)
        elif c in YES_NO:
            out.append(f"CASE {group(c)} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS `{c}`")
        elif c == "gender":
            out.append("CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS gender")
        elif c == "TotalCharges":
            out.append("COALESCE(TRY_CAST(TRIM(TotalCharges) AS DOUBLE), 0D) AS TotalCharges")
        elif c in DUMMIES:
            out += [f"CAST({group(c)} <=> {text(v)} AS INT) AS `{c}_{v}`" for v in levels[c]]
        else:
            out.append(f"{group(c)} AS `{c}`")
    services = " + ".join(f"CAST(`{c}` <=> 'Yes' AS INT)" for c in ADD_ON_SERVICES)
    out.append(f"{services} AS Number_AdditionalServices")
    label = [x for x in out if x.endswith(f" AS `{LABEL}`")]
    return [x for x in out if x not in label] + label


def service_levels(df: DataFrame) -> dict[str, list[str]]:
    """Sorted values of the columns that get one 0/1 column per value, with those without service grouped."""
    grouped = df.select(DUMMIES).replace({"No internet service": "No", "No phone service": "No"})
    return encoding.vocabularies(grouped, DUMMIES)


def churn_prepare(df: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Group 'No internet/phone service' with 'No', count add-on services, encode Yes/No and gender
    as 1/0, one-hot the multi-level columns and read TotalCharges as a number (blank gives 0).

    The add-on count compares with 'Yes' before the columns become 0/1, so it counts real matches.
    """
    return df.selectExpr(*preparation(df, levels or service_levels(df)))


def prepared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telco customers, cleaned and encoded."""
    return churn_prepare(customers(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    return customers(spark, data_dir).select(KEY, encoding.split_side(F.col(KEY), test_share, seed).alias("side"))


def one_hot_encode(spark: SparkSession, data_dir: str, column: str = "Contract", drop_first: bool = False) -> DataFrame:
    return encoding.one_hot_encode(customers(spark, data_dir), [column], [KEY], drop_first)


def warm_start(rows: int, columns: int, minority_share: float) -> dict[str, dict]:
    """First boosted-tree settings from the data's shape: more rounds for more rows and
    rarer classes, deeper trees for wider tables."""
    rounds = int(min(100, max(10, round(math.sqrt(rows) / 2 * (1.5 if minority_share < 0.3 else 1.0)))))
    depth = 3 if columns < 20 else 4
    return {"gbt": {"maxIter": rounds, "maxDepth": depth, "stepSize": 0.1}}


def search_churn(spark: SparkSession, data_dir: str, time_budget: float = 60.0, max_trials: int | None = None,
                 warm: bool = False, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Search learners on 80% of customers, validate on a hash hold-out of those, predict the 20% test."""
    raw = customers(spark, data_dir)
    steps = preparation(raw, service_levels(raw))
    prepared = raw.selectExpr(*steps).where(F.col(LABEL).isNotNull())
    side = encoding.hash_uniform(F.col(KEY), seed)
    data = checkpoint(prepared.withColumn("_test", side < F.lit(test_share))
                      .withColumn("_valid", encoding.hash_uniform(F.col(KEY), seed + 1) < F.lit(0.2)))
    features = [c for c in prepared.columns if c not in (KEY, LABEL)]
    train_all = data.where(~F.col("_test"))
    fit, valid = train_all.where(~F.col("_valid")), train_all.where(F.col("_valid"))
    start, learners = None, ("tree", "gbt", "rf")
    if warm:
        stats = train_all.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("p")).first()
        start = warm_start(stats.n, len(features), min(stats.p, 1 - stats.p))
        learners = ("gbt",)
    result = models.model_search(fit, valid, LABEL, features, [], time_budget, max_trials, learners, start, seed)
    store = store_for(spark, data_dir)
    name = CHURN_MODEL + ("_warm" if warm else "")
    # The saved model prepares raw customers itself, with the levels it was trained on and without the label.
    steps = [x for x in steps if not x.endswith(f" AS `{LABEL}`")]
    packaged = models.with_steps(result.best_model, before=[f"SELECT {', '.join(steps)} FROM __THIS__"])
    store.log_model(packaged, name, [], LABEL, [KEY], {"kind": "classification", "learner": result.best_learner})
    models.write_trial_log(spark, result.trials, trial_log_path(spark, data_dir, warm))
    test = data.where(F.col("_test"))
    scored = result.best_model.transform(test)
    return scored.select(KEY, F.col("prediction").cast("int").alias("prediction"),
                         models.probability_of_one().alias("score"))


def trial_log_path(spark: SparkSession, data_dir: str, warm: bool = False) -> str:
    return f"{store_for(spark, data_dir).root}/churn/trial_log{'_warm' if warm else ''}"


def churn_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_churn(spark, data_dir)


def churn_model_search_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_churn(spark, data_dir, warm=True)


def trial_history(spark: SparkSession, data_dir: str, time_limit: float = 60.0) -> DataFrame:
    """The trials of the last search up to ``time_limit`` seconds with the best loss so far; searches first if there is no log."""
    path = trial_log_path(spark, data_dir)
    if not tables.child_names(spark, path):
        search_churn(spark, data_dir)
    return models.read_trial_history(spark, path, time_limit)


def churn_score_customers(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Customers who have not left, ranked by the saved model's probability that they will; searches for a model only if none is saved."""
    store = store_for(spark, data_dir)
    if not store.versions(CHURN_MODEL):
        search_churn(spark, data_dir)
    model, _, _ = store.load_model(CHURN_MODEL, version)
    scored = model.transform(customers(spark, data_dir).where(F.col(LABEL) == "No"))
    ranked = add_row_id(scored.select((-models.probability_of_one()).alias("_order"), KEY), "_rank")
    return ranked.select(KEY, (F.lit(0.0) - F.col("_order")).alias("score"), (F.col("_rank") + 1).alias("risk_rank"))


# ---------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB) used by the tests.

ONE_HOT_ENCODE_SQL = """
SELECT customerID,
  COALESCE(CAST(Contract = 'Annual' AS INTEGER), 0) AS Contract_Annual,
  COALESCE(CAST(Contract = 'Biennial' AS INTEGER), 0) AS Contract_Biennial,
  COALESCE(CAST(Contract = 'Monthly' AS INTEGER), 0) AS Contract_Monthly
FROM telco_customers
"""
