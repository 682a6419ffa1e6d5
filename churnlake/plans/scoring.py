"""Scoring, evaluation and acceptance jobs.

Scoring takes keys and demographics, looks up each customer's current
service features by key (customers without features keep NULLs), and
applies a model with the common interface of
:mod:`churnlake.operators.model`. The closed-form scorer stands in for a
trained model wherever results must be reproducible exactly.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import churn
from churnlake.operators import metrics, registry
from churnlake.operators.bundle import ModelBundle, load_bundle, save_bundle
from churnlake.operators.joins import left_lookup
from churnlake.operators.model import FixedLogisticScorer
from churnlake.operators.ranking import global_positions
from churnlake.plans.base_tables import enriched_customers, training_set_spec
from churnlake.plans.change_feed import apply_service_changes, current_service_features
from churnlake.session import fresh_location
from churnlake.sources import catalog
from churnlake.sources.files import read_table

GOLDEN = "golden_customers"
REQUESTS = "score_requests"
FIXED_REGISTRY = "fixed_scorer_registry.models"
from churnlake.plans.base_tables import CLEANED_CUSTOMERS_SQL, ENRICHED_CUSTOMERS_SQL
from churnlake.plans.change_feed import CURRENT_SERVICE_FEATURES_SQL


def fixed_scorer() -> FixedLogisticScorer:
    """The closed-form churn scorer used as a reproducible candidate."""
    return FixedLogisticScorer.of(
        churn.FIXED_SCORER_INTERCEPT, churn.FIXED_SCORER_WEIGHTS, churn.FIXED_SCORER_INDICATORS
    )


def check_scoring_input(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks columns {missing}")


def score_by_lookup(
    df: DataFrame, features: DataFrame, model: Transformer, key: str = churn.KEY
) -> DataFrame:
    """Look up features by key (caller columns win) and apply ``model``."""
    check_scoring_input(df, [key, *churn.DEMOGRAPHICS])
    return model.transform(left_lookup(df, features, [key], base_wins=True))


def score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and hard prediction of the fixed scorer per customer."""
    scored = fixed_scorer().transform(enriched_customers(spark, data_dir))
    return scored.select(churn.KEY, "probability", "prediction")


def _scored_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_scorer().transform(enriched_customers(spark, data_dir)).select(
        churn.KEY, churn.LABEL, "probability", "prediction"
    )


def accuracy_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers whose fixed-scorer prediction equals their label."""
    return metrics.accuracy(_scored_training_rows(spark, data_dir), churn.LABEL, "prediction")


def log_loss_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped cross-entropy of the fixed scorer's probabilities."""
    return metrics.log_loss(_scored_training_rows(spark, data_dir), churn.LABEL, "probability")


def training_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1, log loss and ROC AUC of the fixed scorer."""
    rows = _scored_training_rows(spark, data_dir)
    return metrics.classification_report(rows, churn.LABEL, "prediction", "probability")


def score_golden_batch(
    spark: SparkSession, data_dir: str, model: Transformer | None = None
) -> DataFrame:
    """Score the held-out golden customers by key lookup of their current features."""
    golden = read_table(spark, data_dir, GOLDEN)
    scored = score_by_lookup(golden, current_service_features(spark, data_dir), model or fixed_scorer())
    return scored.select(churn.KEY, churn.LABEL, "probability", "prediction")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn on the golden customers."""
    return metrics.confusion_counts(score_golden_batch(spark, data_dir), churn.LABEL, "prediction")


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed churn in equal-width probability bins."""
    scored = score_golden_batch(spark, data_dir).where(F.col("probability").isNotNull())
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(churn.LABEL).cast("double")).alias("observed_rate"),
    )


def lift_by_decile(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Churn rate and lift per decile of predicted risk on the golden customers.

    Deciles need exact global positions in risk order; these come from a
    distributed sort (see ``global_positions``), not a single-task window.
    """
    scored = score_golden_batch(spark, data_dir).where(F.col("probability").isNotNull())
    ranked = global_positions(
        scored.select(churn.KEY, churn.LABEL, "probability"),
        [F.col("probability").desc(), F.col(churn.KEY).asc()],
    )
    n = ranked.count()
    if n == 0:
        return ranked.select(
            F.lit(None).cast("int").alias("decile"),
            F.lit(None).cast("bigint").alias("rows"),
            F.lit(None).cast("bigint").alias("churners"),
            F.lit(None).cast("double").alias("churn_rate"),
            F.lit(None).cast("double").alias("mean_probability"),
            F.lit(None).cast("double").alias("lift"),
        ).limit(0)
    decile = (F.floor(F.lit(groups) * (F.col("position") - 1) / F.lit(n)) + 1).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(churn.LABEL) == 1).alias("churners"),
        F.avg("probability").alias("mean_probability"),
    )
    overall = ranked.agg(F.avg((F.col(churn.LABEL) == 1).cast("double")).alias("base")).collect()[0]["base"]
    rate = F.col("churners") / F.col("rows")
    lift = F.lit(None).cast("double") if not overall else rate / F.lit(overall)
    return per.select(
        "decile", "rows", "churners", rate.alias("churn_rate"), "mean_probability", lift.alias("lift")
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many golden customers and distinct score requests find current features."""
    keys = current_service_features(spark, data_dir).select(F.col(churn.KEY).alias("_k"), F.lit(True).alias("_hit"))
    golden = read_table(spark, data_dir, GOLDEN).select(F.lit("golden_customers").alias("source"), churn.KEY)
    requests = (
        read_table(spark, data_dir, REQUESTS)
        .select("request_id", churn.KEY)
        .dropDuplicates(["request_id"])
        .select(F.lit("score_requests").alias("source"), churn.KEY)
    )
    both = golden.unionByName(requests)
    joined = both.join(keys, both[churn.KEY] == keys["_k"], "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_hit").isNotNull()).alias("matched"),
    ).withColumn("unmatched", F.col("rows") - F.col("matched")).select("source", "rows", "matched", "unmatched")


def top_risk_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` current customers most likely to churn under the fixed scorer.

    A top-k: each partition keeps its best ``n`` before one small merge.
    """
    scorer = fixed_scorer()
    scored = scorer.transform(current_service_features(spark, data_dir)).where(
        F.col("probability").isNotNull()
    )
    top = scored.orderBy(F.col("probability").desc(), F.col(churn.KEY).asc()).limit(n)
    rows = top.select(
        churn.KEY, "probability", churn.TENURE, churn.CONTRACT, churn.MONTHLY_CHARGES, "InternetService"
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("probability").desc(), F.col(churn.KEY).asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "*")


SCORES = T.StructType([T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


def score_from_bundle(spark: SparkSession, path: str, customers: DataFrame) -> DataFrame:
    """Score ``customers`` with the model saved at ``path``, which names the features to look up.

    Customers without features stay, with NULL scores. Without a model at ``path`` no
    rows come back.
    """
    try:
        bundle = load_bundle(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        scores = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCORES]
        return customers.select(churn.KEY, churn.LABEL, *scores).limit(0)
    spec = bundle.spec
    scored = bundle.model.transform(spec.load_df(spark, customers, keep_keys=True))
    return scored.select(*spec.key_columns(), spec.label, *bundle.output_schema.names)


def score_customers_from_saved_model(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Save the fixed scorer with its recipe, then score all customers from its address in a new session."""
    database = catalog.own_database(database)
    apply_service_changes(spark, data_dir, database)
    spec = training_set_spec(database)
    inputs = spec.load_df(spark, spark.table(spec.base)).drop(spec.label).schema
    path = fresh_location(spark, "models/fixed_scorer")
    save_bundle(spark, ModelBundle(fixed_scorer(), spec, inputs, SCORES), path)
    later = spark.newSession()
    return score_from_bundle(later, path, later.table(spec.base))


def gate_frame(spark: SparkSession, checks: dict, threshold: float = churn.ACCURACY_THRESHOLD) -> DataFrame:
    return spark.createDataFrame(metrics.accuracy_gate(checks, threshold), metrics.GATE_SCHEMA)


def batch_accuracy(scored: DataFrame) -> float | None:
    return metrics.accuracy(scored, churn.LABEL, "prediction").collect()[0]["accuracy"]


def validate_fixed_candidate(
    spark: SparkSession, data_dir: str, registry_table: str = FIXED_REGISTRY
) -> DataFrame:
    """Acceptance gate with the fixed scorer as candidate: both accuracies must reach 0.8.

    The scorer is saved and registered as a candidate, and promoted only if it passes.
    """
    train_acc = accuracy_of_predictions(spark, data_dir).collect()[0]["accuracy"]
    batch_acc = batch_accuracy(score_golden_batch(spark, data_dir))
    result = gate_frame(spark, {"training_accuracy": train_acc, "batch_accuracy": batch_acc})
    path = fresh_location(spark, "models/fixed_scorer")
    schema = enriched_customers(spark, data_dir).drop(churn.LABEL).schema
    recorded = {"accuracy": train_acc}
    save_bundle(spark, ModelBundle(fixed_scorer(), training_set_spec(), schema, None, recorded, {}), path)
    version = registry.register(spark, registry_table, "fixed_scorer", path)
    if all(r.passed for r in result.collect() if r.check == "overall"):
        registry.promote(spark, registry_table, "fixed_scorer", version)
    return result


# ------------------------------------------------- reference SQL (DuckDB)


FIXED_PROBABILITY_SQL = (
    "1e0 / (1e0 + exp(-(1.2e0 - 0.06e0 * tenure - 0.15e0 * Contract + 0.005e0 * MonthlyCharges"
    " + CASE WHEN InternetService = 'Fiber optic' THEN 1e0 ELSE 0e0 END)))"
)

SCORED_TRAINING_SQL = f"""
SELECT customerID, Churn, p AS probability, CAST(p > 0.5 AS INTEGER) AS prediction
FROM (SELECT *, {FIXED_PROBABILITY_SQL} AS p FROM ({ENRICHED_CUSTOMERS_SQL}))
"""

SCORE_FIXED_MODEL_SQL = f"SELECT customerID, probability, prediction FROM ({SCORED_TRAINING_SQL})"

ACCURACY_OF_PREDICTIONS_SQL = f"""
SELECT count(*)::BIGINT AS rows, count_if(prediction = Churn)::BIGINT AS correct,
  CASE WHEN count(*) > 0 THEN count_if(prediction = Churn) / count(*) END AS accuracy
FROM ({SCORED_TRAINING_SQL})
"""

LOG_LOSS_OF_PREDICTIONS_SQL = f"""
SELECT count(*)::BIGINT AS rows,
  avg(-(Churn * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
      + (1 - Churn) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss
FROM ({SCORED_TRAINING_SQL}) WHERE probability IS NOT NULL
"""

TRAINING_METRICS_REPORT_SQL = f"""
WITH s AS ({SCORED_TRAINING_SQL}),
c AS (
  SELECT count(*) AS n, count_if(prediction = Churn) AS correct,
    count_if(Churn = 0) AS a0, count_if(Churn = 1) AS a1,
    count_if(prediction = 0) AS p0, count_if(prediction = 1) AS p1,
    count_if(Churn = 0 AND prediction = 0) AS h0, count_if(Churn = 1 AND prediction = 1) AS h1
  FROM s),
k AS (
  SELECT *,
    CASE WHEN p0 > 0 THEN h0 / p0 ELSE 0 END AS prec0, CASE WHEN p1 > 0 THEN h1 / p1 ELSE 0 END AS prec1,
    CASE WHEN a0 > 0 THEN h0 / a0 ELSE 0 END AS rec0, CASE WHEN a1 > 0 THEN h1 / a1 ELSE 0 END AS rec1
  FROM c),
f AS (
  SELECT *,
    CASE WHEN prec0 + rec0 > 0 THEN 2 * prec0 * rec0 / (prec0 + rec0) ELSE 0 END AS f10,
    CASE WHEN prec1 + rec1 > 0 THEN 2 * prec1 * rec1 / (prec1 + rec1) ELSE 0 END AS f11
  FROM k),
by_p AS (
  SELECT probability AS p, count_if(Churn = 1) AS pos, count_if(Churn = 0) AS neg
  FROM s WHERE probability IS NOT NULL GROUP BY probability),
cum AS (SELECT *, sum(neg) OVER (ORDER BY p ROWS UNBOUNDED PRECEDING) - neg AS below FROM by_p),
auc AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS v FROM cum)
SELECT 'accuracy' AS metric, CAST(correct / n AS DOUBLE) AS value FROM f
UNION ALL SELECT 'precision', (a0 * prec0 + a1 * prec1) / (a0 + a1) FROM f
UNION ALL SELECT 'recall', (a0 * rec0 + a1 * rec1) / (a0 + a1) FROM f
UNION ALL SELECT 'f1', (a0 * f10 + a1 * f11) / (a0 + a1) FROM f
UNION ALL SELECT 'log_loss', log_loss FROM ({LOG_LOSS_OF_PREDICTIONS_SQL})
UNION ALL SELECT 'roc_auc', CAST(v AS DOUBLE) FROM auc
"""

SCORE_GOLDEN_BATCH_SQL = f"""
WITH feats AS ({CURRENT_SERVICE_FEATURES_SQL}),
joined AS (SELECT g.customerID, g.Churn, f.* EXCLUDE (customerID)
           FROM golden_customers g LEFT JOIN feats f ON g.customerID = f.customerID)
SELECT customerID, Churn, p AS probability, CAST(p > 0.5 AS INTEGER) AS prediction
FROM (SELECT *, {FIXED_PROBABILITY_SQL} AS p FROM joined)
"""

SCORE_CUSTOMERS_SQL = f"""
SELECT customerID, Churn, p AS probability, CAST(p > 0.5 AS INTEGER) AS prediction
FROM (SELECT *, {FIXED_PROBABILITY_SQL} AS p FROM (
  SELECT c.customerID, c.Churn, f.* EXCLUDE (customerID)
  FROM ({CLEANED_CUSTOMERS_SQL}) c LEFT JOIN ({CURRENT_SERVICE_FEATURES_SQL}) f USING (customerID)))
"""

CONFUSION_COUNTS_SQL = f"""
SELECT Churn AS label, prediction, count(*)::BIGINT AS rows
FROM ({SCORE_GOLDEN_BATCH_SQL}) GROUP BY ALL
"""

CALIBRATION_BINS_SQL = f"""
SELECT CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin, count(*)::BIGINT AS rows,
  avg(probability) AS mean_probability, avg(Churn) AS observed_rate
FROM ({SCORE_GOLDEN_BATCH_SQL}) WHERE probability IS NOT NULL GROUP BY 1
"""

LIFT_BY_DECILE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORE_GOLDEN_BATCH_SQL}) WHERE probability IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY probability DESC, customerID) AS i,
             count(*) OVER () AS n FROM s),
base AS (SELECT avg(Churn) AS rate FROM s)
SELECT CAST(floor(10 * (i - 1) / n) + 1 AS INTEGER) AS decile, count(*)::BIGINT AS rows,
  count_if(Churn = 1)::BIGINT AS churners, count_if(Churn = 1) / count(*) AS churn_rate,
  avg(probability) AS mean_probability,
  CASE WHEN (SELECT rate FROM base) > 0 THEN (count_if(Churn = 1) / count(*)) / (SELECT rate FROM base) END AS lift
FROM r GROUP BY 1
"""

LOOKUP_COVERAGE_SQL = f"""
WITH feats AS (SELECT customerID FROM ({CURRENT_SERVICE_FEATURES_SQL})),
src AS (
  SELECT 'golden_customers' AS source, customerID FROM golden_customers
  UNION ALL
  SELECT 'score_requests', customerID FROM (SELECT DISTINCT ON (request_id) * FROM score_requests))
SELECT source, count(*)::BIGINT AS rows,
  count_if(customerID IN (SELECT customerID FROM feats))::BIGINT AS matched,
  (count(*) - count_if(customerID IN (SELECT customerID FROM feats)))::BIGINT AS unmatched
FROM src GROUP BY source
"""

TOP_RISK_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p DESC, customerID) AS INTEGER) AS rank,
  customerID, p AS probability, tenure, Contract, MonthlyCharges, InternetService
FROM (SELECT *, {FIXED_PROBABILITY_SQL} AS p FROM ({CURRENT_SERVICE_FEATURES_SQL}))
WHERE p IS NOT NULL
ORDER BY p DESC, customerID LIMIT 100
"""

VALIDATE_FIXED_CANDIDATE_SQL = f"""
WITH t AS (SELECT accuracy AS v FROM ({ACCURACY_OF_PREDICTIONS_SQL})),
b AS (SELECT CASE WHEN count(*) > 0 THEN count_if(prediction = Churn) / count(*) END AS v
      FROM ({SCORE_GOLDEN_BATCH_SQL})),
checks AS (
  SELECT 'training_accuracy' AS "check", CAST(v AS DOUBLE) AS value FROM t
  UNION ALL SELECT 'batch_accuracy', CAST(v AS DOUBLE) FROM b)
SELECT "check", value, 0.8::DOUBLE AS threshold, coalesce(value >= 0.8, false) AS passed FROM checks
UNION ALL
SELECT 'overall', CASE WHEN count(value) = count(*) THEN min(value) END, 0.8::DOUBLE,
  coalesce(bool_and(coalesce(value >= 0.8, false)), false)
FROM checks
"""
