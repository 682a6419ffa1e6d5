"""Exploration, sampling and splitting jobs over the enriched customer table."""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.operators.categories import CategoryEncoder, indicator_vector
from churnlake.operators.correlation import correlations
from churnlake.operators.sampling import head_by_key, sample_fraction, stratified_split
from churnlake.operators.segments import raised_segments
from churnlake.plans.base_tables import enriched_customers

# Attributes profiled against churn: demographics, flags and categories.
CHURN_RATE_COLUMNS = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
]
from churnlake.functions.hashing import portable_hash_sql
from churnlake.plans.base_tables import ENRICHED_CUSTOMERS_SQL

#: Services whose combinations are compared.
BUNDLED_SERVICES = ["PhoneService", "MultipleLines", "InternetService", *churn.OPTIONAL_SERVICES]
CORRELATED_COLUMNS = sorted([*churn.NUMERIC_FEATURES, *churn.BOOLEAN_FEATURES, churn.LABEL])


def rate_by_value(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Rows and positives per (column, value as text), NULL being its own value.

    Columns are unpivoted into one (column_name, value) stream and counted in
    a single aggregation with a map-side combine.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                F.col(label).alias("_y"),
            )
            for c in cols
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_y") == 1).alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("customers"))
    )


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per value of every categorical and boolean attribute."""
    return rate_by_value(enriched_customers(spark, data_dir), CHURN_RATE_COLUMNS, churn.LABEL)


def tenure_band(band: int = 12) -> Column:
    """First month of the tenure band a customer is in."""
    return (F.floor(F.col(churn.TENURE) / band) * band).cast("int")


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str, band: int = 12) -> DataFrame:
    """Churn rate and mean bill per yearly tenure band (NULL tenure is its own band)."""
    e = enriched_customers(spark, data_dir)
    return e.groupBy(tenure_band(band).alias("band_start")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(churn.LABEL) == 1).alias("churners"),
        (F.count_if(F.col(churn.LABEL) == 1) / F.count(F.lit(1))).alias("churn_rate"),
        F.avg(churn.MONTHLY_CHARGES).alias("mean_monthly_charges"),
    )


def find_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three attributes whose customers churn more than each part of them."""
    attributes = {c: F.col(c) for c in CHURN_RATE_COLUMNS} | {"tenure_band": tenure_band()}
    found = raised_segments(enriched_customers(spark, data_dir), attributes, F.col(churn.LABEL) == 1)
    return found.withColumnsRenamed({"rows": "customers", "positives": "churners", "rate": "churn_rate"})


def service_bundle() -> Column:
    """A customer's combination of services as text; services that are NULL are left out."""
    return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in BUNDLED_SERVICES])


def service_bundle_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each combination of services changes the odds of churn, apart from contract and tenure.

    ``effect`` is added to the log odds of churn. A logistic regression has one weight for each
    combination, contract term and year of tenure, all drawn towards 0 by a standard normal prior.
    So a combination that few customers have needs strong evidence to stand out.
    """
    rows = enriched_customers(spark, data_dir).where(F.col(churn.LABEL).isNotNull())
    rows = rows.select(churn.LABEL, service_bundle().alias("bundle"), churn.CONTRACT, tenure_band().alias("band"))
    # Equal customers become one weighted row, so the fit passes over few rows.
    kinds = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("customers"))
    encoder = CategoryEncoder(inputCols=["bundle", churn.CONTRACT, "band"], outputCol="features").fit(kinds)
    ready = encoder.transform(kinds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = ready.groupBy("bundle").agg(
            F.sum("customers").cast("bigint").alias("customers"),
            F.sum(F.col("customers") * F.col(churn.LABEL)).cast("bigint").alias("churners"),
        ).checkpoint()
        total = counts.agg(F.sum("customers")).first()[0]
        if total is None:
            return counts.selectExpr("*", "CAST(NULL AS DOUBLE) AS churn_rate", "CAST(NULL AS DOUBLE) AS effect")
        fit = LogisticRegression(
            labelCol=churn.LABEL, weightCol="customers", family="binomial", regParam=1 / total, standardization=False, maxIter=500, tol=1e-9
        ).fit(ready)
    finally:
        ready.unpersist()
    # The score of a vector that holds one combination alone is its weight and the intercept.
    alone = indicator_vector(encoder.getOrDefault("size"), F.array("position"))
    bundles = encoder.values(kinds).where("column = 'bundle'").select(F.col("value").alias("bundle"), alone.alias("features"))
    score = vector_to_array("rawPrediction")[1]
    effects = fit.transform(bundles).select("bundle", (score - F.lit(float(fit.intercept))).alias("effect"))
    rate = F.col("churners") / F.col("customers")
    return counts.join(effects, "bundle").select("bundle", "customers", "churners", rate.alias("churn_rate"), "effect")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the numeric and boolean features go together, and with churn."""
    return correlations(enriched_customers(spark, data_dir), CORRELATED_COLUMNS)


def sample_customers(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = churn.SAMPLE_SEED
) -> DataFrame:
    """A seeded sample of the enriched table whose membership depends only on the key."""
    return sample_fraction(enriched_customers(spark, data_dir), fraction, churn.KEY, seed)


def split_train_validation(
    spark: SparkSession, data_dir: str, fraction: float = 0.9, seed: int = churn.SPLIT_SEED
) -> DataFrame:
    """Exact stratified train/validation split of the enriched table."""
    e = enriched_customers(spark, data_dir).select(churn.KEY, churn.LABEL)
    return stratified_split(e, churn.LABEL, churn.KEY, fraction, seed)


def explain_split(sampled: DataFrame, seed: int = churn.EXPLAIN_SPLIT_SEED) -> DataFrame:
    """Halve a sample by label into background rows and rows to explain."""
    return stratified_split(
        sampled, churn.LABEL, churn.KEY, 0.5, seed, names=("background", "explain"), split_col="part"
    )


def explain_split_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5% sample split in half, stratified by churn, into background and explain parts."""
    sampled = sample_customers(spark, data_dir).select(churn.KEY, churn.LABEL)
    return explain_split(sampled)


def input_example(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` feature rows with the smallest keys, without the label."""
    e = enriched_customers(spark, data_dir).drop(churn.LABEL)
    return head_by_key(e, churn.KEY, n)


# ------------------------------------------------- reference SQL (DuckDB)


CHURN_RATE_BY_CATEGORY_SQL = f"WITH e AS ({ENRICHED_CUSTOMERS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS customers,
  count_if(Churn = 1)::BIGINT AS churners, count_if(Churn = 1) / count(*) AS churn_rate
FROM e GROUP BY {c}"""
    for c in CHURN_RATE_COLUMNS
)

CHURN_RATE_BY_TENURE_BAND_SQL = f"""
WITH e AS ({ENRICHED_CUSTOMERS_SQL})
SELECT CAST(floor(tenure / 12) * 12 AS INTEGER) AS band_start, count(*)::BIGINT AS customers,
  count_if(Churn = 1)::BIGINT AS churners, count_if(Churn = 1) / count(*) AS churn_rate,
  avg(MonthlyCharges) AS mean_monthly_charges
FROM e GROUP BY 1
"""

CHURN_SEGMENTS_SQL = f"""
WITH e AS ({ENRICHED_CUSTOMERS_SQL}),
v AS (SELECT customerID, Churn, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CHURN_RATE_COLUMNS)},
  CAST(CAST(floor(tenure / 12) * 12 AS INTEGER) AS VARCHAR) AS tenure_band FROM e),
c AS (SELECT customerID, Churn, attribute, attribute || '=' || value AS met
  FROM v UNPIVOT (value FOR attribute IN ({", ".join(CHURN_RATE_COLUMNS)}, tenure_band))),
s AS (
  SELECT [met] AS parts, Churn FROM c
  UNION ALL
  SELECT [a.met, b.met], a.Churn FROM c a JOIN c b ON a.customerID = b.customerID AND a.attribute < b.attribute
  UNION ALL
  SELECT [a.met, b.met, d.met], a.Churn FROM c a
  JOIN c b ON a.customerID = b.customerID AND a.attribute < b.attribute
  JOIN c d ON a.customerID = d.customerID AND b.attribute < d.attribute),
g AS (SELECT parts, count(*) AS n, count_if(Churn = 1) AS hits FROM s GROUP BY parts),
p AS (
  SELECT parts, n, hits, unnest(CASE len(parts)
    WHEN 2 THEN [parts[1:1], parts[2:2]]
    ELSE [parts[1:2], parts[2:3], [parts[1], parts[3]]] END) AS part
  FROM g WHERE len(parts) > 1),
r AS (
  SELECT p.parts, p.n, p.hits, g.n AS part_n, g.hits AS part_hits FROM p JOIN g ON p.part = g.parts
  UNION ALL
  SELECT parts, n, hits, (SELECT count(*) FROM e), (SELECT count_if(Churn = 1) FROM e) FROM g WHERE len(parts) = 1)
SELECT array_to_string(parts, ' & ') AS segment, len(parts)::INTEGER AS conditions, n::BIGINT AS customers,
  hits::BIGINT AS churners, hits / n AS churn_rate, hits / n - max(part_hits / part_n) AS gain
FROM r WHERE n * 100 >= (SELECT count(*) FROM e)
GROUP BY parts, n, hits
HAVING bool_and(hits * part_n > part_hits * n)
  AND hits * (SELECT count(*) FROM e) > n * (SELECT count_if(Churn = 1) FROM e)
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH e AS ({ENRICHED_CUSTOMERS_SQL}),
v AS MATERIALIZED (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CORRELATED_COLUMNS)} FROM e),
pairs AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS x, {b} AS y FROM v"
    for a, b in combinations(CORRELATED_COLUMNS, 2)
)}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY column_a, column_b ORDER BY x)
      + (count(*) OVER (PARTITION BY column_a, column_b, x) - 1) / 2 AS rank_x,
    rank() OVER (PARTITION BY column_a, column_b ORDER BY y)
      + (count(*) OVER (PARTITION BY column_a, column_b, y) - 1) / 2 AS rank_y
  FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT column_a, column_b, count(*)::BIGINT AS rows,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM ranked GROUP BY column_a, column_b
"""

SAMPLE_CUSTOMERS_SQL = f"""
WITH e AS ({ENRICHED_CUSTOMERS_SQL})
SELECT * FROM e WHERE {portable_hash_sql(churn.SAMPLE_SEED, 'customerID')} < 0.05
"""


def stratified_split_sql(source_sql: str, fraction: str, seed: int, first: str, second: str, col: str) -> str:
    """Exact stratified split in SQL: largest-remainder quotas, hash order within a class."""
    return f"""
WITH src AS ({source_sql}),
h AS (SELECT customerID, Churn, {portable_hash_sql(seed, 'customerID')} AS h FROM src),
cls AS (SELECT Churn, count(*) AS n FROM h GROUP BY Churn),
q AS (SELECT Churn, floor({fraction} * n) AS base, {fraction} * n - floor({fraction} * n) AS rem FROM cls),
extra AS (SELECT floor({fraction} * (SELECT sum(n) FROM cls)) - (SELECT sum(base) FROM q) AS k),
quota AS (
  SELECT Churn, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, Churn)
                                 <= (SELECT k FROM extra) THEN 1 ELSE 0 END AS quota
  FROM q)
SELECT customerID, Churn,
  CASE WHEN row_number() OVER (PARTITION BY Churn ORDER BY h, customerID) <= quota
       THEN '{first}' ELSE '{second}' END AS {col}
FROM h JOIN quota USING (Churn)
"""


SPLIT_TRAIN_VALIDATION_SQL = stratified_split_sql(
    ENRICHED_CUSTOMERS_SQL, "0.9", churn.SPLIT_SEED, "train", "valid", "split"
)

EXPLAIN_SPLIT_SAMPLE_SQL = stratified_split_sql(
    SAMPLE_CUSTOMERS_SQL, "0.5", churn.EXPLAIN_SPLIT_SEED, "background", "explain", "part"
)

INPUT_EXAMPLE_SQL = f"""
WITH e AS ({ENRICHED_CUSTOMERS_SQL})
SELECT * EXCLUDE (Churn) FROM e ORDER BY customerID LIMIT 100
"""

#: The combinations of services and their customers, without the fitted effect.
SERVICE_BUNDLES_SQL = f"""
SELECT concat_ws(', ', {", ".join(f"'{c}=' || CAST({c} AS VARCHAR)" for c in BUNDLED_SERVICES)}) AS bundle,
  count(*) AS customers, count_if(Churn = 1) AS churners, count_if(Churn = 1) / count(*) AS churn_rate
FROM ({ENRICHED_CUSTOMERS_SQL}) WHERE Churn IS NOT NULL GROUP BY ALL
"""
