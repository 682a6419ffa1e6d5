"""Jobs over the service change feed.

The feed delivers one record per service or billing change. Records can be
redelivered (same ``change_id``, same values), arrive weeks late, tie on
``changed_at``, or name unknown customers; one business account holds a
large share of all records. The current state of a customer is its record
with the latest ``(changed_at, change_id)``, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.functions.cleaning import nan_to_null, parse_decimal
from churnlake.functions.features import add_service_features
from churnlake.operators.latest import deal_records, latest_per_key
from churnlake.operators.profile import exact_column_quantiles, summary_stats
from churnlake.operators.sampling import stratified_split
from churnlake.plans.base_tables import (
    SERVICE_FEATURES,
    build_service_feature_table,
    clean_service_fields,
    cleaned_customers,
    enriched_customers,
    qualified,
)
from churnlake.functions.features import service_features
from churnlake.sources import catalog
from churnlake.sources.feature_store import get_feature_table, prefer_batch, upsert
from churnlake.sources.files import read_table

FEED = "service_changes"
ORDER = ["changed_at", "change_id"]


def latest_service_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's current raw record from the feed (latest changed_at, then change_id)."""
    feed = read_table(spark, data_dir, FEED)
    latest = latest_per_key(feed, churn.KEY, ORDER)
    return latest.select(*feed.columns)


def featurize_records(df: DataFrame) -> DataFrame:
    """Clean feed records and add the service features, keeping their other columns."""
    return add_service_features(clean_service_fields(df))


def service_features_of_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service feature history: every distinct change record, cleaned and derived."""
    feed = read_table(spark, data_dir, FEED)
    # A redelivery repeats the record's values with a later received_at, so a
    # whole-row distinct without it keeps one row per change_id. Hardly any two rows
    # of an input file are equal: they are dealt first, so that no task
    # keeps all rows that it reads in memory.
    records = deal_records(feed.drop("received_at"), "change_id").distinct()
    return featurize_records(records).select(
        "change_id", churn.KEY, "changed_at", *churn.SERVICE_FEATURE_COLUMNS
    )


def latest_feature_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's current state per customer, in the feature-table layout."""
    latest = latest_service_state(spark, data_dir)
    return featurize_records(latest).select(churn.KEY, *churn.SERVICE_FEATURE_COLUMNS)


def current_service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature table, computed lazily: export features overridden by the feed.

    Equals the content of ``service_features`` after
    :func:`apply_service_changes`, without writing tables.
    """
    base = service_features(cleaned_customers(spark, data_dir).select(churn.KEY, *churn.SERVICE_COLUMNS))
    return prefer_batch(base, latest_feature_batch(spark, data_dir), [churn.KEY])


def apply_service_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Merge every customer's current feed state into the ``service_features`` table.

    Builds the table from the export, then merges the feed's latest state by
    key. Running the merge again with the same feed changes nothing. The
    table keeps its primary key and description.
    """
    database = catalog.own_database(database)
    build_service_feature_table(spark, data_dir, database)
    name = qualified(database, SERVICE_FEATURES)
    table = get_feature_table(spark, name)
    upsert(spark, table, latest_feature_batch(spark, data_dir))
    return spark.table(name)


def summary_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact moments and quartiles of tenure and charges over all delivered records."""
    feed = read_table(spark, data_dir, FEED).select(
        churn.TENURE,
        nan_to_null(churn.MONTHLY_CHARGES).alias(churn.MONTHLY_CHARGES),
        parse_decimal(churn.TOTAL_CHARGES).alias(churn.TOTAL_CHARGES),
    )
    stats = summary_stats(feed, exact=True)
    return stats.select(
        "column_name",
        "count",
        "mean",
        "stddev",
        F.col("num_min").alias("min"),
        "p25",
        "p50",
        "p75",
        F.col("num_max").alias("max"),
    )


def utc_month_start(c: str):
    """First instant of the UTC calendar month of a timestamp, whatever the session zone."""
    wall = F.convert_timezone(None, F.lit("UTC"), F.col(c))
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def approx_distinct_customers_changes(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Records and an estimate of distinct customers per calendar month of change.

    HyperLogLog++ sketches merge on the map side, so the estimate needs no
    shuffle of customer keys; the record count is exact.
    """
    feed = read_table(spark, data_dir, FEED)
    return feed.groupBy(utc_month_start("changed_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(churn.KEY, relative_error).alias("approx_customers"),
    )



def utc_day_start(c: str):
    """First instant of the UTC calendar day of a timestamp, whatever the session zone."""
    wall = F.convert_timezone(None, F.lit("UTC"), F.col(c))
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


# Delay bands of the arrival report, in seconds: one hour, one day, one week.
DELAY_BANDS = {"over_1h": 3600, "over_1d": 86400, "over_7d": 604800}


def feed_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay (received_at minus changed_at) of feed deliveries per UTC day of change.

    Sizes the stream watermark: a stream's event-time maximum never runs ahead
    of arrival time, so a record can only fall behind a watermark of ``d``
    seconds if its own delay exceeds ``d``; the ``over_*`` counts bound what
    such a watermark would drop. Every delivery counts, redeliveries included,
    since the stream sees them all. One aggregation, combined on the map side.
    """
    feed = read_table(spark, data_dir, FEED).select("changed_at", "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1e6)
    bands = [F.count_if(delay > F.lit(float(s))).alias(name) for name, s in DELAY_BANDS.items()]
    return feed.groupBy(utc_day_start("changed_at").alias("day_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(delay).alias("timed"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        *bands,
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distribution of the model's service features over the feature history.

    One row per (month, numeric feature) with the share present, mean and
    deviation, and one per (month, feature, level) of every boolean and
    categorical feature with its count and share of the month's records
    (a NULL level counts missing values). Comparing months, or a month with
    the training data, shows drift between training and scoring. Every
    feature is expanded in one pass and aggregated once on the map side; the
    month totals come from the small aggregated result.
    """
    history = service_features_of_changes(spark, data_dir)
    numeric = [c for c in churn.SERVICE_FEATURE_COLUMNS if c in churn.NUMERIC_FEATURES]
    levelled = [c for c in churn.SERVICE_FEATURE_COLUMNS if c not in churn.NUMERIC_FEATURES]
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit("numeric").alias("kind"),
            F.lit(None).cast("string").alias("level"),
            F.col(c).cast("double").alias("v"),
        )
        for c in numeric
    ] + [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit("level").alias("kind"),
            F.col(c).cast("string").alias("level"),
            F.lit(None).cast("double").alias("v"),
        )
        for c in levelled
    ]
    expanded = history.select(
        utc_month_start("changed_at").alias("month_start"), F.inline(F.array(*entries))
    )
    grouped = expanded.groupBy("month_start", "feature", "kind", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("v").alias("present"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
    )
    records = F.sum("n").over(Window.partitionBy("month_start", "feature"))
    numeric_row = F.col("kind") == "numeric"
    return grouped.select(
        "month_start",
        "feature",
        "kind",
        "level",
        records.alias("records"),
        F.when(numeric_row, F.col("present")).otherwise(F.col("n")).alias("count"),
        (F.when(numeric_row, F.col("present")).otherwise(F.col("n")) / records).alias("share"),
        "mean",
        "stddev",
    )



# Population stability index: numeric features are cut at the training
# deciles; shares below the floor count as the floor, so empty bins stay finite.
PSI_QUANTILES = [k / 10 for k in range(1, 10)]
PSI_SHARE_FLOOR = 1e-4
# Conventional reading of the index: below 0.1 stable, below 0.25 moderate.
PSI_BANDS = [(0.1, "stable"), (0.25, "moderate")]


def _binned(df: DataFrame, edges: dict[str, list[float]], leading: list[str]) -> DataFrame:
    """One (feature, bin) row per record and service feature; NULL bin for missing values."""
    entries = []
    for c in churn.SERVICE_FEATURE_COLUMNS:
        if c in edges:
            v = F.col(c).cast("double")
            index = F.lit(0)
            for e in edges[c]:
                index = index + (v > F.lit(e)).cast("int")
            label = F.when(v.isNull() | F.isnan(v), F.lit(None)).otherwise(index.cast("string"))
        else:
            label = F.col(c).cast("string")
        entries.append(F.struct(F.lit(c).alias("feature"), label.alias("bin")))
    return df.select(*leading, F.inline(F.array(*entries)))


def _shares(binned: DataFrame, groups: list[str], prefix: str) -> DataFrame:
    counted = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*groups))
    return counted.select(
        *groups, "bin", total.alias(f"{prefix}_records"), (F.col("n") / total).alias(f"{prefix}_share")
    )


def _psi_term(current, expected):
    floor = F.lit(PSI_SHARE_FLOOR)
    a, b = F.greatest(current, floor), F.greatest(expected, floor)
    return (a - b) * F.log(a / b)


def population_stability_by_month(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.9,
    seed: int = churn.SPLIT_SEED,
) -> DataFrame:
    """Population stability index of each service feature, per month of the feature history.

    The expected distribution is the training split of the enriched table
    (the model's standard split); the actual one is each month's distinct
    change records. Numeric features are binned at the exact training
    deciles, the others by level, missing values in a bin of their own. The
    index sums (a - e) * ln(a / e) over the bins of both distributions.

    Only the decile edges reach the driver. Bins absent from a month add a
    per-feature constant, so the month shares need just a left join with the
    small training shares; both sides are aggregated on the map side first.
    """
    enriched = enriched_customers(spark, data_dir).select(
        churn.KEY, churn.LABEL, *churn.SERVICE_FEATURE_COLUMNS
    )
    split = stratified_split(enriched, churn.LABEL, churn.KEY, fraction, seed)
    train = split.where(F.col("split") == "train")
    numeric = [c for c in churn.SERVICE_FEATURE_COLUMNS if c in churn.NUMERIC_FEATURES]
    quantiles = exact_column_quantiles(train, numeric, PSI_QUANTILES)
    edges = {c: sorted({q for q in quantiles[c] if q is not None}) for c in numeric}
    expected = _shares(_binned(train, edges, []), ["feature"], "expected")
    history = service_features_of_changes(spark, data_dir)
    actual = _shares(
        _binned(history, edges, [utc_month_start("changed_at").alias("month_start")]),
        ["month_start", "feature"],
        "actual",
    )
    absent = expected.groupBy("feature").agg(
        F.sum(_psi_term(F.lit(0.0), F.col("expected_share"))).alias("absent")
    )
    e = expected.select(F.col("feature").alias("e_feature"), F.col("bin").alias("e_bin"), "expected_share")
    on = (actual["feature"] == e["e_feature"]) & actual["bin"].eqNullSafe(e["e_bin"])
    joined = actual.join(e, on, "left")
    matched = F.col("e_feature").isNotNull()
    contribution = _psi_term(F.col("actual_share"), F.coalesce(F.col("expected_share"), F.lit(0.0))) - F.when(
        matched, _psi_term(F.lit(0.0), F.col("expected_share"))
    ).otherwise(F.lit(0.0))
    per_month = joined.groupBy("month_start", "feature").agg(
        F.first("actual_records").alias("records"), F.sum(contribution).alias("partial")
    )
    psi = (F.col("partial") + F.coalesce(F.col("absent"), F.lit(0.0))).alias("psi")
    scored = per_month.join(absent, "feature", "left").select("month_start", "feature", "records", psi)
    shift = F.lit("major")
    for bound, name in reversed(PSI_BANDS):
        shift = F.when(F.col("psi") < F.lit(bound), F.lit(name)).otherwise(shift)
    return scored.withColumn("shift", shift)


# ------------------------------------------------- reference SQL (DuckDB)

_FEED_COLUMNS = ["change_id", "customerID", "changed_at", "received_at", *churn.SERVICE_COLUMNS]

LATEST_SERVICE_STATE_SQL = f"""
SELECT {', '.join(_FEED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY customerID
                               ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM service_changes) WHERE customerID IS NOT NULL
) WHERE rn = 1
"""


def featurized_sql(source: str, leading: str) -> str:
    return f"""
SELECT {leading},
  tenure, PhoneService = 'Yes' AS PhoneService, MultipleLines, InternetService,
  OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies,
  CASE Contract WHEN 'Month-to-month' THEN 1 WHEN 'One year' THEN 12
                WHEN 'Two year' THEN 24 END AS Contract,
  PaperlessBilling = 'Yes' AS PaperlessBilling, PaymentMethod,
  CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
  coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+([.][0-9]+)?')
       THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0::DOUBLE) AS TotalCharges,
  ({' + '.join(f"CAST(coalesce({c} = 'Yes', false) AS INTEGER)" for c in churn.OPTIONAL_SERVICES)})
    AS NumOptionalServices,
  CASE WHEN tenure > 0 THEN
    (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END)
    - coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+([.][0-9]+)?')
       THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0::DOUBLE) / tenure
  ELSE 0::DOUBLE END AS AvgPriceIncrease
FROM {source}
"""


SERVICE_FEATURES_OF_CHANGES_SQL = featurized_sql(
    "(SELECT DISTINCT * EXCLUDE (received_at) FROM service_changes)",
    "change_id, customerID, changed_at",
)

LATEST_FEATURES_SQL = featurized_sql(f"({LATEST_SERVICE_STATE_SQL})", "customerID")


def _current_features_sql(export_features_sql: str) -> str:
    return f"""
WITH base AS ({export_features_sql}), batch AS ({LATEST_FEATURES_SQL})
SELECT * FROM base WHERE customerID NOT IN (SELECT customerID FROM batch)
UNION ALL
SELECT * FROM batch
"""


def current_features_sql() -> str:
    from churnlake.plans.base_tables import SERVICE_FEATURES_SQL

    return _current_features_sql(SERVICE_FEATURES_SQL)


CURRENT_SERVICE_FEATURES_SQL = current_features_sql()


def _exact_stats_sql(name: str, expr: str) -> str:
    return f"""SELECT '{name}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean,
  stddev_samp(v) AS stddev, min(v) AS min,
  quantile_disc(v, 0.25) AS p25, quantile_disc(v, 0.5) AS p50,
  quantile_disc(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM service_changes)"""


SUMMARY_STATS_EXACT_SQL = "\nUNION ALL\n".join(
    [
        _exact_stats_sql("tenure", "tenure"),
        _exact_stats_sql("MonthlyCharges", "CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END"),
        _exact_stats_sql(
            "TotalCharges",
            "CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+([.][0-9]+)?') "
            "THEN CAST(trim(TotalCharges) AS DOUBLE) END",
        ),
    ]
)

# Exact distinct counts; the job's estimate must lie within 5% of these.
DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
SELECT date_trunc('month', changed_at) AS month_start, count(*)::BIGINT AS records,
  count(DISTINCT customerID)::BIGINT AS approx_customers
FROM service_changes GROUP BY 1
"""


FEED_ARRIVAL_DELAY_SQL = f"""
SELECT date_trunc('day', changed_at) AS day_start, count(*)::BIGINT AS deliveries,
  count(d)::BIGINT AS timed, avg(d) AS mean_delay_seconds, max(d) AS max_delay_seconds,
  {', '.join(f"count(*) FILTER (WHERE d > {s})::BIGINT AS {name}" for name, s in DELAY_BANDS.items())}
FROM (SELECT changed_at, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS d
      FROM service_changes)
GROUP BY 1
"""


def _drift_sql() -> str:
    numeric = [c for c in churn.SERVICE_FEATURE_COLUMNS if c in churn.NUMERIC_FEATURES]
    levelled = [c for c in churn.SERVICE_FEATURE_COLUMNS if c not in churn.NUMERIC_FEATURES]
    parts = [
        f"SELECT month_start, '{c}' AS feature, 'numeric' AS kind, NULL::VARCHAR AS level, "
        f"CAST({c} AS DOUBLE) AS v FROM h"
        for c in numeric
    ] + [
        f"SELECT month_start, '{c}' AS feature, 'level' AS kind, CAST({c} AS VARCHAR) AS level, "
        f"NULL::DOUBLE AS v FROM h"
        for c in levelled
    ]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH h AS (SELECT date_trunc('month', changed_at) AS month_start, *
           FROM ({SERVICE_FEATURES_OF_CHANGES_SQL})),
e AS ({union}),
g AS (SELECT month_start, feature, kind, level, count(*) AS n, count(v) AS present,
        avg(v) AS mean, stddev_samp(v) AS stddev
      FROM e GROUP BY ALL)
SELECT month_start, feature, kind, level,
  (sum(n) OVER (PARTITION BY month_start, feature))::BIGINT AS records,
  (CASE WHEN kind = 'numeric' THEN present ELSE n END)::BIGINT AS count,
  (CASE WHEN kind = 'numeric' THEN present ELSE n END)
    / sum(n) OVER (PARTITION BY month_start, feature) AS share,
  mean, stddev
FROM g
"""


FEATURE_DRIFT_BY_MONTH_SQL = _drift_sql()


def _population_stability_sql() -> str:
    from churnlake.plans.base_tables import ENRICHED_CUSTOMERS_SQL
    from churnlake.plans.exploration import SPLIT_TRAIN_VALIDATION_SQL

    numeric = [c for c in churn.SERVICE_FEATURE_COLUMNS if c in churn.NUMERIC_FEATURES]

    def bin_expr(c: str, t: str) -> str:
        if c not in numeric:
            return f"CAST({t}.{c} AS VARCHAR)"
        v = f"CAST({t}.{c} AS DOUBLE)"
        return (
            f"CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL ELSE CAST((SELECT count(*) FROM edges "
            f"WHERE edges.feature = '{c}' AND edges.edge < {v}) AS VARCHAR) END"
        )

    def long_form(source: str, leading: str) -> str:
        return "\nUNION ALL\n".join(
            f"SELECT {leading}'{c}' AS feature, {bin_expr(c, 't')} AS bin FROM {source} t"
            for c in churn.SERVICE_FEATURE_COLUMNS
        )

    values = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM train" for c in numeric
    )
    floor = f"{PSI_SHARE_FLOOR}::DOUBLE"
    a = f"greatest(coalesce(ac.p, 0), {floor})"
    b = f"greatest(coalesce(ex.p, 0), {floor})"
    return f"""
WITH train AS (
  SELECT e.* FROM ({ENRICHED_CUSTOMERS_SQL}) e
  JOIN ({SPLIT_TRAIN_VALIDATION_SQL}) s USING (customerID) WHERE s.split = 'train'),
vals AS (SELECT feature, v, count(*) AS cnt FROM ({values})
         WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY feature, v),
cum AS (SELECT feature, v, sum(cnt) OVER (PARTITION BY feature ORDER BY v) AS cum,
          sum(cnt) OVER (PARTITION BY feature) AS n FROM vals),
edges AS (SELECT DISTINCT feature, edge FROM (
  SELECT feature, k, min(v) AS edge FROM cum, range(1, 10) r(k)
  WHERE cum >= greatest(1, least(n, ceil((k::DOUBLE / 10) * n))) GROUP BY feature, k)),
hist AS (SELECT date_trunc('month', changed_at) AS month_start, *
         FROM ({SERVICE_FEATURES_OF_CHANGES_SQL})),
ex AS (SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
       FROM ({long_form('train', '')}) GROUP BY feature, bin),
ac AS (SELECT month_start, feature, bin,
         count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS p,
         sum(count(*)) OVER (PARTITION BY month_start, feature) AS records
       FROM ({long_form('hist', 't.month_start, ')}) GROUP BY month_start, feature, bin),
months AS (SELECT DISTINCT month_start, feature, records FROM ac),
allbins AS (SELECT month_start, feature, bin FROM ac
            UNION SELECT m.month_start, x.feature, x.bin FROM months m JOIN ex x USING (feature)),
psi AS (
  SELECT z.month_start, z.feature, sum(({a} - {b}) * ln({a} / {b})) AS psi
  FROM allbins z
  LEFT JOIN ac ON ac.month_start = z.month_start AND ac.feature = z.feature
              AND ac.bin IS NOT DISTINCT FROM z.bin
  LEFT JOIN ex ON ex.feature = z.feature AND ex.bin IS NOT DISTINCT FROM z.bin
  GROUP BY z.month_start, z.feature)
SELECT month_start, feature, records::BIGINT AS records, psi,
  CASE WHEN psi < {PSI_BANDS[0][0]} THEN '{PSI_BANDS[0][1]}'
       WHEN psi < {PSI_BANDS[1][0]} THEN '{PSI_BANDS[1][1]}' ELSE 'major' END AS shift
FROM psi JOIN months USING (month_start, feature)
"""


POPULATION_STABILITY_BY_MONTH_SQL = _population_stability_sql()
