"""Jobs over time: service history, point-in-time training rows, survival and delays.

One business account holds a large share of the feed. Jobs that follow a customer
through time therefore take the records of such an account day by day, and carry results
from day to day over one summary row for each, so that no task sorts them all. The records of any
other customer are followed in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.operators.latest import deal_records, with_part
from churnlake.plans.base_tables import (
    CLEANED_CUSTOMERS_SQL,
    ENRICHED_CUSTOMERS_SQL,
    clean_service_fields,
    cleaned_customers,
    enriched_customers,
    qualified,
)
from churnlake.plans.change_feed import (
    FEED,
    LATEST_SERVICE_STATE_SQL,
    SERVICE_FEATURES_OF_CHANGES_SQL,
    featurize_records,
    featurized_sql,
    latest_service_state,
    service_features_of_changes,
)
from churnlake.sources import catalog
from churnlake.sources.feature_store import create_feature_table, upsert
from churnlake.sources.files import read_table

REQUESTS = "score_requests"
DELIVERIES = "request_deliveries"
SERVICE_HISTORY = "service_history"
SERVICE_TRENDS = "service_trends"
#: Days that trends look back, and the time at which they are taken.
TREND_DAYS, TRENDS_AS_OF = 180, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
#: The services and contract terms whose changes open a new period.
STATE_COLUMNS = churn.SERVICE_COLUMNS[
    churn.SERVICE_COLUMNS.index("PhoneService") : churn.SERVICE_COLUMNS.index("PaymentMethod") + 1
]
# Delays that the request report counts, in seconds.
REQUEST_DELAYS = {"over_hour": 3600, "over_day": 86400, "over_week": 604800}


def day_number(c: str) -> Column:
    """Days since 1970 of a timestamp in UTC, whatever the session zone."""
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000))


# ---------------------------------------------------------------- trends


def trend_features(changes: DataFrame, as_of: dt.datetime, days: int = TREND_DAYS) -> DataFrame:
    """Per customer, how bill, services and contract moved in the ``days`` before ``as_of``.

    ``changes`` has one row per change record with its derived features. A customer's state
    is the record with the latest ``changed_at``, then ``change_id``. A difference is NULL if
    there was no state at the start or a value is missing. One aggregation finds both
    states, combined before the shuffle.
    """
    end, start = F.lit(as_of), F.lit(as_of - dt.timedelta(days))
    known = changes.where(F.col(churn.KEY).isNotNull() & (F.col("changed_at") <= end))
    state = F.struct("changed_at", "change_id", churn.MONTHLY_CHARGES, "NumOptionalServices", churn.CONTRACT)
    states = known.groupBy(churn.KEY).agg(
        F.count_if(F.col("changed_at") > start).alias("recent_changes"),
        F.max(state).alias("now"),
        F.max(F.when(F.col("changed_at") <= start, state)).alias("then"),
    )
    age = F.unix_micros(end) - F.unix_micros("now.changed_at")

    def change(column):
        return F.col(f"now.{column}") - F.col(f"then.{column}")

    return states.select(
        churn.KEY,
        "recent_changes",
        F.floor(age / F.lit(86_400_000_000)).cast("int").alias("days_since_change"),
        change(churn.MONTHLY_CHARGES).alias("bill_change"),
        change("NumOptionalServices").alias("services_change"),
        change(churn.CONTRACT).alias("contract_change"),
    )


def build_service_trend_features(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Merge every customer's recent trends into feature table ``service_trends``."""
    trends = trend_features(service_features_of_changes(spark, data_dir), TRENDS_AS_OF)
    database = catalog.own_database(database)
    catalog.create_database(spark, database)
    name = qualified(database, SERVICE_TRENDS)
    table = create_feature_table(
        spark, name, churn.KEY, trends.schema, f"Moves of bill, services and contract over {TREND_DAYS} days"
    )
    upsert(spark, table, trends)
    return spark.table(name)


# ---------------------------------------------------------------- history


def service_periods(changes: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Periods in which a customer's services and contract stayed the same.

    ``changes`` has the key, ``changed_at``, ``change_id`` and the state columns. Of
    records with equal ``changed_at`` the one with the largest ``change_id`` counts;
    NULL keys are skipped. Busy customers are looked for in ``feed``, if given, which
    saves computing ``changes`` for it.
    """
    part = [churn.KEY, "part"]
    whole = Window.partitionBy(*part)
    in_part = whole.orderBy("changed_at", "change_id")
    by_part = Window.partitionBy(churn.KEY).orderBy("part")
    so_far = by_part.rowsBetween(Window.unboundedPreceding, -1)

    known = changes.where(F.col(churn.KEY).isNotNull()).select(
        churn.KEY, "changed_at", "change_id", F.struct(*STATE_COLUMNS).alias("state")
    )
    records = (
        with_part(known, churn.KEY, day_number("changed_at"), feed)
        .withColumn("next_at", F.lead("changed_at").over(in_part))
        .where(~F.col("next_at").eqNullSafe(F.col("changed_at")))
        .withColumns(
            {
                "number": F.row_number().over(in_part),
                "before": F.lag("state").over(in_part),
                "own_total": F.count("*").over(whole),
            }
        )
    )
    # Only busy customers have parts, and so rows here.
    parts = records.where("next_at IS NULL AND part IS NOT NULL").select(
        *part,
        F.lag("state").over(by_part).alias("part_before"),
        F.sum("number").over(so_far).alias("earlier"),
        F.sum("number").over(Window.partitionBy(churn.KEY)).alias("all_total"),
    )
    before = F.when(F.col("number") == 1, F.col("part_before")).otherwise(F.col("before"))
    place = F.coalesce("earlier", F.lit(0)) + F.col("number")
    opening = (
        records.join(parts, part, "left")
        .where(~F.col("state").eqNullSafe(before))
        .select(
            *part,
            "state",
            F.coalesce("all_total", "own_total").alias("total"),
            F.struct("changed_at", place.alias("place")).alias("start"),
        )
    )
    following = (
        opening.where("part IS NOT NULL")
        .groupBy(*part)
        .agg(F.min("start").alias("first"))
        .select(*part, F.lead("first").over(by_part).alias("part_after"))
    )
    next_start = F.coalesce(F.lead("start").over(whole.orderBy("start")), "part_after")
    return (
        opening.join(following, part, "left")
        .withColumn("next", next_start)
        .select(
            churn.KEY,
            F.col("start.changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            (F.coalesce("next.place", F.col("total") + 1) - F.col("start.place")).alias("records"),
            "state.*",
        )
    )


def service_history(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write every customer's services and contract as validity periods to ``service_history``.

    The last period of a customer is open. The table is replaced as a whole, so a
    repeated run with the same feed changes nothing.
    """
    database = catalog.own_database(database)
    catalog.create_database(spark, database)
    name = qualified(database, SERVICE_HISTORY)
    changes = service_features_of_changes(spark, data_dir)
    catalog.table_overwrite(service_periods(changes, read_table(spark, data_dir, FEED)), name)
    return spark.table(name)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with their customer's features as known when each was made.

    A record is known from the time at which it both holds and has arrived. The latest
    known record is then a running maximum over records and requests in time order. A
    redelivery repeats a record that is known by then, so it doesn't change the maximum.
    Requests of customers without a label are left out; those without a known record
    keep NULL features.
    """
    labels = cleaned_customers(spark, data_dir).select(churn.KEY, churn.LABEL)
    requests = read_table(spark, data_dir, REQUESTS).distinct().join(labels, churn.KEY)
    feed = read_table(spark, data_dir, FEED)
    record = F.struct("changed_at", "change_id", *churn.SERVICE_FEATURE_COLUMNS)
    known = featurize_records(feed.where(F.col(churn.KEY).isNotNull())).select(
        churn.KEY, F.greatest("changed_at", "received_at").alias("at"), record.alias("record")
    )
    own = [c for c in requests.columns if c != churn.KEY]
    asked = requests.select(churn.KEY, F.col("requested_at").alias("at"), F.struct(*own).alias("request"))

    part = [churn.KEY, "part"]
    events = with_part(known.unionByName(asked, allowMissingColumns=True), churn.KEY, day_number("at"), feed)
    earlier_parts = Window.partitionBy(churn.KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only busy customers have parts, and so rows here.
    parts = (
        events.where("part IS NOT NULL")
        .groupBy(*part)
        .agg(F.max("record").alias("latest"))
        .select(*part, F.max("latest").over(earlier_parts).alias("parts_before"))
    )
    # The default frame takes in all events of the same instant, whatever their order.
    same_part = F.max("record").over(Window.partitionBy(*part).orderBy("at"))
    return (
        deal_records(events, *part, among=feed)
        .withColumn("same_part", same_part)
        .where("request IS NOT NULL")
        .join(parts, part, "left")
        .withColumn("features", F.greatest("same_part", "parts_before"))
        .select("request.*", churn.KEY, "features.*")
        .select(
            "request_id",
            "requested_at",
            churn.KEY,
            *churn.DEMOGRAPHICS,
            "change_id",
            "changed_at",
            *churn.SERVICE_FEATURE_COLUMNS,
            churn.LABEL,
        )
    )


# ---------------------------------------------------------------- reports


def churn_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of customers still there after each month, per contract term.

    Customers who have not left are censored at their tenure. The windows run over
    counts per contract and month, not over customers.
    """
    rows = enriched_customers(spark, data_dir).where(F.col(churn.TENURE).isNotNull())
    counts = rows.groupBy(churn.CONTRACT, churn.TENURE).agg(
        F.count_if(F.col(churn.LABEL) == 1).alias("churners"),
        F.count_if(F.col(churn.LABEL) == 0).alias("censored"),
    )
    months = Window.partitionBy(churn.CONTRACT).orderBy(churn.TENURE)
    to_come = months.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    staying = F.col("at_risk") - F.col("churners")
    at_risk = counts.withColumn("at_risk", F.sum(F.col("churners") + F.col("censored")).over(to_come))
    steps = at_risk.withColumns(
        {
            "survival": F.product(staying / F.col("at_risk")).over(months),
            "variance": F.sum(F.try_divide("churners", F.col("at_risk") * staying)).over(months),
        }
    )
    std_error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("variance"))
    return steps.select(
        churn.CONTRACT, churn.TENURE, "at_risk", "churners", "censored", "survival", std_error.alias("std_error")
    )


def reconcile_extract_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the export and the feed's current state agree, differ or lack a value, per column.

    The row of the key counts matched customers and those found on one side only; the
    other rows count matched customers.
    """
    fields = churn.SERVICE_COLUMNS
    extract = cleaned_customers(spark, data_dir).select(churn.KEY, F.struct(*fields).alias("a"))
    state = clean_service_fields(latest_service_state(spark, data_dir)).select(churn.KEY, F.struct(*fields).alias("b"))
    both = extract.join(state, churn.KEY, "full")

    def outcomes(a: str, b: str, among: str) -> dict[str, str]:
        return {
            "equal": f"{among} AND {a} = {b}",
            "different": f"{among} AND {a} <> {b}",
            "only_extract": f"{among} AND {a} IS NOT NULL AND {b} IS NULL",
            "only_feed": f"{among} AND {a} IS NULL AND {b} IS NOT NULL",
            "both_null": f"{among} AND {a} IS NULL AND {b} IS NULL",
        }

    tests = {c: outcomes(f"a.{c}", f"b.{c}", "a IS NOT NULL AND b IS NOT NULL") for c in fields}
    # The key itself is compared by presence alone.
    tests[churn.KEY] = outcomes("if(a IS NULL, NULL, 1)", "if(b IS NULL, NULL, 1)", "true")
    counts = both.agg(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.expr(f"count_if({t})").alias(n) for n, t in of.items()]).alias(c)
            for c, of in tests.items()
        ]
    )
    return counts.select(F.inline(F.array(*tests)))


def request_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scoring requests arrive, per UTC day on which they were made.

    Sizes the watermark of the request stream. Deliveries of unknown requests form
    one row without a day.
    """
    requests = read_table(spark, data_dir, REQUESTS).select("request_id", "requested_at").distinct()
    deliveries = read_table(spark, data_dir, DELIVERIES).select("request_id", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    per_request = (
        deliveries.join(requests, "request_id", "left")
        .withColumn("delay", delay)
        .groupBy("request_id", F.date_from_unix_date(day_number("requested_at").cast("int")).alias("request_day"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("delay").alias("total"),
            F.max("delay").alias("most"),
            *[F.count_if(F.col("delay") > s * 1_000_000).alias(name) for name, s in REQUEST_DELAYS.items()],
        )
    )
    return per_request.groupBy("request_day").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("requests"),
        (F.sum("total") / F.sum("deliveries") / 1e6).alias("mean_delay_seconds"),
        (F.max("most") / 1e6).alias("max_delay_seconds"),
        *[F.sum(name).alias(name) for name in REQUEST_DELAYS],
    )


# ------------------------------------------------- reference SQL (DuckDB)

SERVICE_HISTORY_SQL = f"""
WITH counted AS (
  SELECT customerID, changed_at, {', '.join(STATE_COLUMNS)} FROM ({SERVICE_FEATURES_OF_CHANGES_SQL})
  WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerID, changed_at ORDER BY change_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in STATE_COLUMNS)} AS opens
  FROM counted WINDOW w AS (PARTITION BY customerID ORDER BY changed_at)),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY customerID ORDER BY changed_at) AS period FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY customerID, period) AS records FROM numbered)
SELECT customerID, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY customerID ORDER BY changed_at) AS valid_to,
  records::BIGINT AS records, {', '.join(STATE_COLUMNS)}
FROM sized WHERE opens
"""

_DELIVERED = (
    "(SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM service_changes GROUP BY ALL)"
)

POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH asked AS (
  SELECT r.*, c.Churn FROM (SELECT DISTINCT * FROM score_requests) r
  JOIN ({CLEANED_CUSTOMERS_SQL}) c USING (customerID)),
history AS ({featurized_sql(_DELIVERED, "change_id, customerID, changed_at, received_at")})
SELECT a.request_id, a.requested_at, a.customerID, {', '.join(f'a.{c}' for c in churn.DEMOGRAPHICS)},
  h.change_id, h.changed_at, {', '.join(f'h.{c}' for c in churn.SERVICE_FEATURE_COLUMNS)}, a.Churn
FROM asked a LEFT JOIN history h
  ON h.customerID = a.customerID AND h.changed_at <= a.requested_at AND h.received_at <= a.requested_at
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY h.changed_at DESC NULLS LAST, h.change_id DESC) = 1
"""

CHURN_SURVIVAL_CURVES_SQL = f"""
WITH e AS (SELECT Contract, tenure, Churn FROM ({ENRICHED_CUSTOMERS_SQL}) WHERE tenure IS NOT NULL),
counts AS (
  SELECT Contract, tenure, count_if(Churn = 1) AS churners, count_if(Churn = 0) AS censored
  FROM e GROUP BY ALL),
risk AS (
  SELECT c.*, (SELECT count(*) FROM e WHERE e.Contract IS NOT DISTINCT FROM c.Contract
               AND e.tenure >= c.tenure) AS at_risk
  FROM counts c),
steps AS (
  SELECT *, product(1 - churners / at_risk) OVER w AS survival,
    sum(churners / nullif(at_risk * (at_risk - churners), 0)) OVER w AS variance
  FROM risk WINDOW w AS (PARTITION BY Contract ORDER BY tenure))
SELECT Contract, tenure, at_risk::BIGINT AS at_risk, churners::BIGINT AS churners,
  censored::BIGINT AS censored, survival,
  CASE WHEN survival > 0 THEN survival * sqrt(variance) END AS std_error
FROM steps
"""

_CURRENT_STATE = featurized_sql(f"({LATEST_SERVICE_STATE_SQL})", "customerID, TotalCharges AS billed")
_BILLED = (
    "CASE WHEN regexp_full_match(trim(billed), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(billed) AS DOUBLE) END"
)

RECONCILE_EXTRACT_WITH_FEED_SQL = f"""
WITH a AS ({CLEANED_CUSTOMERS_SQL}),
b AS (SELECT * REPLACE ({_BILLED} AS TotalCharges) FROM ({_CURRENT_STATE}))
SELECT 'customerID' AS column_name, count(a.customerID || b.customerID)::BIGINT AS equal, 0::BIGINT AS different,
  count_if(b.customerID IS NULL)::BIGINT AS only_extract, count_if(a.customerID IS NULL)::BIGINT AS only_feed,
  0::BIGINT AS both_null
FROM a FULL JOIN b ON a.customerID = b.customerID
""" + "".join(
    f"""UNION ALL
SELECT '{c}', count_if(a.{c} = b.{c}), count_if(a.{c} <> b.{c}), count_if(a.{c} IS NOT NULL AND b.{c} IS NULL),
  count_if(a.{c} IS NULL AND b.{c} IS NOT NULL), count_if(a.{c} IS NULL AND b.{c} IS NULL)
FROM a JOIN b ON a.customerID = b.customerID
"""
    for c in churn.SERVICE_COLUMNS
)

REQUEST_ARRIVAL_DELAY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS request_day, count(*)::BIGINT AS deliveries,
  count(DISTINCT request_id)::BIGINT AS requests, sum(d) / count(d) / 1e6 AS mean_delay_seconds, max(d) / 1e6 AS max_delay_seconds,
  {', '.join(f'count(*) FILTER (WHERE d > {s * 1_000_000})::BIGINT AS {name}' for name, s in REQUEST_DELAYS.items())}
FROM (SELECT request_id, requested_at, epoch_us(received_at) - epoch_us(requested_at) AS d
      FROM request_deliveries LEFT JOIN (SELECT DISTINCT request_id, requested_at FROM score_requests)
      USING (request_id))
GROUP BY 1
"""

_TRENDS_END = f"TIMESTAMPTZ '{TRENDS_AS_OF}'"
_TRENDS_START = f"TIMESTAMPTZ '{TRENDS_AS_OF - dt.timedelta(TREND_DAYS)}'"

BUILD_SERVICE_TREND_FEATURES_SQL = f"""
WITH r AS (SELECT *, changed_at::TIMESTAMPTZ AS since FROM ({SERVICE_FEATURES_OF_CHANGES_SQL})
           WHERE customerID IS NOT NULL AND changed_at::TIMESTAMPTZ <= {_TRENDS_END}),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY since DESC, change_id DESC) = 1),
before AS (SELECT * FROM r WHERE since <= {_TRENDS_START}
           QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY since DESC, change_id DESC) = 1),
recent AS (SELECT customerID, count_if(since > {_TRENDS_START})::BIGINT AS recent_changes FROM r GROUP BY customerID)
SELECT customerID, recent_changes,
  CAST((epoch_us({_TRENDS_END}) - epoch_us(latest.since)) // 86400000000 AS INTEGER) AS days_since_change,
  latest.MonthlyCharges - before.MonthlyCharges AS bill_change,
  latest.NumOptionalServices - before.NumOptionalServices AS services_change,
  latest.Contract - before.Contract AS contract_change
FROM latest JOIN recent USING (customerID) LEFT JOIN before USING (customerID)
"""
