"""Ingest of the raw customer export and the base tables built from it.

The export is read with its declared schema. Exact repeated rows count once;
a key whose rows disagree (or a NULL key) cannot be loaded and goes to a
quarantine table instead. Valid rows are cleaned (flags to booleans, the
label to 0/1, contract terms to months, totals parsed) and written as the
``demographic`` and ``other_features`` tables. Service features derived
from them are merged into the keyed ``service_features`` table, and the
enriched modelling table ``demographic_service`` joins both halves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import churn
from churnlake.functions.cleaning import (
    category_to_number,
    flag_to_boolean,
    label_encode,
    nan_to_null,
    parse_decimal,
    text_to_boolean,
)
from churnlake.functions.features import add_service_features, service_features
from churnlake.operators.joins import Lookup, TrainingSetSpec, enrich_inner
from churnlake.operators.quality import (
    key_consistency,
    loadable_rows,
    null_profile,
    quarantined_keys,
    value_counts,
)
from churnlake.sources import catalog
from churnlake.sources.feature_store import (
    create_feature_table,
    describe_feature_table,
    upsert,
)
from churnlake.sources.files import read_table

SERVICE_FEATURES_DESCRIPTION = "Current services, bills and derived service features, one row per customer"
RECIPE_PROPERTY = "training_set.recipe"

DEMOGRAPHIC = "demographic"
OTHER_FEATURES = "other_features"
QUARANTINE = "customer_quarantine"
SERVICE_FEATURES = "service_features"
DEMOGRAPHIC_SERVICE = "demographic_service"


def qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


def clean_service_fields(df: DataFrame) -> DataFrame:
    """Clean the 15 service and billing fields of export or feed rows in place."""
    rules = {c: text_to_boolean(c, churn.TRUE_TEXT) for c in churn.YES_NO_SERVICE_FLAGS}
    rules[churn.CONTRACT] = category_to_number(churn.CONTRACT, churn.CONTRACT_MONTHS)
    rules[churn.TOTAL_CHARGES] = parse_decimal(churn.TOTAL_CHARGES)
    rules[churn.MONTHLY_CHARGES] = nan_to_null(churn.MONTHLY_CHARGES)
    return df.withColumns(rules)


def clean_customers(df: DataFrame) -> DataFrame:
    """Apply the export's cleaning rules; column order is kept."""
    rules = {
        churn.SENIOR_FLAG: flag_to_boolean(churn.SENIOR_FLAG),
        churn.LABEL: label_encode(churn.LABEL, churn.TRUE_TEXT),
    }
    for c in churn.YES_NO_FLAGS:
        rules[c] = text_to_boolean(c, churn.TRUE_TEXT)
    return clean_service_fields(df.withColumns(rules))


def extract_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key consistency of the raw export (see ``key_consistency``)."""
    return key_consistency(read_table(spark, data_dir, "customer_extract"), churn.KEY)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per valid key of the export, in export column order."""
    raw = read_table(spark, data_dir, "customer_extract")
    rows = loadable_rows(key_consistency(raw, churn.KEY), churn.KEY).select(*raw.columns)
    return clean_customers(rows)


def enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched modelling table, computed lazily from the export.

    Demographics and service features come from the same valid rows, so their
    key join is one-to-one and resolves to a projection without a shuffle.
    :func:`build_demographic_service` performs the same join between the
    written tables.
    """
    clean = cleaned_customers(spark, data_dir)
    return add_service_features(clean).select(*churn.ENRICHED_COLUMNS)


# ---------------------------------------------------------------- jobs


def ingest_customer_extract(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the export into the ``demographic`` and ``other_features`` tables.

    Drops and recreates the database first, so a rerun starts clean and is
    harmless. Unless ``database`` is named, the run has one of its own. Rejected keys are written to the quarantine table. Returns the
    loaded rows, read back from the two base tables in export column order.
    """
    database = catalog.own_database(database)
    return _ingest_rows(spark, read_table(spark, data_dir, "customer_extract"), database)


def _ingest_rows(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    consistency = key_consistency(raw, churn.KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = clean_customers(loadable_rows(consistency, churn.KEY).select(*raw.columns))
        catalog.drop_database(spark, database, cascade=True)
        catalog.create_database(spark, database)
        catalog.table_overwrite(
            clean.select(churn.KEY, *churn.DEMOGRAPHICS, churn.LABEL),
            qualified(database, DEMOGRAPHIC),
        )
        catalog.table_overwrite(
            clean.select(churn.KEY, *churn.SERVICE_COLUMNS),
            qualified(database, OTHER_FEATURES),
        )
        catalog.table_overwrite(
            quarantined_keys(consistency, churn.KEY), qualified(database, QUARANTINE)
        )
    finally:
        consistency.unpersist()
    demo = spark.table(qualified(database, DEMOGRAPHIC))
    other = spark.table(qualified(database, OTHER_FEATURES))
    return enrich_inner(demo, other, [churn.KEY]).select(*raw.columns)


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the export that cannot be loaded, with row counts and reason."""
    return quarantined_keys(extract_consistency(spark, data_dir), churn.KEY)


def extract_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and NaN values per column of the raw export."""
    return null_profile(read_table(spark, data_dir, "customer_extract"))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of every categorical text column of the raw export."""
    raw = read_table(spark, data_dir, "customer_extract")
    return value_counts(raw, churn.RAW_CATEGORICAL_TEXT)


def service_feature_table_schema(spark: SparkSession, database: str):
    other = spark.table(qualified(database, OTHER_FEATURES))
    return service_features(other.limit(0)).schema


def build_service_feature_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the export, then merge derived service features into ``service_features``.

    The table is declared with its primary key, schema and description, and
    filled by a keyed merge: a rerun with the same input changes nothing.
    """
    database = catalog.own_database(database)
    ingest_customer_extract(spark, data_dir, database)
    name = qualified(database, SERVICE_FEATURES)
    table = create_feature_table(
        spark,
        name,
        churn.KEY,
        service_feature_table_schema(spark, database),
        SERVICE_FEATURES_DESCRIPTION,
    )
    upsert(spark, table, spark.table(qualified(database, OTHER_FEATURES)), service_features)
    return spark.table(name)


def build_demographic_service(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Join demographics with derived service features into ``demographic_service``."""
    database = catalog.own_database(database)
    ingest_customer_extract(spark, data_dir, database)
    demo = spark.table(qualified(database, DEMOGRAPHIC))
    feats = service_features(spark.table(qualified(database, OTHER_FEATURES)))
    enriched = enrich_inner(demo, feats, [churn.KEY]).select(*churn.ENRICHED_COLUMNS)
    name = qualified(database, DEMOGRAPHIC_SERVICE)
    catalog.table_overwrite(enriched, name)
    return spark.table(name)


def training_set_spec(database: str = churn.DATABASE) -> TrainingSetSpec:
    """The churn training-set recipe: all service features looked up by key."""
    return TrainingSetSpec(
        lookups=(Lookup(qualified(database, SERVICE_FEATURES), (churn.KEY,)),),
        label=churn.LABEL,
        exclude=(churn.KEY,),
        base=qualified(database, DEMOGRAPHIC),
    )


def build_training_set_by_lookup(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Look up every service feature for each demographic row (left lookup).

    Writes ``demographic_service`` without the key, with the recipe stored in
    the table's properties, and returns the rows with their key.
    """
    database = catalog.own_database(database)
    build_service_feature_table(spark, data_dir, database)
    spec = training_set_spec(database)
    base = spark.table(qualified(database, DEMOGRAPHIC))
    rows = spec.load_df(spark, base, keep_keys=True)
    name = qualified(database, DEMOGRAPHIC_SERVICE)
    catalog.table_overwrite(rows.drop(*spec.exclude), name)
    recipe = spec.to_json().replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{RECIPE_PROPERTY}' = '{recipe}')")
    return rows


def describe_service_feature_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Schema and primary key of ``service_features`` read back by name.

    Builds the table, merges the same batch a second time (which must change
    nothing), then describes it under an upper-case spelling of its name.
    """
    database = catalog.own_database(database)
    build_service_feature_table(spark, data_dir, database)
    name = qualified(database, SERVICE_FEATURES)
    from churnlake.sources.feature_store import get_feature_table

    table = get_feature_table(spark, name)
    upsert(spark, table, spark.table(qualified(database, OTHER_FEATURES)), service_features)
    return describe_feature_table(spark, name.upper())


def profile_base_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Summary statistics of the demographic and other_features tables."""
    database = catalog.own_database(database)
    from churnlake.operators.profile import summary_stats

    ingest_customer_extract(spark, data_dir, database)
    parts = [
        summary_stats(spark.table(qualified(database, t)), exact=False).select(
            F.lit(t).alias("table_name"), "*"
        )
        for t in (DEMOGRAPHIC, OTHER_FEATURES)
    ]
    return parts[0].unionByName(parts[1])


# ------------------------------------------------- reference SQL (DuckDB)
# The same results stated in SQL over the raw tables, used by the tests.

_RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", *churn.SERVICE_COLUMNS, "Churn",
]

CLEANED_CUSTOMERS_SQL = f"""
WITH per_row AS (
  SELECT {', '.join(_RAW_COLUMNS)}, count(*) AS copies
  FROM customer_extract GROUP BY ALL
), per_key AS (
  SELECT customerID, count(*) AS distinct_rows FROM per_row GROUP BY customerID
), valid AS (
  SELECT r.* FROM per_row r JOIN per_key k ON r.customerID = k.customerID
  WHERE k.distinct_rows = 1
)
SELECT customerID, gender,
  SeniorCitizen = 1 AS SeniorCitizen,
  Partner = 'Yes' AS Partner,
  Dependents = 'Yes' AS Dependents,
  tenure,
  PhoneService = 'Yes' AS PhoneService,
  MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
  TechSupport, StreamingTV, StreamingMovies,
  CASE Contract WHEN 'Month-to-month' THEN 1 WHEN 'One year' THEN 12
                WHEN 'Two year' THEN 24 END AS Contract,
  PaperlessBilling = 'Yes' AS PaperlessBilling,
  PaymentMethod,
  CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
  CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+([.][0-9]+)?')
       THEN CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges,
  CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS Churn
FROM valid
"""

EXTRACT_QUARANTINE_SQL = f"""
WITH per_row AS (
  SELECT {', '.join(_RAW_COLUMNS)}, count(*) AS copies
  FROM customer_extract GROUP BY ALL
)
SELECT customerID, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
  CASE WHEN customerID IS NULL THEN 'null_key' ELSE 'conflicting_rows' END AS reason
FROM per_row GROUP BY customerID
HAVING customerID IS NULL OR count(*) > 1
"""

_RAW_TYPES = {c: "string" for c in _RAW_COLUMNS}
_RAW_TYPES.update({"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"})

EXTRACT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
  count_if({c} IS NULL)::BIGINT AS nulls,
  {f"count_if(regexp_full_match({c}, '[ \\t\\xa0]*'))::BIGINT" if t == "string" else "0::BIGINT"} AS blanks,
  {f"count_if(isnan({c}))::BIGINT" if t == "double" else "0::BIGINT"} AS nans
FROM customer_extract"""
    for c, t in _RAW_TYPES.items()
)

CATEGORICAL_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows "
    f"FROM customer_extract GROUP BY {c}"
    for c in churn.RAW_CATEGORICAL_TEXT
)

SERVICE_FEATURES_SQL = f"""
WITH clean AS ({CLEANED_CUSTOMERS_SQL})
SELECT customerID, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity,
  OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
  PaperlessBilling, PaymentMethod, MonthlyCharges,
  coalesce(TotalCharges, 0::DOUBLE) AS TotalCharges,
  ({' + '.join(f"CAST(coalesce({c} = 'Yes', false) AS INTEGER)" for c in churn.OPTIONAL_SERVICES)})
    AS NumOptionalServices,
  CASE WHEN tenure > 0 THEN MonthlyCharges - coalesce(TotalCharges, 0::DOUBLE) / tenure
       ELSE 0::DOUBLE END AS AvgPriceIncrease
FROM clean
"""

ENRICHED_CUSTOMERS_SQL = f"""
WITH clean AS ({CLEANED_CUSTOMERS_SQL}), feats AS ({SERVICE_FEATURES_SQL})
SELECT c.customerID, c.gender, c.SeniorCitizen, c.Partner, c.Dependents, c.Churn,
  f.* EXCLUDE (customerID)
FROM clean c JOIN feats f ON c.customerID = f.customerID
"""

_PROFILE_PARTS = []
for _table, _cols in (
    ("demographic", ["customerID", "gender", "Churn"]),
    ("other_features", ["customerID", "tenure", "MultipleLines", "InternetService",
                        "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                        "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod",
                        "MonthlyCharges", "TotalCharges"]),
):
    for _c in _cols:
        if _c in ("Churn", "tenure", "Contract", "MonthlyCharges", "TotalCharges"):
            _PROFILE_PARTS.append(f"""SELECT '{_table}' AS table_name, '{_c}' AS column_name,
  count({_c})::BIGINT AS count, avg({_c}) AS mean, stddev_samp({_c}) AS stddev,
  min({_c})::DOUBLE AS num_min, max({_c})::DOUBLE AS num_max,
  NULL::VARCHAR AS text_min, NULL::VARCHAR AS text_max,
  quantile_disc({_c}, 0.25)::DOUBLE AS p25, quantile_disc({_c}, 0.5)::DOUBLE AS p50,
  quantile_disc({_c}, 0.75)::DOUBLE AS p75
FROM clean""")
        else:
            _PROFILE_PARTS.append(f"""SELECT '{_table}' AS table_name, '{_c}' AS column_name,
  count({_c})::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
  NULL::DOUBLE AS num_min, NULL::DOUBLE AS num_max,
  min({_c}) AS text_min, max({_c}) AS text_max,
  NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75
FROM clean""")

PROFILE_BASE_TABLES_SQL = (
    f"WITH clean AS ({CLEANED_CUSTOMERS_SQL})\n" + "\nUNION ALL\n".join(_PROFILE_PARTS)
)


def ingest_customer_csv(
    spark: SparkSession, csv_path: str, database: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Load a CSV export of the customer file into the base tables.

    The CSV is read with the export's declared schema (no inference pass),
    keeping leading and trailing spaces so that blank totals stay blank. With
    ``multi_line``, quoted values may span lines, but then each file is read by
    one task; without it, large files are split. The rest is
    :func:`ingest_customer_extract`'s work on those rows.
    """
    database = catalog.own_database(database)
    from churnlake.sources.files import csv_scan
    from churnlake.sources.schemas import CUSTOMER_EXTRACT

    raw = csv_scan(spark, csv_path, CUSTOMER_EXTRACT, multiLine=str(multi_line).lower(), nanValue="NaN")
    return _ingest_rows(spark, raw, database)
