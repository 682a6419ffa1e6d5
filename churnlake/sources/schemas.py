"""Declared schemas of the raw churn inputs.

Jobs read their inputs with these schemas instead of inferring them, so a
file with a drifted column type fails at the scan rather than deep inside a
job, and no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 service and billing fields shared by the export and the change feed,
# in export order, with their raw types.
SERVICE_FIELDS = [
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
]

CUSTOMER_EXTRACT = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.IntegerType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("Dependents", T.StringType()),
        *SERVICE_FIELDS,
        T.StructField("Churn", T.StringType()),
    ]
)

SERVICE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        *SERVICE_FIELDS,
    ]
)

GOLDEN_CUSTOMERS = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.BooleanType()),
        T.StructField("Partner", T.BooleanType()),
        T.StructField("Dependents", T.BooleanType()),
        T.StructField("Churn", T.IntegerType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.BooleanType()),
        T.StructField("Partner", T.BooleanType()),
        T.StructField("Dependents", T.BooleanType()),
    ]
)

REQUEST_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "customer_extract": CUSTOMER_EXTRACT,
    "service_changes": SERVICE_CHANGES,
    "golden_customers": GOLDEN_CUSTOMERS,
    "score_requests": SCORE_REQUESTS,
    "request_deliveries": REQUEST_DELIVERIES,
}
