"""Names and roles of the churn data set, kept in one place.

Operators elsewhere take column names as arguments; this module is the one
configuration that binds them to the telecom churn tables.
"""

from __future__ import annotations

KEY = "customerID"
LABEL = "Churn"

# Demographic columns of the export, besides the key and the label.
DEMOGRAPHICS = ["gender", "SeniorCitizen", "Partner", "Dependents"]

# The 15 service and billing columns, in export order.
SERVICE_COLUMNS = [
    "tenure",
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
    "MonthlyCharges",
    "TotalCharges",
]

# Cleaning rules of the export.
SENIOR_FLAG = "SeniorCitizen"  # 1 is true, any other number false
YES_NO_FLAGS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling"]
YES_NO_SERVICE_FLAGS = ["PhoneService", "PaperlessBilling"]
TRUE_TEXT = "Yes"
CONTRACT = "Contract"
# Contract terms and their length in months.
CONTRACT_MONTHS = {"Month-to-month": 1, "One year": 12, "Two year": 24}
TOTAL_CHARGES = "TotalCharges"
MONTHLY_CHARGES = "MonthlyCharges"
TENURE = "tenure"

# The six optional services counted by NumOptionalServices.
OPTIONAL_SERVICES = [
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
]
NUM_OPTIONAL_SERVICES = "NumOptionalServices"
AVG_PRICE_INCREASE = "AvgPriceIncrease"
DERIVED_FEATURES = [NUM_OPTIONAL_SERVICES, AVG_PRICE_INCREASE]
SERVICE_FEATURE_COLUMNS = SERVICE_COLUMNS + DERIVED_FEATURES

# Model roles of the 21 raw features.
BOOLEAN_FEATURES = ["Dependents", "PaperlessBilling", "Partner", "PhoneService", "SeniorCitizen"]
NUMERIC_FEATURES = [
    "AvgPriceIncrease",
    "Contract",
    "MonthlyCharges",
    "NumOptionalServices",
    "TotalCharges",
    "tenure",
]
CATEGORICAL_FEATURES = [
    "DeviceProtection",
    "InternetService",
    "MultipleLines",
    "OnlineBackup",
    "OnlineSecurity",
    "PaymentMethod",
    "StreamingMovies",
    "StreamingTV",
    "TechSupport",
    "gender",
]
# Feature columns of the enriched table, in table order.
FEATURE_COLUMNS = DEMOGRAPHICS + SERVICE_FEATURE_COLUMNS
ENRICHED_COLUMNS = [KEY] + DEMOGRAPHICS + [LABEL] + SERVICE_FEATURE_COLUMNS

# Text columns of the raw export that hold categories.
RAW_CATEGORICAL_TEXT = [
    "gender",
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
    "Churn",
]

# Seeds of the workflow's random steps.
SPLIT_SEED = 810302555
SAMPLE_SEED = 0
EXPLAIN_SPLIT_SEED = 42
BACKGROUND_SEED = 1
MODEL_SEED = 810302555

# Acceptance threshold of both accuracy gates.
ACCURACY_THRESHOLD = 0.8

# Closed-form reference scorer: logistic in tenure, contract months and the
# monthly bill, plus a step for fibre internet.
FIXED_SCORER_INTERCEPT = 1.2
FIXED_SCORER_WEIGHTS = {"tenure": -0.06, "Contract": -0.15, "MonthlyCharges": 0.005}
FIXED_SCORER_INDICATORS = {("InternetService", "Fiber optic"): 1.0}

# Default database of the churn jobs.
DATABASE = "churn"
