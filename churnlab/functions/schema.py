"""The customer table's columns, category levels, domains and feature sets.

These are the one preset that ties the generic operators to subscriber retention; every
operator takes them as parameters so it also works on other labelled tables.
"""

from __future__ import annotations

ID_COLUMN = "customerid"
LABEL = "churn"

# Raw export columns in table order, after name normalisation.
RAW_COLUMNS = [
    "customerid", "age", "gender", "tenure", "usage_frequency", "support_calls",
    "payment_delay", "subscription_type", "contract_length", "total_spend",
    "last_interaction", "churn",
]

# The seven numeric customer attributes, in the order the training features use.
NUMERIC_ATTRIBUTES = [
    "age", "tenure", "usage_frequency", "support_calls", "payment_delay",
    "total_spend", "last_interaction",
]

# Category levels in code order (code 0 first).  Matching is exact: case and white space count.
GENDER_LEVELS = ["Female", "Male"]
SUBSCRIPTION_LEVELS = ["Basic", "Standard", "Premium"]
CONTRACT_LEVELS = ["Monthly", "Quarterly", "Annual"]

CATEGORY_LEVELS = {
    "gender": GENDER_LEVELS,
    "subscription_type": SUBSCRIPTION_LEVELS,
    "contract_length": CONTRACT_LEVELS,
}

# The ten attributes of a customer, as models take them.
RAW_ATTRIBUTES = ["age", "gender", "tenure", "usage_frequency", "support_calls",
                  "payment_delay", "subscription_type", "contract_length", "total_spend",
                  "last_interaction"]

# Training feature set: seven numeric attributes, then one 0/1 indicator per category level.
ONEHOT_FEATURES = [
    "age", "tenure", "usage_frequency", "support_calls", "payment_delay",
    "total_spend", "last_interaction",
    "gender_female", "gender_male",
    "subscription_type_basic", "subscription_type_standard", "subscription_type_premium",
    "contract_length_monthly", "contract_length_quarterly", "contract_length_annual",
]

# Scoring and explanation feature set, with ordinal codes for the categories.
SCORING_FEATURES = [
    "age", "tenure", "usage_frequency", "support_calls", "payment_delay",
    "total_spend", "gender_index", "last_interaction",
    "subscription_type_index", "contract_length_index",
]

# Scoring fields that hold whole numbers; total_spend is the only real-valued one.
SCORING_INTEGER_FIELDS = [f for f in SCORING_FEATURES if f != "total_spend"]

# Inclusive valid ranges of the numeric attributes (None = unbounded above).
ATTRIBUTE_RANGES = {
    "age": (18, 90),
    "tenure": (0, 72),
    "usage_frequency": (0, 50),
    "support_calls": (0, 20),
    "payment_delay": (0, 30),
    "total_spend": (0, None),
    "last_interaction": (0, 365),
}

# Inclusive valid ranges of the scoring fields (the form's limits and the fixed codes).
SCORING_RANGES = {
    "age": (18, 90),
    "tenure": (0, 72),
    "usage_frequency": (0, 50),
    "support_calls": (0, 20),
    "payment_delay": (0, 30),
    "total_spend": (0, None),
    "gender_index": (0, 1),
    "last_interaction": (0, 365),
    "subscription_type_index": (0, 2),
    "contract_length_index": (0, 2),
}

# Processed-table columns written by the ETL job, in order.
PROCESSED_COLUMNS = [
    "age", "gender", "tenure", "usage_frequency", "support_calls", "payment_delay",
    "subscription_type", "contract_length", "total_spend", "last_interaction", "churn",
    "gender_index", "subscription_type_index", "contract_length_index",
]

# Fixed positive-class weight of the second-order booster.
BOOSTER_POSITIVE_WEIGHT = 1.13
