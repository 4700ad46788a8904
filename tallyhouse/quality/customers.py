"""Data quality rules and expected distributions for the customer account export."""

from tallyhouse.cleaning.customers import AGE_RANGE
from tallyhouse.cleaning.outliers import ColumnStats

ACCOUNT_STATUSES = ("active", "inactive", "suspended")

RULES = (
    {"rule": "not_null", "column": "customer_id"},
    {"rule": "not_null", "column": "name"},
    {"rule": "not_null", "column": "email"},
    {"rule": "not_null", "column": "nickname"},
    {"rule": "completeness", "column": "phone", "threshold": 0.95},
    {"rule": "unique", "columns": "customer_id"},
    {"rule": "unique", "columns": ["customer_id", "email"], "name": "primary_key"},
    {"rule": "email_format", "column": "email"},
    {"rule": "phone_format", "column": "phone"},
    {"rule": "data_type", "column": "age", "family": "integer"},
    {"rule": "value_range", "column": "age", "low": AGE_RANGE[0], "high": AGE_RANGE[1]},
    {"rule": "allowed_values", "column": "status", "values": ACCOUNT_STATUSES},
    {"rule": "date_order", "start": "registration_date", "end": "last_login"},
)

EXPECTED_DISTRIBUTIONS = {
    "age": ColumnStats(mean=42, deviation=12),
    "salary": ColumnStats(mean=60_000, deviation=50_000),
}
