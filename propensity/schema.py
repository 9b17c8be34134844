"""Schemas of the web session table and its two CSV formats."""

from dataclasses import replace

from propensity.layout import Layout

# Months that appear in the session data, in calendar order and spelled as in the exports.
MONTHS = ("Feb", "Mar", "May", "June", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# String that represents null in CSV files.
NULL_MARKER = "N/A"

_NUMERIC_TYPES = {
    "administrative": "int",
    "administrative_duration": "double",
    "informational": "int",
    "informational_duration": "double",
    "product_related": "int",
    "product_related_duration": "double",
    "bounce_rates": "double",
    "exit_rates": "double",
    "page_values": "double",
    "special_day": "double",
}
_CATEGORICAL_TYPES = {
    "month_name": "string",
    "operating_systems": "int",
    "browser": "int",
    "region_code": "int",
    "traffic_type": "int",
    "visitor_type": "string",
    "weekend": "boolean",
}

SESSIONS = Layout(
    id="session_id",
    label="revenue",
    numeric=tuple(_NUMERIC_TYPES),
    categorical=tuple(_CATEGORICAL_TYPES),
    flags=("weekend",),
    declared={"month_name": MONTHS},
    weight="weights",
)

# SESSIONS with ``shop_id`` as an extra categorical column, whose cardinality grows with the table.
SESSIONS_WITH_SHOP = replace(SESSIONS, categorical=(*SESSIONS.categorical, "shop_id"))

# Fields of a raw export line, in order.
EXPORT_FIELDS = {
    "session_id": "bigint",
    "shop_id": "bigint",
    **_NUMERIC_TYPES,
    **_CATEGORICAL_TYPES,
    "revenue": "boolean",
}

# Fields of an export that contains only the predictors and the label.
FIELDS_WITHOUT_IDS = {
    name: dtype
    for name, dtype in EXPORT_FIELDS.items()
    if name not in ("session_id", "shop_id")
}

# Fields of the prepared file read by the model jobs, in order; booleans are stored as 0 and 1.
PREPARED_FIELDS = {
    "session_id": "bigint",
    **_NUMERIC_TYPES,
    **_CATEGORICAL_TYPES,
    "weekend": "int",
    "weights": "double",
    "revenue": "int",
}

# Predictors used by the robust fit to detect outlier sessions.
ROBUST_PREDICTORS = (
    "exit_rates",
    "administrative",
    "administrative_duration",
    "informational",
    "informational_duration",
    "product_related",
    "product_related_duration",
)

# Long-tailed columns to winsorize.
LONG_TAILED_COLUMNS = (
    "administrative_duration",
    "informational",
    "product_related",
    "product_related_duration",
)

# Column that is log-transformed to produce ``log_duration``.
LOG_TRANSFORM_COLUMN = "administrative_duration"

# Hand-engineered flags, as name -> (column, threshold); each is 1 where the column is strictly above the threshold.
THRESHOLD_FLAGS = {
    "page_values_high": ("page_values", 12),
    "product_related_high": ("product_related", 38),
}
