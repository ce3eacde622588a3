"""Column lists and constants of the clickstream event model.

Every event table in this library uses the 26-column event layout plus the
``merchant`` the hit belongs to.  All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The event table, in stored column order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("merchant", T.StringType()),
    ("uid", T.StringType()),
    ("start_time", T.LongType()),
    ("visit_id", T.IntegerType()),
    ("etype", T.StringType()),
    ("url", T.StringType()),
    ("is_conversion", T.IntegerType()),
    ("referrer", T.StringType()),
    ("ip_address", T.StringType()),
    ("user_agent", T.StringType()),
    ("element", T.StringType()),
    ("element_txt", T.StringType()),
    ("css_class", T.StringType()),
    ("path", T.StringType()),
    ("log_time", T.LongType()),
    ("title", T.StringType()),
    ("ref_domain", T.StringType()),
    ("img_src", T.StringType()),
    ("label", T.StringType()),
    ("start_hc", T.IntegerType()),
    ("href", T.StringType()),
    ("landing_url", T.StringType()),
    ("name_attr", T.StringType()),
    ("time_period", T.StringType()),
    ("hc", T.IntegerType()),
    ("input_type", T.StringType()),
    ("value_attr", T.StringType()),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
STRING_EVENT_COLUMNS: list[str] = [n for n, t in EVENT_FIELDS if isinstance(t, T.StringType)]

# Fields that make up a feature key, in the order a composite key joins them.
FEATURE_FIELDS: list[str] = [
    "etype", "url", "element", "element_txt", "css_class", "path",
    "title", "img_src", "label", "href", "name_attr",
]

# Grouping columns of the per-visitor count table (feature fields plus the
# site's own conversion flag, which is grouped on but never a feature).
COUNT_FIELDS: list[str] = [
    "etype", "url", "is_conversion", "element", "element_txt", "css_class",
    "path", "title", "img_src", "label", "href", "name_attr",
]

# Attributes that are normalised (trimmed and lower-cased) before analysis.
NORMALIZED_FIELDS: list[str] = [
    "etype", "url", "element", "element_txt", "css_class", "path", "title",
    "img_src", "label", "href", "name_attr", "input_type", "value_attr",
]

# White space removed around attribute values: space, tab, newline, return.
WHITESPACE = " \t\n\r"

# Spellings of a missing value once trimmed and lower-cased.
BLANK_SPELLINGS = ("", "null", "undefined")

# Drill-down grouping columns.
EVENT_BREAKDOWN_FIELDS = [
    "url", "css_class", "element", "element_txt", "label", "img_src",
    "name_attr", "href", "input_type",
]
USER_BREAKDOWN_FIELDS = [
    "uid", "url", "css_class", "element", "element_txt", "label", "img_src",
    "name_attr",
]
NEXT_EVENT_FIELDS = [
    "css_class", "element", "element_txt", "label", "img_src", "name_attr",
    "href", "input_type",
]
TIMELINE_FIELDS = [
    "log_time", "visit_id", "url", "css_class", "element", "element_txt",
    "label", "img_src", "name_attr", "referrer",
]

# Fields whose values in a feature key carry '%23' and '%26' for '#' and '&'.
ESCAPED_KEY_FIELDS = ("url", "path", "href")

# Curve columns of one threshold row, in report order.
CURVE_COLUMNS = [
    "i", "tp", "fp", "tn", "fn", "mcc", "significance", "precision", "recall",
    "cost", "npv", "f1", "num_users", "scaled_mcc", "lift", "leverage",
]
METRIC_COLUMNS = CURVE_COLUMNS[1:]

# Defaults of an analysis run.
DEFAULT_TOP_K = 500
DEFAULT_MIN_SIGNIFICANCE = 2.5
KEY_SEPARATOR = "::"
EXIT_NODE = '"EXIT"'
SESSION_GAP_MS = 30 * 60 * 1000
