"""Column builders shared by every plan: date parsing, rule-based classes, text
normalisation and exact rounding. All of them are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from scarcity.functions.classify import (
    PACKAGE_RULES,
    ROUTE_RULES,
    classify_brand,
    classify_package,
    classify_route,
    first_matching_rule,
)
from scarcity.functions.dates import (
    COMPACT,
    DEFAULT_AS_OF,
    DURATION_FORMATS,
    ISO_THEN_COMPACT,
    days_active,
    duration_days,
    is_malformed_date,
    parse_date,
    utc_month,
)
from scarcity.functions.numeric import count_where, percent, rounded_mean, rounded_ratio
from scarcity.functions.text import (
    blank_to_null,
    fold_case,
    is_blank,
    is_current,
    join_list,
)

__all__ = [
    "COMPACT",
    "DEFAULT_AS_OF",
    "DURATION_FORMATS",
    "ISO_THEN_COMPACT",
    "PACKAGE_RULES",
    "ROUTE_RULES",
    "blank_to_null",
    "classify_brand",
    "classify_package",
    "classify_route",
    "count_where",
    "days_active",
    "duration_days",
    "first_matching_rule",
    "fold_case",
    "is_blank",
    "is_current",
    "is_malformed_date",
    "join_list",
    "parse_date",
    "percent",
    "rounded_mean",
    "rounded_ratio",
    "utc_month",
]
