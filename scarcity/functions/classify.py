"""Rule lists that map free text to report classes. The first rule whose word
occurs in the text wins, so rule order matters (a vial in a carton is a vial)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Package container classes: (substring of the lower-cased description, class).
PACKAGE_RULES = (
    ("bottle", "Bottle"),
    ("vial", "Vial"),
    ("blister", "Blister Pack"),
    ("carton", "Carton"),
    ("kit", "Kit"),
)
PACKAGE_OTHER = "Other/Unknown"

# Administration route classes: (substring of the upper-cased route text, class).
# "IV" also occurs inside words such as CONJUNCTIVAL, which then count as
# intravenous; the rule is kept as stated.
ROUTE_RULES = (
    ("ORAL", "Oral"),
    ("INTRAVENOUS", "Intravenous"),
    ("IV", "Intravenous"),
    ("INJECTION", "Injection"),
    ("TOPICAL", "Topical"),
    ("INHALATION", "Inhalation"),
)
ROUTE_OTHER = "Other"

BRANDED = "Branded Drug"
GENERIC = "Generic/Unbranded"


def first_matching_rule(text: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Class of the first rule whose word is a substring of ``text``."""
    out = None
    for word, label in rules:
        cond = text.contains(word)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default) if out is not None else F.lit(default)


def classify_package(description: Column | str, rules=PACKAGE_RULES, default=PACKAGE_OTHER) -> Column:
    c = F.col(description) if isinstance(description, str) else description
    return first_matching_rule(F.lower(c), rules, default)


def classify_route(route: Column | str, rules=ROUTE_RULES, default=ROUTE_OTHER) -> Column:
    c = F.col(route) if isinstance(route, str) else route
    return first_matching_rule(F.upper(c), rules, default)


def classify_brand(brand_name: Column | str, branded: str = BRANDED, generic: str = GENERIC) -> Column:
    """Branded when the product has a non-empty brand; unmatched notices have no
    product and so count as generic."""
    c = F.col(brand_name) if isinstance(brand_name, str) else brand_name
    return F.when(c.isNotNull() & (c != ""), branded).otherwise(generic)
