"""The six quality rules as named, NULL-safe predicates.

One definition serves filtering, auditing and quarantining: a rule holds only
when its comparison is true, so a NULL in a checked column fails the rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.config import DEFAULT_RULES, RULE_ORDER, QualityRules


def _holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def rule_required(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Times, distance, the four coordinates and the total are all present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules.required_columns])


def rule_bounding_box(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Both ends lie in the city box, bounds inclusive; zero coordinates fall outside."""
    terms = []
    for side in ("pickup", "dropoff"):
        terms.append(F.col(f"{side}_latitude").between(rules.lat_min, rules.lat_max))
        terms.append(F.col(f"{side}_longitude").between(rules.lon_min, rules.lon_max))
    return _holds(reduce(lambda a, b: a & b, terms))


def rule_distance(rules: QualityRules = DEFAULT_RULES) -> Column:
    """A positive distance; there is no upper limit."""
    return _holds(F.col("trip_distance") > 0)


def rule_duration(rules: QualityRules = DEFAULT_RULES) -> Column:
    """0 < duration <= the longest plausible trip."""
    d = F.col("trip_duration_min")
    return _holds((d > 0) & (d <= rules.max_duration_min))


def rule_passengers(rules: QualityRules = DEFAULT_RULES) -> Column:
    """One to `max_passengers` passengers."""
    p = F.col("passenger_count")
    return _holds((p > 0) & (p <= rules.max_passengers))


def rule_amounts(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Fare, tip and total are not negative; tolls are not checked."""
    return _holds(reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in rules.non_negative_columns]))


RULES = {
    "required": rule_required,
    "bounding_box": rule_bounding_box,
    "distance": rule_distance,
    "duration": rule_duration,
    "passengers": rule_passengers,
    "amounts": rule_amounts,
}


def rule_predicates(rules: QualityRules = DEFAULT_RULES) -> dict[str, Column]:
    """Rule name -> never-NULL boolean column, in attribution order."""
    return {name: RULES[name](rules) for name in RULE_ORDER}


def passes_all(rules: QualityRules = DEFAULT_RULES) -> Column:
    return reduce(lambda a, b: a & b, rule_predicates(rules).values())


def first_failed_rule(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, NULL when it passes all six."""
    branches = None
    for name, ok in rule_predicates(rules).items():
        branches = F.when(~ok, F.lit(name)) if branches is None else branches.when(~ok, F.lit(name))
    return branches


def apply_rule(df: DataFrame, name: str, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows that pass one named rule."""
    return df.where(RULES[name](rules))


def quality_filter(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Rows that pass every rule; duplicates are not removed here."""
    return df.where(passes_all(rules))
