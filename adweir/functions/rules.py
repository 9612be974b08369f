"""Row-level validation rules, each mapping an error message to its failure condition."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false (never null)."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def collect_violations(rules: Rules) -> Column:
    """Return the messages of failed rules, in rule order. Valid rows skip building the array."""
    messages = F.array(
        *(F.when(condition, message) for message, condition in rules.items())
    )
    return F.when(any_of(rules.values()), F.array_compact(messages)).otherwise(
        F.array()
    )
