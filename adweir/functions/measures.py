"""The five additive measures and the three rates derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.functions.money import coalesce_zero
from adweir.schemas import (
    AMOUNT_FIELDS,
    COUNT_FIELDS,
    EVENT_TYPES,
    MEASURES,
    METRICS_SCHEMA,
    MONEY_TYPE,
)

# Click-through rate, conversion rate and return on ad spend, as (numerator, denominator).
RATES = {
    "ctr": ("clicks", "impressions"),
    "cvr": ("conversions", "clicks"),
    "roas": ("revenue", "cost"),
}


def is_event_type(*event_types: str) -> Column:
    """Return true for events of one of the given types."""
    return F.col("event_type").isin(*event_types)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 if the denominator is zero or either operand is null."""
    operands = [F.col(x) if isinstance(x, str) else x for x in (numerator, denominator)]
    return F.coalesce(F.try_divide(*(x.cast("double") for x in operands)), F.lit(0.0))


def rate_columns() -> dict[str, Column]:
    """Compute CTR, CVR and ROAS from the measure columns. Rates are not capped at 1."""
    return {name: safe_divide(*operands) for name, operands in RATES.items()}


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def event_measures() -> list[Column]:
    """Return event aggregations: a count per event type, plus total cost and revenue."""
    counts = [
        F.count_if(is_event_type(event_type)).alias(name)
        for event_type, name in zip(EVENT_TYPES, COUNT_FIELDS)
    ]
    return counts + [total(name).alias(name) for name in AMOUNT_FIELDS]


def summed_measures() -> list[Column]:
    """Return sum expressions that roll up pre-aggregated measures."""
    return [F.sum(name).alias(name) for name in MEASURES]


def metric_columns(money_type: str = MONEY_TYPE) -> list[Column]:
    """Return measures and recomputed rates in schema order, casting amounts to ``money_type``."""
    columns = {name: F.col(name) for name in COUNT_FIELDS} | rate_columns()
    columns |= {name: F.col(name).cast(money_type) for name in AMOUNT_FIELDS}
    return [columns[name].alias(name) for name in METRICS_SCHEMA]
