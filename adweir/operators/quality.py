"""Data-quality checks and status counts over the stored tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.measures import (
    RATES,
    is_event_type,
    rate_columns,
    summed_measures,
)
from adweir.functions.rules import any_of
from adweir.operators.metrics import MINUTE_KEY
from adweir.schemas import (
    AMOUNT_FIELDS,
    EVENT_TYPES,
    IDENTITY_FIELDS,
    MEASURES,
    MONEY_TOTAL_TYPE,
)
from adweir.sources.warehouse import TABLE_NAMES, Warehouse

# Marts may store rates truncated to six decimal places.
RATE_TOLERANCE = 1e-5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def check_event_quality(
    event_tables: Mapping[str, DataFrame], routed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``check_name`` and ``n`` for six checks per event table and each routed table's row count.

    The two duplicate checks count duplicated values, not rows. Blank strings count as values.
    """
    conditions = {
        "null_required_fields": any_of(F.isnull(name) for name in IDENTITY_FIELDS),
        "invalid_event_type": ~is_event_type(*EVENT_TYPES),
        "negative_money": _any_negative(AMOUNT_FIELDS),
        "conversion_missing_conversion_id": is_event_type("conversion")
        & F.isnull("conversion_id"),
    }
    is_duplicated = F.col("count") > 1
    checks = [
        _count(name, df, {"routed": F.lit(True)}) for name, df in routed_tables.items()
    ]
    for name, events in event_tables.items():
        event_id_counts = events.groupBy("event_id").count()
        conversion_id_counts = (
            events.filter(F.isnotnull("conversion_id")).groupBy("conversion_id").count()
        )
        checks += [
            _count(name, events, conditions),
            _count(name, event_id_counts, {"duplicate_event_id": is_duplicated}),
            _count(
                name, conversion_id_counts, {"duplicate_conversion_id": is_duplicated}
            ),
        ]
    return union_all(checks)


def check_metric_quality(
    minute_tables: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``check_name`` and ``violations`` over all stored versions, without recomputing rates."""
    negative_rates = {"negative_rates": _any_negative(RATES)}
    conditions = negative_rates | {"negative_money": _any_negative(AMOUNT_FIELDS)}
    for rate, (_, denominator) in RATES.items():
        conditions[f"{rate}_division_by_zero"] = (F.col(denominator) == 0) & (
            F.col(rate) != 0
        )
    checks = [_count(name, df, conditions) for name, df in minute_tables.items()]
    checks += [_count(name, df, negative_rates) for name, df in marts.items()]
    return union_all(checks).withColumnRenamed("n", "violations")


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and row count ``n`` per stored table. Replayed minutely rows count once."""
    tables = warehouse.read_named(*TABLE_NAMES)
    minutely_name = TABLE_NAMES["minutely"]
    tables[minutely_name] = (
        tables[minutely_name].select("metric_date", *MINUTE_KEY).distinct()
    )
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n"))
        for name, df in tables.items()
    )


def find_rate_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return stored rates that are NaN or differ from the rate recomputed from the row's measures."""
    comparisons = [
        F.struct(
            F.lit(name).alias("rate_name"),
            F.col(name).alias("stored_value"),
            expected.alias("expected_value"),
        )
        for name, expected in rate_columns().items()
    ]
    compared = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            "insert_seq",
            F.inline(F.array(*comparisons)),
        )
        for name, df in tables.items()
    )
    abs_error = F.abs(F.col("stored_value") - F.col("expected_value"))
    return compared.filter(F.isnan(abs_error) | (abs_error > RATE_TOLERANCE))


def reconcile(base: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the dates and advertisers whose totals in a mart differ from the next finer grain.

    All inputs must contain only the latest versions, with ``marts`` ordered from the grain just
    above ``base`` to the coarsest. ``status`` is ``missing`` if only the finer grain has rows,
    ``orphan`` if only the mart does, and ``different`` otherwise. Each table is read once.
    """
    keys = ("metric_date", "advertiser_id")
    mart_names = list(marts)
    grain_totals = []
    for df, current_mart, coarser_mart in zip(
        [base, *marts.values()], [None, *mart_names], [*mart_names, None]
    ):
        comparison_sides = [
            F.struct(F.lit(mart).alias("mart"), F.lit(is_mart).alias("is_mart"))
            for mart, is_mart in ((current_mart, True), (coarser_mart, False))
            if mart
        ]
        totals = df.groupBy(*keys).agg(*summed_measures())
        grain_totals.append(totals.select("*", F.inline(F.array(*comparison_sides))))

    is_mart = F.col("is_mart")
    differences = {
        f"{name}_diff": F.sum(
            F.when(is_mart, F.col(name)).otherwise(-F.col(name))
        ).cast(MONEY_TOTAL_TYPE if name in AMOUNT_FIELDS else "bigint")
        for name in MEASURES
    }
    status = (
        F.when(~F.bool_or(is_mart), "missing")
        .when(F.bool_and(is_mart), "orphan")
        .when(
            any_of(difference != 0 for difference in differences.values()), "different"
        )
    )
    return (
        union_all(grain_totals)
        .groupBy("mart", *keys)
        .agg(
            status.alias("status"),
            *(column.alias(name) for name, column in differences.items()),
        )
        .filter(F.isnotnull("status"))
    )


def _any_negative(column_names: Iterable[str]) -> Column:
    return any_of(F.col(name) < 0 for name in column_names)


def _count(
    table_name: str, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition in a single scan, returning one row per condition."""
    counts = [
        F.count_if(condition).alias(f"{table_name}_{name}")
        for name, condition in conditions.items()
    ]
    return df.agg(*counts).unpivot([], None, "check_name", "n")
