"""Skew-resistant aggregations and joins for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adweir.session import get_shuffle_partitions

_SALT_COLUMN = "_salt"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``. Each task shuffles one row per key."""
    return _one_row_per_key(df, keys, F.min_by, order_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return each key's row with the highest ``order_by``. Each task shuffles one row per key."""
    return _one_row_per_key(df, keys, F.max_by, order_by)


def salt(spark: SparkSession, *columns: str) -> Column:
    """Return a deterministic salt with as many buckets as there are shuffle partitions."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(spark))).cast(
        "int"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join on keys that may be skewed or null in ``left``.

    The salt is a hash of ``spread_by``, which should vary within each join key. Rows of ``right``
    are replicated only for the salts that occur with their key, so rare keys don't fan out.
    """
    salted = _with_salt(left, spread_by)
    key_salts = salted.groupBy(*keys).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    replicated = key_salts.join(right, list(keys)).withColumn(
        _SALT_COLUMN, F.explode(_SALT_COLUMN)
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def filter_repeated_keys(
    df: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Return the rows whose non-null key occurs more than once."""
    salted = _with_salt(df, spread_by)
    duplicate_keys = (
        salted.groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN),
        )
        .filter(F.col("copies") > 1)
        .select(*keys, F.explode(_SALT_COLUMN).alias(_SALT_COLUMN))
    )
    return salted.join(duplicate_keys, [*keys, _SALT_COLUMN], "left_semi").drop(
        _SALT_COLUMN
    )


def exclude_existing_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Keys must be unique in ``df``.

    An anti join can't broadcast its left side, so it would shuffle all existing keys even for a
    small batch. A semi join prefilters them, broadcasting the batch if Spark finds it small enough.
    """
    matched_keys = (
        existing.select(key).join(df.select(key), key, "left_semi").distinct()
    )
    return df.join(matched_keys, key, "left_anti")


def _one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Column | str,
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(_SALT_COLUMN, salt(df.sparkSession, spread_by))
