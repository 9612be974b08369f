"""Partitioned Parquet tables with explicit schemas and idempotent writes."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from adweir.functions.times import utc_date
from adweir.schemas import Schema, to_ddl
from adweir.sources.files import UNLIMITED_FILE_AGE_OPTIONS, HadoopFileSystem

LOAD_ID_COLUMN = "load_id"


def new_load_id(prefix: str) -> str:
    """Generate a unique load ID, so the load is never treated as a retry."""
    return f"{prefix}-{uuid4().hex[:12]}"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, optionally partitioned by date.

    ``date_column`` is either part of the schema or derived as the UTC date of the ``date_of``
    timestamp column. Columns added to the schema after a file was written are read as null.
    """

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str | None = None
    date_of: str | None = None
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return HadoopFileSystem(self.spark).exists(self.path)

    def read(self) -> DataFrame:
        """Read all rows, raising an error if the table doesn't exist."""
        reader = self.spark.read.schema(to_ddl(self._columns))
        return reader.parquet(self.path).selectExpr(*self._columns)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self._columns)
        )

    def read_dates(self, dates: Collection[date] | None) -> DataFrame:
        """Read the given dates with partition pruning, or all rows if ``dates`` is ``None``."""
        if dates is None:
            return self.read()
        date_col = F.col(self.date_column)
        target_dates = list(dates)
        if not self.date_of:
            return self.read().filter(date_col.isin(target_dates))
        # Files imported as-is are outside the date partitions, so their partition value is null.
        pruned_df = self.read().filter(date_col.isNull() | date_col.isin(target_dates))
        return pruned_df.filter(utc_date(self.date_of).isin(target_dates))

    def is_between(self, start: Column, end: Column | None = None) -> Column:
        """Build an inclusive range predicate on ``date_of`` that also prunes date partitions."""
        ts_col = F.col(self.date_of)
        date_col = F.col(self.date_column)
        start_filter = (ts_col >= start) & (date_col >= utc_date(start))
        return (
            start_filter
            if end is None
            else start_filter & (ts_col <= end) & (date_col <= utc_date(end))
        )

    @property
    def _columns(self) -> Schema:
        return {
            **self.schema,
            **({self.date_column: "date"} if self.date_column else {}),
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cast to the schema, rebalance by date to avoid small files and skewed tasks, and sort."""
        df = conform_to_schema(df, self.schema)
        if not self.date_column:
            return df
        if self.date_of:
            df = df.withColumn(self.date_column, utc_date(self.date_of))
        rebalanced_df = df.hint("rebalance", self.date_column)
        return rebalanced_df.sortWithinPartitions(self.date_column, *self.sort_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Spark ignores files in the table root once it contains partition directories.
        if HadoopFileSystem(self.spark).has_match(f"{self.path}/*.parquet"):
            raise ValueError(
                f"{self.path} holds loose files; compact it before writing to it"
            )
        return df.write.partitionBy(self.date_column) if self.date_column else df.write


class DatePartitionedTable(ParquetTable):
    """A table that is appended to or overwritten by date partition."""

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._writer(self._arranged(df)).parquet(self.path, mode="append")

    def replace_dates(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and truncate any others in ``dates``."""
        observation = Observation()
        prepared_df = self._arranged(df)
        observed_df = prepared_df.observe(
            observation, F.collect_set(self.date_column).alias("dates")
        )
        writer = self._writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")
        empty_writer = (
            create_empty_df(self.spark, self.schema)
            .drop(self.date_column)
            .write.mode("overwrite")
        )
        for day in set(dates).difference(observation.get["dates"]):
            empty_writer.parquet(f"{self.path}/{self.date_column}={day.isoformat()}")


class LoadPartitionedTable(ParquetTable):
    """An append-only table partitioned by load, such as a collection run or a micro-batch.

    Each load is written to its own partition atomically and only once, so a retry after a failure
    never creates duplicates.
    """

    def write_load(self, df: DataFrame, load_id: str) -> bool:
        """Write one load. Return ``False`` if a previous attempt already committed it."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id takes letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        writer = self._writer(self._arranged(df))
        return HadoopFileSystem(self.spark).write_once(
            f"{self.path}/{LOAD_ID_COLUMN}={load_id}", writer.parquet
        )

    def append(self, df: DataFrame) -> None:
        """Append rows under a new load ID."""
        self.write_load(df, new_load_id("append"))

    def read_stream(self) -> DataFrame:
        """Read all existing and future loads as a stream."""
        HadoopFileSystem(self.spark).make_folder(self.path)
        reader = self.spark.readStream.schema(to_ddl(self.schema)).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        df = reader.parquet(self.path, recursiveFileLookup=True)
        if self.date_column not in self.schema:
            return df
        # A stream started on an empty table can't discover partitions, so parse the file path.
        partition_value = F.regexp_extract(
            "_metadata.file_path", rf"/{self.date_column}=([^/]+)/", 1
        )
        date_col = F.coalesce(self.date_column, partition_value.try_cast("date"))
        return df.withColumn(self.date_column, date_col)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self.read_or_empty().filter(F.col(LOAD_ID_COLUMN) == load_id)

    def read_without(self, load_id: str) -> DataFrame:
        """Read the table excluding ``load_id``, so a retry doesn't see its own earlier output."""
        return self.read_or_empty().filter(~F.col(LOAD_ID_COLUMN).eqNullSafe(load_id))

    @property
    def _columns(self) -> Schema:
        return {**super()._columns, LOAD_ID_COLUMN: "string"}
