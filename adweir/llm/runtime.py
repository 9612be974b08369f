"""Run Arrow kernels on executors in bounded memory, and materialize intermediate results."""

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache, partial
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adweir.llm.arrays import slice_by_size, find_run_offsets
from adweir.sources.files import HadoopFileSystem
from adweir.sources.workspace import materialize, new_scratch_dir, scratch_scope

# Text is processed in slices of this size so that a kernel's arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_BYTES = 64
# By default a worker releases every large array to the OS and page-faults on the next allocation,
# which on a VM can cost more than the computation. These settings make it reuse memory instead.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}

_lock = threading.Lock()
_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and apply defaults for unset worker memory settings."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_app_ids:
            fs = HadoopFileSystem(spark)
            archive_path = f"{new_scratch_dir(spark, 'package')}.zip"
            fs.write_bytes(archive_path, _zip_package())
            fs.remove_at_exit(archive_path)
            sc.addPyFile(fs.uri(archive_path))
            for name, value in _WORKER_ENVIRONMENT.items():
                sc.environment.setdefault(name, value)
            _prepared_app_ids.add(sc.applicationId)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that returns one value per text."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    # Mark as nondeterministic so the optimizer cannot copy the call into a filter and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to batches sliced by ``text`` size. It may return any number of rows."""
    return map_batches(
        rows,
        lambda batches: map(kernel, split_text_batches(batches, slice_bytes)),
        schema,
    )


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Prepare the workers and run one of this package's kernels with ``mapInArrow``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(partial(_run_kernel, kernel), schema)


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer key and apply the kernel to batches of complete groups, sorted by key.

    The caller must ensure that each group fits in memory.
    """
    sorted_df = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(
        sorted_df, lambda batches: map(kernel, rebatch_by_key(batches, key)), schema
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column. An oversized text is never split."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``slice_bytes`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result`` and clean up its intermediate data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build_result())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each action ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with the same integer key stay in one batch."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _run_kernel(
    kernel: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _freeze_gc()
    return kernel(batches)


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC pass after each task skips loaded modules."""
    gc.freeze()


def _zip_package() -> bytes:
    def add_directory(
        archive: zipfile.ZipFile, directory: Traversable, path: str
    ) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_directory(archive, entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        add_directory(archive, files(package), package)
    return buffer.getvalue()
