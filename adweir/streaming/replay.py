"""Run a streaming job over a stored table, to reprocess history or test a change."""

from collections.abc import Callable
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweir.sources.topics import FolderTopic
from adweir.sources.workspace import new_scratch_dir


def replay(
    df: DataFrame,
    order_column: str,
    start_query: Callable[[FolderTopic, str], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Publish rows in ``num_chunks`` consecutive ranges of the numeric ``order_column``.

    After each chunk, ``start_query(topic, checkpoint)`` runs the job until it has caught up. From
    the second chunk on, the job therefore resumes from its checkpoint as it would after a restart.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, "replay")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", dict(df.dtypes))
    boundaries = df.approxQuantile(
        order_column,
        [chunk_index / num_chunks for chunk_index in range(1, num_chunks)],
        0.01,
    )
    order_value = F.col(order_column).cast("double")
    for chunk_index, (low, high) in enumerate(
        pairwise([-inf, *sorted(set(boundaries)), inf])
    ):
        topic.publish(
            df.filter((order_value > low) & (order_value <= high)),
            f"wave-{chunk_index:06d}",
        )
        start_query(topic, f"{scratch_dir}/checkpoint").awaitTermination()
