"""Extract the main text of web pages using wrappers induced from all pages of each host.

Only page skeletons are shuffled, a few hundred bytes each. A host's skeletons are merged by tree
aggregation, so a large host doesn't skew a single task. The merge order is determined by content,
so the wrappers don't depend on partitioning. The merge produces the wrapper's slots. Every skeleton
is then aligned with those slots, and Spark computes exact counts of the texts in each slot.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.columns import pack_columns, unpack_columns, text_or_empty
from adweir.llm.dom import parse
from adweir.llm.runtime import map_batches, make_text_udf, prepare_workers, settle
from adweir.llm.wrappers import (
    TEMPLATE_SHARE,
    Slot,
    absorb,
    align_slots,
    main_text,
    page_slots,
)
from adweir.operators.skew import salted_join

MAX_BROADCAST_BYTES = 32 << 20

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# A host's skeletons are merged into 4,096 partial wrappers, then into 64, then into one.
_BRANCH_BITS = (12, 6, 0)
_ROWS_PER_BATCH = 256


def induce_wrappers(
    pages: DataFrame, *, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Induce one JSON ``wrapper`` per ``host`` in ``url``. Duplicate pages are counted once."""
    skeleton_udf = make_text_udf(pages.sparkSession, _extract_page_structures, "string")
    skeletons = settle(
        pages.select(_extract_host(), "html")
        .filter("host != ''")
        .select("host", skeleton_udf(text_or_empty("html")).alias("skeleton"))
        .distinct()
        .withColumn("place", F.shiftrightunsigned(F.xxhash64("skeleton"), 1))
    )
    trees = skeletons.withColumnRenamed("skeleton", "wrapper")
    for bits in _BRANCH_BITS:
        with_branch = trees.withColumn("branch", F.shiftright("place", 63 - bits))
        ordered = with_branch.repartition("host", "branch").sortWithinPartitions(
            "host", "place"
        )
        trees = map_batches(
            ordered, _merge_branches, "host string, wrapper string, place long"
        )
    trees = settle(trees.drop("place"))

    joined = _join_wrappers(skeletons, trees, F.col("place"), max_broadcast_bytes)
    with_counts = trees.join(
        _compute_slot_counts(joined.select("host", "skeleton", "wrapper")), "host"
    )
    return settle(map_batches(with_counts, _fill_slots, "host string, wrapper string"))


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each full ``html`` page.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines in page order. If ``wrappers`` is omitted, they are induced from
    ``pages``. Wrappers are broadcast up to ``max_broadcast_bytes`` and use a salted join above it.

    A null or empty page yields empty text. A page with no host, or the only page of its host, is
    extracted from its own structure. Ties in slot weight go to the first slot. Duplicate rows get
    the same text, and empty input yields empty output. An existing ``text`` column is overwritten.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages, max_broadcast_bytes=max_broadcast_bytes)
    wrappers = wrappers.select("host", "wrapper")
    salt_key = F.xxhash64("row.url", "row.html")
    joined = _join_wrappers(
        pack_columns(pages, _extract_host()), wrappers, salt_key, max_broadcast_bytes
    )
    prepare_workers(pages.sparkSession)
    extract_udf = F.arrow_udf(_extract_text_batch, "string").asNondeterministic()
    return unpack_columns(
        joined.withColumn("text", extract_udf(text_or_empty("row.html"), "wrapper")),
        ["text"],
    )


def _extract_host() -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _join_wrappers(
    df: DataFrame, wrappers: DataFrame, salt_key: Column, max_broadcast_bytes: int
) -> DataFrame:
    size = wrappers.selectExpr(
        "sum(octet_length(host) + octet_length(wrapper) + 64)"
    ).first()[0]
    if (size or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(wrappers), "host", "left")
    df = df.withColumn("spread", salt_key)
    return salted_join(df, wrappers, ["host"], spread_by="spread", how="left")


def _compute_slot_counts(skeletons: DataFrame) -> DataFrame:
    """Aggregate template text ``counts`` per host. A null key holds the totals for its slot."""
    schema = "host string, slot long, key long, pages long, chars long"
    counts = settle(
        map_batches(skeletons, _count_texts, schema)
        .groupBy("host", "slot", "key")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
        .filter("key IS NULL OR pages > 1")
    )
    repeated_chars = F.expr("if(key IS NULL, 0, chars - chars DIV pages)")
    slot_totals = counts.groupBy("host", "slot").agg(
        F.max("pages").alias("slot_pages"), F.sum(repeated_chars).alias("recurring")
    )
    return (
        salted_join(counts, slot_totals, ["host", "slot"], spread_by="key")
        .filter(F.col("pages") >= TEMPLATE_SHARE * F.col("slot_pages"))
        .groupBy("host")
        .agg(
            F.collect_list(
                F.struct("slot", "key", "pages", "chars", "recurring")
            ).alias("counts")
        )
    )


def _extract_page_structures(pages: pa.Array) -> pa.Array:
    return pa.array(
        [page_slots(parse(html)).dumps() for html in pages.to_pylist()], pa.string()
    )


def _merge_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def load_structure(row: dict) -> Slot:
        tree = Slot.loads(row["wrapper"])
        for slot in tree.walk():
            slot.texts.clear()
        return tree

    def merge_branch(rows: Iterator[dict]) -> dict:
        first = next(rows)
        wrapper = reduce(absorb, map(load_structure, rows), load_structure(first))
        return {
            "host": first["host"],
            "wrapper": wrapper.dumps(),
            "place": first["place"],
        }

    rows = (row for batch in batches for row in batch.to_pylist())
    branches = groupby(rows, lambda row: (row["host"], row["branch"]))
    for wrappers in batched(
        (merge_branch(rows) for _, rows in branches), _ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(wrappers)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=256)
    def load_wrapper(wrapper_json: str) -> tuple[Slot, dict[Slot, int]]:
        wrapper = Slot.loads(wrapper_json)
        return wrapper, {slot: slot_id for slot_id, slot in enumerate(wrapper.walk())}

    for batch in filter(len, batches):
        page_counts, char_counts = Counter(), Counter()
        for row in batch.sort_by("host").to_pylist():
            wrapper, slot_ids = load_wrapper(row["wrapper"])
            for slot, wrapper_slot in align_slots(Slot.loads(row["skeleton"]), wrapper):
                for key in (None, *slot.texts):
                    group_key = row["host"], slot_ids[wrapper_slot], key
                    page_counts[group_key] += 1
                    char_counts[group_key] += slot.chars if key is None else key >> 32
        hosts, slots, keys = zip(*page_counts)
        yield pa.record_batch(
            {
                "host": pa.array(hosts),
                "slot": pa.array(slots),
                "key": pa.array(keys, pa.int64()),
                "pages": list(page_counts.values()),
                "chars": list(char_counts.values()),
            }
        )


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def apply_counts(row: dict) -> dict:
        slots = list(Slot.loads(row["wrapper"]).walk())
        for count in row["counts"]:
            slot = slots[count["slot"]]
            if count["key"] is None:
                slot.pages, slot.chars = count["pages"], count["chars"]
                slot.recurring = count["recurring"]
            else:
                slot.texts[count["key"]] = count["pages"]
        return {"host": row["host"], "wrapper": slots[0].dumps()}

    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch[start : start + _ROWS_PER_BATCH].to_pylist()
            yield pa.RecordBatch.from_pylist(list(map(apply_counts, rows)))


def _extract_text_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(maxsize=256)(
        lambda wrapper: wrapper and Slot.loads(wrapper)
    )
    texts = (
        main_text(page_slots(parse(html.as_py())), load_wrapper(wrapper.as_py()))
        for html, wrapper in zip(pages, wrappers)
    )
    return pa.array(texts, pa.string())
