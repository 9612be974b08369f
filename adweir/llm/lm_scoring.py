"""Score documents with a word trigram model trained on the corpus itself.

No n-gram is pruned, so the model grows with the corpus and is sharded across machines. Blocks of
text shuffle their n-grams to the model's shards: first to be counted and stored as Elias-Fano
tries, and then to be looked up. Each shard returns one partial sum per document.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.llm.arrays import (
    lengths_to_offsets,
    owners,
    argsort_rows,
    find_run_offsets,
    sum_runs,
)
from adweir.llm.columns import unpack_columns
from adweir.llm.ngram_store import COST_UNIT, NgramModel
from adweir.llm.parcels import (
    Message,
    to_record_batches,
    buffer_messages,
    shuffle_and_apply,
    concat_messages,
    apply_without_shuffle,
    scatter,
)
from adweir.llm.runtime import freeing_shuffles
from adweir.llm.vocabulary import END, EncodedCorpus, encode_corpus
from adweir.sources.files import HadoopFileSystem
from adweir.sources.workspace import new_scratch_dir

ORDER = 3
DISCOUNT = 0.8
BLOCK_TOKENS = 1 << 20

_log = logging.getLogger(__name__)
_LOOKUPS_PER_BATCH = 600_000


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    *,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows matching ``train_filter``, and replace every ``text`` with its scores.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.

    - ``n_tokens``, of which ``n_known`` were seen in training, and the total ``train_tokens``
    - ``base_score``: the text's log10 probability under exact unigram counts with add-one smoothing
    - ``score``: its log10 probability under the n-gram model

    A task holds about ``block_tokens`` tokens or n-grams, at roughly 100 bytes each, plus at most
    one n-gram per distinct word for a hot context. The setting doesn't affect results. Every block
    writes to every shard, so keep it above ten times the square root of the total token count.

    A null text is treated as empty and has one token. A null ``train_filter`` is false, and with no
    training data both scores are 0. Each row is counted and scored independently, regardless of its
    id, and empty input gives empty output. Output columns replace input columns of the same name.
    """
    corpus = encode_corpus(documents, train_filter, block_tokens)
    model = train_model(corpus, order, discount, block_tokens)
    requests = apply_without_shuffle(
        corpus.blocks, partial(_build_lookup_requests, model)
    )
    responses = shuffle_and_apply(requests, partial(_handle_lookup_requests, model))
    costs = shuffle_and_apply(
        responses, _sum_lookup_costs, "block long, number long, cost long"
    )

    train_tokens = int(corpus.frequencies.tokens.sum())
    vocab_size = int(corpus.frequencies.words.sum())
    score_columns = {
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": F.col("log_counts")
        - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocab_size + 1)),
        "score": -F.coalesce("cost", F.lit(0)) * COST_UNIT,
    }
    scored = corpus.documents.join(costs, ["block", "number"], "left").withColumns(
        score_columns
    )
    return unpack_columns(scored, ["n_tokens", "n_known", *score_columns]).drop("text")


def train_model(
    corpus: EncodedCorpus, order: int, discount: float, shard_tokens: int
) -> NgramModel:
    """Count n-grams and write the tries to a shared directory, kept until the application exits."""
    if order not in (2, 3) or not 0 < discount < 1:
        raise ValueError("the order must be 2 or 3, and the discount between 0 and 1")
    spark = corpus.blocks.sparkSession
    fs = HadoopFileSystem(spark)
    model_dir = new_scratch_dir(spark, "ngram-model")
    fs.make_folder(model_dir)
    fs.remove_at_exit(model_dir)
    num_shards = int(corpus.frequencies.tokens.sum()) // shard_tokens + 1
    model = NgramModel(
        fs.uri(model_dir), order, num_shards, discount, corpus.frequencies
    )

    # Empty messages force even shards without n-grams to be written, so a missing file is an error.
    placeholders = spark.range(num_shards).selectExpr(
        "id AS address", "-1L AS sender", "X'' AS payload"
    )
    for length in range(2, order + 1):
        partial_counts = _count_ngrams(corpus.blocks, model, length).union(placeholders)
        shard_stats = shuffle_and_apply(
            partial_counts,
            partial(_write_shard, model, length),
            "ngrams long, size long",
        )
        with freeing_shuffles(spark):
            ((num_ngrams, size_bytes),) = shard_stats.agg(
                F.sum("ngrams"), F.sum("size")
            ).collect()
        _log.info("stored %d %d-grams in %d bytes", num_ngrams, length, size_bytes)
    return model


def _count_ngrams(blocks: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """Return messages of partial n-gram counts, addressed to their shards.

    Every block has many n-grams whose context consists of hot words. These are pre-aggregated
    across the cluster, so that their shard receives each only once.
    """
    regular_counts, hot_counts = (
        apply_without_shuffle(
            blocks, partial(_count_block, model, length, hot_contexts)
        )
        for hot_contexts in (False, True)
    )
    return (
        regular_counts.union(
            shuffle_and_apply(hot_counts, partial(_merge_counts, model))
        )
        if model.hot_ids()
        else regular_counts
    )


def _build_ngram_paths(tokens: np.ndarray, length: int) -> list[np.ndarray]:
    """Return context columns, nearest word first, then the tokens. Texts are left-padded with END."""
    context = [np.roll(tokens, 1)]
    while len(context) < length - 1:
        context.append(np.where(context[-1] == END, END, np.roll(context[-1], 1)))
    return [*context, tokens]


def _merged(paths: Sequence[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct paths, followed by a column of their summed counts."""
    order = argsort_rows(paths)
    offsets = find_run_offsets(*(column[order] for column in paths))
    first_indices = order[offsets[:-1]]
    return [
        *(column[first_indices] for column in paths),
        sum_runs(counts[order], offsets),
    ]


def _route_to_shards(
    shard_ids: np.ndarray, block: int, columns: list[np.ndarray]
) -> Iterator[Message]:
    """Route each row to its shard, preserving row order for better compression."""
    order = np.argsort(shard_ids, kind="stable")
    for address, sender, (indices,) in scatter(shard_ids[order], block, [order]):
        yield Message(address, sender, [column[indices] for column in columns])


def _count_block(
    model: NgramModel,
    length: int,
    hot_contexts: bool,
    block: int,
    content: Iterator[Message],
) -> Iterator[pa.RecordBatch]:
    tokens, lengths, train_flags = next(content).columns
    paths = _build_ngram_paths(tokens[(train_flags > 0).repeat(lengths)], length)
    indices = np.flatnonzero(
        (reduce(np.maximum, paths[:-1]) < model.hot_ids()) == hot_contexts
    )
    *paths, counts = _merged(
        [column[indices] for column in paths], np.ones(len(indices), np.int8)
    )
    shard_ids = model.shard_of([sum(paths)] if hot_contexts else paths)
    return to_record_batches(_route_to_shards(shard_ids, block, [*paths, counts]))


def _merge_counts(
    model: NgramModel, address: int, messages: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    *paths, counts = concat_messages(messages)
    *paths, counts = _merged(paths, counts)
    return to_record_batches(
        _route_to_shards(model.shard_of(paths), address, [*paths, counts])
    )


def _write_shard(
    model: NgramModel, length: int, shard: int, messages: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    columns = concat_messages(message for message in messages if message.columns)
    *paths, counts = columns or np.zeros((length + 1, 0), np.int64)
    del columns
    *paths, counts = _merged(paths, counts)
    size_bytes = model.write_shard(shard, paths, counts)
    yield pa.record_batch({"ngrams": [len(counts)], "size": [size_bytes]})


def _build_lookup_requests(
    model: NgramModel, block: int, content: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    """Build a block's lookups. Any task can map a shard, so addresses of hot shards are salted."""
    tokens, lengths, _ = next(content).columns
    paths = _build_ngram_paths(tokens, model.order)
    order = argsort_rows(paths[:1])
    columns = [column[order] for column in (*paths, owners(lengths))]
    del paths, order

    def salt_address(message: Message) -> Message:
        num_salts = len(message.columns[0]) * model.shards // (2 * len(tokens)) + 1
        return message._replace(
            address=message.address + model.shards * (hash((block,)) % num_salts)
        )

    return to_record_batches(
        map(
            salt_address, _route_to_shards(model.shard_of(columns[:-1]), block, columns)
        )
    )


def _handle_lookup_requests(
    model: NgramModel, address: int, requests: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    def iter_responses() -> Iterator[Message]:
        for batch in buffer_messages(requests, _LOOKUPS_PER_BATCH):
            split_offsets = lengths_to_offsets(
                [len(request.columns[0]) for request in batch]
            )[1:-1]
            for request, costs in zip(
                batch, np.split(model.costs(concat_messages(batch)[:-1]), split_offsets)
            ):
                doc_costs = np.bincount(request.columns[-1], costs).astype(np.int64)
                yield Message(
                    request.sender,
                    address,
                    [np.flatnonzero(doc_costs), doc_costs[doc_costs > 0]],
                )

    return to_record_batches(iter_responses())


def _sum_lookup_costs(
    block: int, responses: Iterator[Message]
) -> Iterator[pa.RecordBatch]:
    costs = np.bincount(*concat_messages(responses)).astype(np.int64)
    doc_indices = np.arange(len(costs))
    yield pa.record_batch(
        {"block": np.full(len(costs), block), "number": doc_indices, "cost": costs}
    )
