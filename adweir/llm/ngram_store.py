"""Word n-gram model stored as Elias-Fano tries, with one memory-mapped file per order and shard.

An n-gram's trie path is its reversed context followed by its word. All successors of a context are
in the same shard, so each shard is smoothed independently using interpolated absolute discounting.
Probabilities and backoff weights are quantised to one byte each.
"""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from adweir.llm.arrays import (
    lengths_to_offsets,
    mix64,
    argsort_rows,
    find_run_offsets,
    sum_runs,
)
from adweir.llm.elias_fano import Trie
from adweir.llm.vocabulary import FrequencyClasses

# A *cost* is -log10(probability) in these units. Costs are integers, so sums are order-independent.
# Each stored byte is the square root of a cost, which gives likely events the highest precision.
COST_UNIT = 16 / 255**2

_HOT_SHARE_OF_SHARD = 0.25
_PATHS_PER_BATCH = 1 << 14


class NgramModel(NamedTuple):
    """Location of the tries and the metadata a task needs to query any subset of them."""

    uri: str
    order: int
    shards: int
    discount: float
    frequencies: FrequencyClasses

    def shard_of(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Assign shards by the last context word, so backoff usually stays within one shard.

        Longer contexts of a frequent word are salted across as many shards as needed to avoid skew.
        """
        run_offsets = find_run_offsets(paths[0])
        last_words = paths[0][run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        hashes = mix64(last_words.astype(np.uint64)).repeat(run_lengths)
        if len(paths) > 2:
            num_salts = self._spread(last_words)
            hot_rows = np.flatnonzero((num_salts > 1).repeat(run_lengths))
            hashes[hot_rows] += (
                mix64(paths[1][hot_rows].astype(np.uint64))
                % num_salts.repeat(run_lengths)[hot_rows]
            )
        return (hashes % self.shards).astype(np.min_scalar_type(self.shards))

    def hot_ids(self) -> int:
        """Return the exclusive upper bound on IDs of words frequent enough to skew a shard."""
        first_ids = self.frequencies.first_ids
        return int(first_ids[1:][self._spread(first_ids[:-1]) > 1].max(initial=0))

    def costs(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Return the cost of each path's word given its context, loading only the shards needed."""
        if len(paths) == 1:
            smoothed_total = (
                self.frequencies.tokens.sum() + self.frequencies.words.sum() + 1
            )
            probs = (self.frequencies.mean_counts(paths[0]) + 1) / smoothed_total
            return np.rint(-np.log10(probs) / COST_UNIT).astype(np.int64)

        codes = np.zeros(len(paths[0]), np.uint8)
        unseen = np.zeros(len(paths[0]), bool)
        shards = self.shard_of(paths)
        for shard in np.unique(shards[find_run_offsets(shards)[:-1]]).tolist():
            rows = np.flatnonzero(shards == shard)
            rows = rows[argsort_rows([column[rows] for column in paths])]
            *levels, backoffs, probs = _mmap_arrays(self._file(len(paths), shard))
            trie = Trie(levels)
            for batch in np.array_split(rows, len(rows) // _PATHS_PER_BATCH + 1):
                *_, contexts, ngrams = trie.walk([column[batch] for column in paths])
                backoff = backoffs.view(np.uint8)[contexts]
                prob = probs.view(np.uint8)[ngrams]
                codes[batch], unseen[batch] = (
                    np.where(ngrams < 0, backoff, prob),
                    ngrams < 0,
                )
        costs = np.square(codes, dtype=np.int64)
        costs[unseen] += self.costs(
            [column[unseen] for column in _get_backoff_paths(paths)]
        )
        return costs

    def write_shard(
        self, shard: int, paths: Sequence[np.ndarray], counts: np.ndarray
    ) -> int:
        """Smooth and write a shard's sorted n-grams, and return the number of bytes written.

        All lower-order n-grams must already be written.
        """
        weights = self._smoothed(paths, counts)
        return _write_arrays(
            self._file(len(paths), shard), [*Trie.encode(paths), *weights]
        )

    def _smoothed(
        self, paths: Sequence[np.ndarray], counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the quantised context backoff weights and n-gram probabilities."""
        probs = 10.0 ** (-COST_UNIT * self.costs(_get_backoff_paths(paths)))
        context_offsets = find_run_offsets(*paths[:-1])
        totals = sum_runs(counts, context_offsets)
        num_successors = np.diff(context_offsets)
        backoff_weights = self.discount * num_successors / totals
        probs *= backoff_weights.repeat(num_successors)
        probs += (counts - self.discount) / totals.repeat(num_successors)
        return [_quantise_costs(backoff_weights), _quantise_costs(probs)]

    def _spread(self, word_ids: np.ndarray) -> np.ndarray:
        hot_threshold = (
            _HOT_SHARE_OF_SHARD * max(self.frequencies.tokens.sum(), 1) / self.shards
        )
        return (self.frequencies.mean_counts(word_ids) // hot_threshold + 1).astype(
            np.uint64
        )

    def _file(self, order: int, shard: int) -> str:
        return f"{self.uri}/{order}-grams-{shard}.trie"


def _get_backoff_paths(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [*paths[:-2], paths[-1]]


def _quantise_costs(probs: np.ndarray) -> np.ndarray:
    """Quantise probabilities to one-byte cost codes, padded to whole 64-bit words.

    The last byte is always 0, so index -1 ("not found") has zero cost.
    """
    codes = np.rint(np.sqrt(np.clip(-np.log10(probs) / COST_UNIT, 0, 255**2))).astype(
        np.uint8
    )
    return np.pad(codes, (0, 8 - len(codes) % 8)).view(np.uint64)


def _write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> int:
    """Write to a temp file and rename it, so failed or retried tasks leave no partial output."""
    fs, path = FileSystem.from_uri(uri)
    header = np.array([len(arrays), *map(len, arrays)], np.uint64)
    temp_path = f"{path}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        size = sum(file.write(array.tobytes()) for array in (header, *arrays))
    fs.move(temp_path, path)
    return size


def _mmap_arrays(uri: str) -> list[np.ndarray]:
    """Memory-map a shard on a mounted filesystem, or download it from an object store."""
    fs, path = FileSystem.from_uri(uri)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with opener(path) as file:
        data = np.frombuffer(file.read_buffer(), np.uint64)
    start = int(data[0]) + 1
    return np.split(
        data[start:], lengths_to_offsets(data[1:start].astype(np.int64))[1:-1]
    )
