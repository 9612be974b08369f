"""Learn a site's template by aligning its pages, and use it to extract each page's main content.

Pages are reduced to trees of *slots* and merged using simple tree matching (Yang, "Identifying
syntactic differences between two programs", 1991). In the merged tree, the *wrapper*, text that
recurs in a slot is template text, and the slots with the most variable text are the content.
"""

import json
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import accumulate, groupby

import numpy as np

from adweir.llm.dom import Block, Element

# A (label, child shapes) pair.
Shape = tuple[str, tuple]

# Above this limit, rare slots are pruned from the wrapper and their text is treated as variable.
MAX_SLOTS = 1_000
# Template text must appear on this fraction of the pages with its slot, and of those with content.
TEMPLATE_SHARE = 0.8

_PROSE = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())
_RECORDS = frozenset("li dd dt section article".split())
_UNNAMED_RUN, _MAX_RECORD_SHAPES = 6, 50
_RARE_SHARE = 0.25
# Small alignment tables are faster without NumPy. Large ones are chunked to limit memory use.
_PLAIN_CELLS, _CELLS_AT_ONCE = 1_000, 1 << 20
# Articles may share a paragraph by chance, so template text in content slots needs more evidence.
_MIN_PAGES, _MIN_PAGES_AMONG_CONTENT = 2, 5
# A slot shaped like the top-scoring one is part of the article at this fraction of the top score.
_SEQUEL_SHARE = 0.3
_RECORD_FACTOR = 0.2
_ARTICLE_FACTOR = 10
_HEADLINE_FACTOR = 5


@dataclass(slots=True, eq=False)
class Slot:
    """A node in a page tree or wrapper. Only leaves have text.

    ``chars`` is the total non-link character count across the ``pages`` that have the slot.
    ``texts`` counts the pages containing each text in this slot, keyed by length and checksum.
    ``recurring`` is the portion of ``chars`` that duplicates another page's text in this slot.
    """

    label: str
    children: list["Slot"] = field(default_factory=list)
    texts: dict[int, int] = field(default_factory=dict)
    pages: int = 1
    chars: int = 0
    repeated: bool = False
    recurring: int = 0
    blocks: list[Block] = field(default_factory=list)

    def shape(self) -> Shape:
        """Return the subtree's labels as nested tuples."""
        return self.label, tuple([child.shape() for child in self.children])

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in document order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)

    def dumps(self) -> str:
        """Serialize the tree's structure and statistics to JSON."""

        def serialize(slot: Slot) -> list:
            stats = slot.pages, slot.chars, slot.repeated, slot.recurring
            children = list(map(serialize, slot.children))
            return [slot.label, children, sorted(slot.texts.items()), *stats]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> "Slot":
        """Deserialize a tree from the JSON produced by :meth:`dumps`."""

        def deserialize(label: str, children: list, texts: list, *stats: int) -> Slot:
            return cls(
                label, [deserialize(*child) for child in children], dict(texts), *stats
            )

        return deserialize(*json.loads(text))


def page_slots(element: Element) -> Slot:
    """Build a slot tree, collapsing each run of paragraphs or similar records into one slot."""
    children = []
    for leaf_label, run in groupby(element.children, _classify_leaf):
        if leaf_label:
            block_lists = (
                part.children if isinstance(part, Element) else [part] for part in run
            )
            children.append(
                _make_leaf(
                    leaf_label, [block for blocks in block_lists for block in blocks]
                )
            )
        else:
            children += _collapse_repeated_slots(list(map(page_slots, run)))
    return Slot(element.label, children)


@lru_cache(maxsize=512)
def match_trees(first: Shape, second: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Return the size of the maximum matching and the index pairs of the matched children.

    The matching preserves labels, parent-child relationships and sibling order.
    """
    if first[0] != second[0]:
        return 0, ()
    if len(first[1]) * len(second[1]) > _PLAIN_CELLS:
        size, pairs = _match_children_vectorized(first[1], second[1])
        return size + 1, pairs
    best = [(0, ())] * (len(second[1]) + 1)
    for row, left_child in enumerate(first[1]):
        diagonal = best[0]
        for column, right_child in enumerate(second[1]):
            above = best[column + 1]
            choice = above if above[0] >= best[column][0] else best[column]
            if left_child[0] == right_child[0]:
                if (
                    score := diagonal[0] + match_trees(left_child, right_child)[0]
                ) > choice[0]:
                    choice = score, (*diagonal[1], (row, column))
            diagonal, best[column + 1] = above, choice
    return best[-1][0] + 1, best[-1][1]


def absorb(wrapper: Slot, other: Slot) -> Slot:
    """Merge a page or wrapper from the same site into ``wrapper``, pruning rare slots if needed."""
    _merge_slots(wrapper, other)
    slots = list(wrapper.walk())
    if len(slots) > MAX_SLOTS:
        retained = set(sorted(slots, key=lambda slot: -slot.pages)[:MAX_SLOTS])
        retained.update(
            slot for slot in slots if slot.pages >= _RARE_SHARE * wrapper.pages
        )
        for slot in slots:
            slot.children = [child for child in slot.children if child in retained]
    return wrapper


def align_slots(slot: Slot, wrapper_slot: Slot) -> Iterator[tuple[Slot, Slot]]:
    """Yield the (page slot, wrapper slot) pairs found by tree matching."""
    yield slot, wrapper_slot
    if slot.children:
        for left, right in match_trees(slot.shape(), wrapper_slot.shape())[1]:
            yield from align_slots(slot.children[left], wrapper_slot.children[right])


def main_text(page: Slot, wrapper: Slot | None) -> str:
    """Extract the page's headline and main content, excluding template text and menus."""
    alignment = dict(align_slots(page, wrapper)) if wrapper else {}
    scored_paths = list(_score_leaves([page], alignment, 1.0))
    if not scored_paths:
        return ""
    path = max(scored_paths, key=lambda candidate: candidate[0])[1]
    scores = {candidate[-1]: score for score, candidate in scored_paths}
    leaves = [
        leaf
        for part in _find_content_region(path, scores)
        for leaf in _iter_content_leaves(part, path, alignment)
    ]
    if not any(leaf.label == "h1" for leaf in leaves):
        headlines = [slot for slot in page.walk() if slot.label == "h1" and slot.blocks]
        leaves += [slot for slot in headlines if slot.blocks[0] < leaves[0].blocks[0]][
            -1:
        ]

    blocks, content_siblings = [], set(path[-2].children)
    base_threshold = _template_page_threshold(
        [alignment[slot] for slot in content_siblings if slot in alignment]
    )
    for leaf in leaves:
        is_content = leaf.label == "h1" or leaf in content_siblings
        if is_content or leaf.chars >= sum(block.link_chars for block in leaf.blocks):
            threshold = max(
                base_threshold, _MIN_PAGES_AMONG_CONTENT if is_content else _MIN_PAGES
            )
            wrapper_slot = alignment.get(leaf, leaf)
            threshold = max(threshold, TEMPLATE_SHARE * wrapper_slot.pages)
            blocks += [
                block
                for block in leaf.blocks
                if wrapper_slot.texts.get(_key(block), 0) < threshold
            ]
    return "\n".join(block.text for block in sorted(blocks))


def _match_children_vectorized(
    left: tuple[Shape, ...], right: tuple[Shape, ...]
) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Match children like :func:`match_trees`, with the same tie-breaking, vectorized by row."""
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    shape_ids: dict[Shape, int] = {}
    columns = np.array(
        [shape_ids.setdefault(shape, len(shape_ids)) for shape in right[prefix_len:]],
        int,
    )

    @lru_cache(maxsize=64)
    def get_match_sizes(shape: Shape) -> np.ndarray:
        sizes = [
            match_trees(shape, other)[0] if other[0] == shape[0] else 0
            for other in shape_ids
        ]
        return np.array(sizes, np.int32)[columns]

    def compute_row(previous: np.ndarray, row: int) -> np.ndarray:
        scores = previous.copy()
        match_scores = previous[:-1] + get_match_sizes(left[row])[: len(previous) - 1]
        np.maximum.accumulate(np.maximum(previous[1:], match_scores), out=scores[1:])
        return scores

    suffix_pairs, _ = _trace_back(
        compute_row, np.zeros(len(columns) + 1, np.int32), range(prefix_len, len(left))
    )
    pairs = [(i, i) for i in range(prefix_len)] + [
        (row, prefix_len + i) for row, i in reversed(suffix_pairs)
    ]
    return sum(match_trees(left[row], right[i])[0] for row, i in pairs), tuple(pairs)


def _trace_back(
    compute_row: Callable[[np.ndarray, int], np.ndarray],
    top_row: np.ndarray,
    rows: range,
) -> tuple[list[tuple[int, int]], int]:
    """Trace the best path from the last cell to ``top_row``, returning its pairs and end column."""
    if len(rows) > 1 and len(rows) * len(top_row) > _CELLS_AT_ONCE:
        upper = rows[: len(rows) // 2]
        lower = rows[len(rows) // 2 :]
        lower_pairs, column = _trace_back(
            compute_row, reduce(compute_row, upper, top_row), lower
        )
        upper_pairs, column = _trace_back(compute_row, top_row[: column + 1], upper)
        return lower_pairs + upper_pairs, column

    scores = list(accumulate(rows, compute_row, initial=top_row))
    pairs = []
    column = len(top_row) - 1
    for i in reversed(range(len(rows))):
        previous, current = scores[i], scores[i + 1]
        if previous[column] < current[column]:
            column = int(current.searchsorted(current[column])) - 1
            pairs.append((rows[i], column))
    return pairs, column


def _template_page_threshold(content: list[Slot]) -> float:
    """Return the number of pages a text must appear on to count as template text.

    If the content itself recurs, the pages are duplicates and the threshold is infinite.
    """
    prose = [slot for slot in content if slot.label != "h1"]
    if 3 * sum(slot.recurring for slot in prose) > sum(slot.chars for slot in prose):
        return math.inf
    return TEMPLATE_SHARE * max((slot.pages for slot in content), default=0)


def _key(block: Block) -> int:
    return len(block.text) - block.link_chars << 32 | zlib.crc32(block.text.encode())


def _classify_leaf(part: Element | Block) -> str | None:
    if isinstance(part, Block):
        return "#text"
    if part.tag == "h1" or part.label in _PROSE:
        if all(isinstance(child, Block) for child in part.children):
            return "h1" if part.tag == "h1" else "#prose"
    return None


def _make_leaf(label: str, blocks: list[Block]) -> Slot:
    keys = list(map(_key, blocks))
    chars = sum(key >> 32 for key in keys)
    return Slot(label, texts=dict.fromkeys(keys, 1), chars=chars, blocks=blocks)


def _collapse_repeated_slots(slots: list[Slot]) -> Iterator[Slot]:
    for label, run in groupby(slots, lambda slot: slot.label):
        first, *others = run
        if others and _are_records(label, [slot.shape() for slot in (first, *others)]):
            for other in others:
                _merge_slots(first, other)
            for slot in first.walk():
                slot.pages, slot.recurring, slot.texts = (
                    1,
                    0,
                    dict.fromkeys(slot.texts, 1),
                )
            first.repeated, others = True, []
        yield from (first, *others)


def _are_records(label: str, shapes: list[Shape]) -> bool:
    if label in _RECORDS or len(shapes) > _UNNAMED_RUN:
        return len(set(shapes)) <= _MAX_RECORD_SHAPES
    return "." in label and len(set(shapes)) == 1


def _merge_slots(slot: Slot, other: Slot) -> None:
    slot.pages += other.pages
    slot.chars += other.chars
    slot.repeated |= other.repeated
    slot.recurring += other.recurring + sum(
        key >> 32 for key in other.texts if key in slot.texts
    )
    slot.blocks += other.blocks
    for key, page_count in other.texts.items():
        slot.texts[key] = slot.texts.get(key, 0) + page_count
    if other.children:
        merged, left_start, right_start = [], 0, 0
        for left, right in match_trees(slot.shape(), other.shape())[1]:
            _merge_slots(slot.children[left], other.children[right])
            merged += (
                other.children[right_start:right] + slot.children[left_start : left + 1]
            )
            left_start, right_start = left + 1, right + 1
        slot.children = (
            merged + slot.children[left_start:] + other.children[right_start:]
        )


def _score_leaves(
    path: list[Slot], alignment: dict[Slot, Slot], factor: float
) -> Iterator[tuple[float, list[Slot]]]:
    """Yield (score, path) for each leaf with non-link text, based on its variable text per page.

    Record lists, such as comments and teasers, are penalized. Text next to a headline is boosted.
    """
    parent = path[-1]
    if _is_record(parent, alignment):
        factor *= _RECORD_FACTOR
    if _tag(parent) in ("article", "main"):
        factor *= _ARTICLE_FACTOR
    if any(child.label == "h1" for child in parent.children):
        factor *= _HEADLINE_FACTOR
    for child in parent.children:
        wrapper_slot = alignment.get(child, child)
        if child.children:
            yield from _score_leaves([*path, child], alignment, factor)
        elif child.chars:
            yield factor * (
                wrapper_slot.chars - wrapper_slot.recurring
            ) / wrapper_slot.pages, [*path, child]


def _find_content_region(path: list[Slot], scores: dict[Slot, float]) -> list[Slot]:
    """Return the article containing the top-scoring leaf, or else its section and similar ones."""
    if articles := [slot for slot in path if _tag(slot) == "article"]:
        return articles[-1:]
    for parent, slot in zip(path, path[1:-1]):
        same_label_count = sum(
            sibling.label == slot.label for sibling in parent.children
        )
        is_within_prose = _tag(slot) not in ("div", "td", "main") and _has_prose(parent)
        if (
            slot.repeated
            or ("." in slot.label and same_label_count > 1)
            or is_within_prose
        ):
            return [parent]
    *ancestors, section, leaf = path
    if not ancestors or len(section.children) > 1:
        return [section]

    has_headline = any(slot.label == "h1" for slot in ancestors[-1].children)
    is_paragraph = has_headline and leaf.label == "#text" and len(leaf.blocks) == 1

    def is_continuation(slot: Slot) -> bool:
        if _tag(slot) != _tag(section) or slot.shape()[1] != section.shape()[1]:
            return False
        meets_min_score = (
            scores.get(slot.children[0], 0) >= _SEQUEL_SHARE * scores[leaf]
        )
        return meets_min_score or (is_paragraph and slot.label == section.label)

    return list(filter(is_continuation, ancestors[-1].children))


def _iter_content_leaves(
    slot: Slot, path: list[Slot], alignment: dict[Slot, Slot]
) -> Iterator[Slot]:
    """Yield the leaves of a region, skipping record lists such as comments."""
    if slot.blocks:
        yield slot
    for child in slot.children:
        is_label_on_path = any(child.label == node.label for node in path)
        if is_label_on_path or _tag(child) != "div" or not _is_record(child, alignment):
            yield from _iter_content_leaves(child, path, alignment)


def _is_record(slot: Slot, alignment: dict[Slot, Slot]) -> bool:
    """Return whether the slot has multiple fields and repeats on any page of the site."""
    return len(slot.children) > 1 and (
        slot.repeated or alignment.get(slot, slot).repeated
    )


def _has_prose(slot: Slot) -> bool:
    return any(child.label == "#prose" for child in slot.children)


def _tag(slot: Slot) -> str:
    return slot.label.partition(".")[0]
