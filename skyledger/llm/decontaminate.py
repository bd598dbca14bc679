"""Find benchmark passages in training documents, a few substituted words notwithstanding.

Words are compared in lower case without punctuation. Two fixed masks each pick
six of eight or nine neighbouring words and ignore the others; their hashes
(spaced seeds) are joined between the benchmark and the documents. Together the
masks hit every 13-word window in which at most two words were substituted. A
hit fixes how a benchmark item lies against a document, and that alignment is
then verified word by word: an overlap is a stretch made of 13-word windows in
which at least 11 words agree. Items of 4 to 12 words must occur whole, with one
substituted word at most from 8 words on; their first and last four words serve
as seeds. Fewer words are no passage and match nothing.

Texts and items may repeat a word or sentence many times. Inside a stretch that
repeats an earlier one of the same text, seeds are left out: whatever they would
find lies against the earlier stretch as well.

The benchmark is indexed in blocks of bounded size. Each block is broadcast to
one pass over the documents, so neither side is shuffled and memory does not
grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.staging import staged
from skyledger.llm.words import PUNCTUATION, mixed, split_words, text_slices

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Seeds of items that are shorter than a window.
SHORT_MASK = (0, 1, 2, 3)
WINDOW, EQUAL_IN_WINDOW = 13, 11
SHORTEST_ITEM, SHORTEST_INEXACT = 4, 8
#: Seeds kept at both ends of a repeated stretch, so that every window across its ends keeps its own.
MARGIN = WINDOW + 9
OVERLAP = "array<struct<item_id bigint, first_word int, n_words int, n_equal int>>"


class _Index(NamedTuple):
    """One block of benchmark items: their words, and where each spaced seed occurs."""

    items: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]
    filters: list[np.ndarray]


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words at every place where the whole mask fits."""
    count = len(hashes) - mask[-1]
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for number, offset in enumerate(mask):
        total += hashes[offset:offset + count] * np.uint64(0x9E3779B97F4A7C15 * (2 * number + 1) % 2**64)
    return mixed(total)


def _places(bounds: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Places where the mask stays within one text."""
    fits = np.maximum(np.diff(bounds) - mask[-1], 0)
    first = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(fits)[:-1])), fits)
    return first + np.arange(fits.sum())


def _short_places(bounds: np.ndarray) -> np.ndarray:
    """Places of the first and the last four words of short items."""
    size = np.diff(bounds)
    short = (size >= SHORTEST_ITEM) & (size < WINDOW)
    return np.unique(np.concatenate((bounds[:-1][short], bounds[1:][short] - len(SHORT_MASK))))


def _repeating(places: np.ndarray, seeds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which seeds lie well inside a stretch that repeats an earlier one of the same text; ``places`` ascend."""
    text = np.searchsorted(bounds, places, "right")
    order = np.lexsort((places, seeds, text))
    same = (np.diff(seeds[order]) == 0) & (np.diff(text[order]) == 0)
    back = np.zeros(len(places), np.int64)
    back[order[1:]] = np.where(same, np.diff(places[order]), 0)
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 1) | (np.diff(back) != 0) | (np.diff(text) != 0))))
    length = np.diff(np.append(starts, len(places)))
    within = np.arange(len(places)) - np.repeat(starts, length)
    return (back > 0) & (within >= MARGIN) & (within < np.repeat(length, length) - MARGIN)


def _index(items: list, texts: list[str]) -> _Index:
    words = split_words(pa.array([t.encode() for t in texts], pa.binary()), PUNCTUATION)
    seeds, filters = [], []
    for mask in (*MASKS, SHORT_MASK):
        places = _short_places(words.bounds) if mask is SHORT_MASK else _places(words.bounds, mask)
        values = _seeds(words.hashes, mask)[places] if len(places) else np.zeros(0, np.uint64)
        if len(places):
            own = ~_repeating(places, values, words.bounds)
            places, values = places[own], values[own]
        order = np.argsort(values, kind="stable")
        seeds.append((values[order], places[order]))
        table = np.zeros(1 << 20, bool)
        table[values >> np.uint64(44)] = True
        filters.append(table)
    return _Index(items, words.hashes, words.bounds, seeds, filters)


def _alignments(hashes: np.ndarray, bounds: np.ndarray, index: _Index) -> np.ndarray:
    """Distinct (text, item, offset of the item's first word in the text) that share a seed."""
    found = [np.zeros((0, 3), np.int64)]
    for mask, (values, places), table in zip((*MASKS, SHORT_MASK), index.seeds, index.filters):
        if not len(values):
            continue
        seeds = _seeds(hashes, mask)
        at = np.flatnonzero(table[seeds >> np.uint64(44)])
        low, high = np.searchsorted(values, seeds[at], "left"), np.searchsorted(values, seeds[at], "right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        if len(at):
            own = ~_repeating(at, seeds[at], bounds)
            at, low, count = at[own], low[own], count[own]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, at = places[np.repeat(low, count) + inner], np.repeat(at, count)
        text = np.searchsorted(bounds, at, "right") - 1
        within = at + mask[-1] < bounds[text + 1]
        item = np.searchsorted(index.bounds, place, "right") - 1
        rows = np.stack([text, item, at - bounds[text] - place + index.bounds[item]], axis=1)[within]
        found.append(np.unique(rows, axis=0))
    return np.unique(np.concatenate(found), axis=0)


def _verified(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word in the text, length and equal words of the overlap on one alignment."""
    start, end = max(0, shift), min(len(text), shift + len(item))
    window = min(WINDOW, len(item))
    if end - start < window or window < SHORTEST_ITEM:
        return None
    equal = text[start:end] == item[start - shift:end - shift]
    sums = np.concatenate(([0], np.cumsum(equal)))
    least = EQUAL_IN_WINDOW if window == WINDOW else window - (window >= SHORTEST_INEXACT)
    good = np.flatnonzero(sums[window:] - sums[:-window] >= least)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + window
    return start + first, last - first, int(sums[last] - sums[first])


def _overlaps(column: pa.Array, index: _Index) -> Iterator[list[dict]]:
    for part in text_slices(column):
        words = split_words(part, PUNCTUATION)
        found: dict[int, dict] = {}
        for text, item, shift in _alignments(words.hashes, words.bounds, index).tolist():
            overlap = _verified(words.hashes[words.bounds[text]:words.bounds[text + 1]],
                                index.words[index.bounds[item]:index.bounds[item + 1]], shift)
            best = found.setdefault(text, {})
            if overlap and overlap[2] > best.get(item, (0, 0, 0))[2]:
                best[item] = overlap
        for text in range(len(part)):
            yield [{"item_id": index.items[item], "first_word": first, "n_words": words_, "n_equal": equal}
                   for item, (first, words_, equal) in found.get(text, {}).items()]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_characters: int) -> Iterator[_Index]:
    items, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_column).cast("bigint"), F.lower(F.coalesce(F.col(text_column), F.lit(""))))
    for item, text in rows.distinct().toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= block_characters:
            yield _index(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield _index(items, texts)


def _overlap_column(documents: DataFrame, text_column: str, index: _Index) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(OVERLAP)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()),
                                   ("n_words", pa.int32()), ("n_equal", pa.int32())]))
        for batch in batches:
            yield pa.array(_overlaps(batch, shared.value), kind)

    return find(F.lower(F.coalesce(F.col(text_column), F.lit(""))).cast("binary"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text",
                       block_characters: int = 8_000_000) -> DataFrame:
    """One row per document row and benchmark item that overlap, with the best overlap of the pair.

    Returns the document's id, ``item_id``, ``first_word`` (place of the overlap in the
    document, in words), ``n_words`` and ``n_equal``. NULL and empty texts overlap
    with nothing; repeated documents each give their rows; repeated items count once.
    """
    empty = documents.select(F.col(id_column), F.inline(F.lit(None).cast(OVERLAP)))
    for index in _blocks(benchmark, item_id_column, item_text_column, block_characters):
        found = documents.select(F.col(id_column), _overlap_column(documents, text_column, index).alias("overlaps"))
        empty = empty.union(found.select(F.col(id_column), F.inline("overlaps")))
    return empty


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text",
                      block_characters: int = 8_000_000) -> DataFrame:
    """Documents, with all their columns, that overlap with no benchmark item."""
    for number, index in enumerate(_blocks(benchmark, item_id_column, item_text_column, block_characters)):
        if number:
            documents = staged(documents, "decontaminated")
        documents = documents.where(F.size(_overlap_column(documents, text_column, index)) == 0)
    return documents
