"""Finding benchmark items inside documents, small edits included.

By the q-gram lemma a passage within ``e`` edits of an item of ``m`` characters
shares at least ``m - q + 1 - q * e`` of its q-grams, and all of them lie on
neighbouring diagonals (place in the document less place in the item).  Shared
q-grams are counted in overlapping bands of diagonals; only bands that reach the
bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
#: Edits allowed per character of an item.
EDIT_RATE = 0.06
#: Characters of benchmark items indexed at a time; more items take further passes over the documents.
INDEX_CHARS = 2_000_000
#: Characters of a document examined at a time.
STRETCH = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_TABLE_BITS = 22
#: Pairs of places with the same q-gram that are counted at a time.
PAIRS = 1 << 20
# A cell's number stands beside its item's in one whole number, moved up so that it is never negative.
_CELL_BITS = 32
_MIDDLE = 1 << 31


def normalised(text: str | None) -> np.ndarray:
    """The text's code points in lower case, each run of white space one blank."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of ``Q`` characters."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        one = codes.astype(np.uint64) + np.uint64(1)
        two = one[:-1] * _BASE + one[1:]
        four = two[:-2] * _BASE**np.uint64(2) + two[2:]
        eight = four[:-4] * _BASE**np.uint64(4) + four[4:]
        both = eight[:len(codes) - Q + 1] * _BASE**np.uint64(4) + four[8:]
        return (both ^ (both >> np.uint64(31))) * _MIX


def _short_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` characters."""
    n = max(0, len(codes) - size + 1)
    keys = np.zeros(n, np.uint64)
    for k in range(size):
        keys = keys * _BASE + codes[k:k + n]
    return keys


def _within_word(a: int, b: int) -> bool:
    """Whether no word ends between two characters, in scripts that put blanks between words."""
    return all(chr(c).isalnum() and (c < 0xE00 or 0x1E00 <= c < 0x2000) for c in (a, b))


class ItemIndex:
    """The q-grams of a bounded set of items, for looking documents up in."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.ids = [i for i, _ in items]
        self.codes = [normalised(t) for _, t in items]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum((EDIT_RATE * sizes).astype(np.int64), np.maximum(sizes - Q, 0) // Q)
        self.bounds = np.maximum(1, sizes - Q + 1 - Q * self.edits)
        self.longest = int((sizes + self.edits).max(initial=0))
        self.short: dict[int, dict[bytes, list[int]]] = {}  # items without a q-gram, by length and characters
        for k, c in enumerate(self.codes):
            if 0 < len(c) < Q:
                self.short.setdefault(len(c), {}).setdefault(c.tobytes(), []).append(k)
        self.short_keys = {n: np.concatenate([_short_keys(np.frombuffer(c, "<u4"), n) for c in items]) for n, items in self.short.items()}
        grams = [_grams(c) for c in self.codes]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = np.unique(keys[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(keys))
        self.items = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many q-grams the text shares with an item, by item and cell of neighbouring diagonals.

        A text that repeats itself shares each of its q-grams with many places of an
        item, so pairs of places are counted some at a time.
        """
        grams = _grams(codes)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        key = np.searchsorted(self.keys, grams[at])
        same = key < len(self.keys)
        same[same] = self.keys[key[same]] == grams[at[same]]
        at, key = at[same], key[same]
        n = self.ends[key] - self.starts[key]
        cells, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS)) + 1):
            many = n[part]
            entry = np.repeat(self.starts[key[part]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            items, diagonals = self.items[entry], np.repeat(at[part], many) - self.places[entry]
            found = np.unique((items << _CELL_BITS) + diagonals // (self.edits[items] + 1) + _MIDDLE, return_counts=True)
            cells.append(found[0])
            counts.append(found[1])
        cells, place = np.unique(np.concatenate(cells), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(cells)).astype(np.int64)
        return cells >> _CELL_BITS, (cells & (1 << _CELL_BITS) - 1) - _MIDDLE, total


def _short_items(codes: np.ndarray, index: ItemIndex) -> dict[int, int]:
    """Items shorter than ``Q`` that the text contains as they are, in whole words."""
    found = {}
    for n, items in index.short.items():
        for at in np.flatnonzero(np.isin(_short_keys(codes, n), index.short_keys[n])):
            end = at + n
            if not (at and _within_word(codes[at - 1], codes[at]) or end < len(codes) and _within_word(codes[end - 1], codes[end])):
                found |= dict.fromkeys(items.get(codes[at:end].tobytes(), ()), 0)
    return found


def edit_distance(item: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """Fewest edits that turn the item into a passage of the text, on diagonals from ``low`` to ``high``.

    The passage may begin and end anywhere on these diagonals.
    """
    width = high - low + 1
    padded = np.full(len(item) + width, -1, np.int64)
    a, b = max(low, 0), min(len(text), low + len(padded))
    if b > a:
        padded[a - low:b - low] = text[a:b]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, c in enumerate(item):
        skipped = np.append(row[1:], len(item)) + 1  # a character of the item is missing
        row = np.minimum(row + (padded[i:i + width] != c), skipped)
        row = np.minimum.accumulate(row - steps) + steps  # the text has characters more
    return int(row.min())


def find_items(text: str | None, index: ItemIndex) -> dict[int, int]:
    """Items that the text contains, by their place in the index, with the fewest edits of any occurrence."""
    codes = normalised(text)
    found = _short_items(codes, index)
    for at in range(0, max(1, len(codes)), STRETCH):
        part = codes[at:at + STRETCH + index.longest]
        items, cells, counts = index.shared(part)
        follows = np.append((items[1:] == items[:-1]) & (cells[1:] == cells[:-1] + 1), False)[:len(items)]
        both = counts + np.where(follows, np.append(counts[1:], 0)[:len(items)], 0)  # a band is a cell and the next
        enough = both >= index.bounds[items]
        for item, cell in zip(items[enough], cells[enough]):
            step, least = index.edits[item] + 1, found.get(int(item))
            if least == 0:
                continue
            # an alignment may leave the band of its q-grams by the edits allowed
            edits = edit_distance(index.codes[item], part, int((cell - 1) * step), int((cell + 3) * step))
            if edits <= index.edits[item]:
                found[int(item)] = edits if least is None else min(edits, least)
    return found


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, index_chars: int) -> Iterator[ItemIndex]:
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    n = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // index_chars)
    for k in range(n):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).toLocalIterator()
        yield ItemIndex(sorted(((r["id"], r["text"]) for r in block), key=lambda r: (r[0] is None, r)))


def _items_in(text: Column, index: ItemIndex, spark) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id long, edits int>>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = shared.value
        for texts in batches:
            yield pd.Series([[{"item_id": index.ids[i], "edits": e} for i, e in sorted(find_items(t, index).items())] for t in texts], dtype=object)

    return of_batch(text)


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", index_chars: int = INDEX_CHARS) -> DataFrame:
    """Which documents contain which benchmark items.

    One row per document and item found in it: the document's id, ``item_id`` and
    ``edits``, the edits (of characters, in lower case, white space folded)
    between the item and the passage most like it.  An item counts as contained
    within ``EDIT_RATE`` edits per character.  Null texts contain nothing; items
    shorter than ``Q`` characters are found only as they are and in whole words.  Repeated documents and items are reported each.  The items are
    indexed ``index_chars`` characters at a time, so any number of them fits.
    """
    found = [docs.select(F.col(id_col).alias("id"), F.explode(_items_in(F.col(text_col), index, docs.sparkSession)).alias("of"))
             .select(F.col("id").alias(id_col), "of.item_id", "of.edits")
             for index in _item_blocks(benchmark, item_col, item_text_col, index_chars)]
    return reduce(DataFrame.unionByName, found) if found else docs.select(id_col, F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("edits")).limit(0)


def without_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", index_chars: int = INDEX_CHARS) -> DataFrame:
    """The documents that contain no benchmark item, all their columns as they are."""
    for index in _item_blocks(benchmark, item_col, item_text_col, index_chars):
        docs = docs.filter(F.size(_items_in(F.col(text_col), index, docs.sparkSession)) == 0)
    return docs
