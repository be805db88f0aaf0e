"""Counting tokens of texts that change, without encoding them anew.

A byte-pair encoder first cuts a text into pre-tokens and encodes each alone.  A
document keeps the sizes of its pre-tokens, gathered into leaves, and their sums
in a binary tree.  An edit changes the pre-tokens it touches and, at most, some
beside it: only those are cut and encoded again, and only the sums above their
leaves change.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the public byte-level encodings cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for a library that counts four control characters as white space.
_CUT = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: A pre-token depends on this many characters after its end.
LOOKAHEAD = 2
LEAF = 32
_REMEMBERED = 1 << 17


class Encoder(dict):
    """Token counts of pre-tokens; remembers those it has met lately."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = n = len(self.encode(word))
        return n


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file of ranks, made once per worker."""
    return Encoder(path)


def _sizes(words: list[str], encoder: Encoder) -> np.ndarray:
    """A row of characters and tokens for each pre-token."""
    return np.array([list(map(len, words)), list(map(encoder.__getitem__, words))], np.int64).T.reshape(-1, 2)


def _gathered(sizes: np.ndarray, leaves: int) -> np.ndarray:
    """The rows summed into so many leaves of about equal numbers of rows."""
    return np.add.reduceat(sizes, np.arange(leaves) * len(sizes) // leaves) if len(sizes) else np.zeros((1, 2), np.int64)


def _pairs(level: np.ndarray) -> np.ndarray:
    return np.add.reduceat(level, np.arange(0, len(level), 2))


class TokenTree:
    """Characters and tokens of a text's pre-tokens, summed in a binary tree over leaves of them.

    ``levels[0]`` has a row ``(characters, tokens)`` for each leaf, the last level
    one for the whole text.
    """

    def __init__(self, leaves: np.ndarray) -> None:
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            self.levels.append(_pairs(self.levels[-1]))

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        sizes = _sizes(_CUT.findall(text), encoder)
        return cls(_gathered(sizes, -(-len(sizes) // LEAF)))

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][0, 1])

    def edited(self, text: str, edits: list[tuple[int, int, str]], encoder: Encoder) -> tuple[str, TokenTree, int]:
        """Replace each ``text[start:end]`` by a new text.

        ``edits`` are ``(start, end, new)`` in ascending order and do not overlap; one
        pass applies them all.  Each is encoded from the leaf it begins in up to the
        first leaf behind it that the new text is cut at again.  Returns the new text,
        its tree, and how many characters were encoded.  This tree is used up.
        """
        pieces, at = [], 0
        for start, end, new in edits:
            pieces += [text[at:start], new]
            at = end
        changed, old = "".join([*pieces, text[at:]]), self.levels[0]
        bounds = [0, *np.cumsum(old[:, 0]).tolist()]  # where each leaf began, and the end
        leaves, settled, shift, encoded, k = [], 0, 0, 0, 0
        spans, moved = [], False  # leaves encoded anew, and whether later ones have other numbers now
        while k < len(edits):
            first = max(settled, min(len(old), bisect_right(bounds, max(0, edits[k][0] - LOOKAHEAD))) - 1)
            leaves.append(old[settled:first])
            place = begin = bounds[first] + shift
            last, behind, words = first, -1, []  # leaves from ``last`` on may stay, if they begin ``behind`` the edit
            while True:
                while True:
                    if last < len(old) and behind >= 0 and (last == first or bounds[last] < behind or bounds[last] + shift < place):
                        last += 1
                    elif k < len(edits) and (behind < 0 or edits[k][0] < bounds[last] or bounds[last] + shift < place):
                        start, behind, new = edits[k]
                        shift, k = shift + len(new) - (behind - start), k + 1
                    else:
                        break
                if place >= len(changed) or place == bounds[last] + shift:
                    break
                match = _CUT.match(changed, place)
                words.append(match[0])
                place = match.end()
            sizes, room = _sizes(words, encoder), last - first
            if not room <= len(sizes) <= 4 * LEAF * room:
                room, moved = -(-len(sizes) // LEAF), True
            if room:
                leaves.append(_gathered(sizes, room))
            spans.append((first, last))
            settled, encoded = last, encoded + place - begin
        leaves = np.concatenate([*leaves, old[settled:]])
        if moved:
            return changed, TokenTree(leaves if len(leaves) else np.zeros((1, 2), np.int64)), encoded
        self.levels[0] = leaves
        for first, last in spans:
            for below, level in zip(self.levels, self.levels[1:]):  # only the sums above these leaves change
                first, last = first // 2, (last + 1) // 2
                level[first:last] = _pairs(below[2 * first:2 * last])
        return changed, self, encoded


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that take out the lines that an earlier line equals, each with its line end."""
    seen, found, at = set(), [], 0
    for line in text.splitlines(keepends=True):
        if line.strip():
            if (key := line.strip()) in seen:
                found.append((at, at + len(line), ""))
            seen.add(key)
        at += len(line)
    return found


def _ranks(path: str | None) -> Encoder:
    return encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def counts_before_and_after(text: Column, ranks_path: str | None = None) -> Column:
    """Tokens of a text, and of what is left when its repeated lines go.

    A struct of ``n_tokens``, ``n_edits`` (lines taken out), ``n_tokens_after`` and
    ``n_chars_encoded`` (characters encoded for all edits together).  Null and
    empty texts have none.  ``ranks_path`` is a file of byte-pair ranks that every
    executor can read; by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names there.
    """
    @F.pandas_udf("n_tokens long, n_edits long, n_tokens_after long, n_chars_encoded long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = _ranks(ranks_path)
        for texts in batches:
            rows = []
            for text in texts:
                tree = TokenTree.of(text or "", ranks)
                before, edits = tree.tokens, repeated_lines(text or "")
                _, tree, encoded = tree.edited(text or "", edits, ranks)
                rows.append((before, len(edits), tree.tokens, encoded))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded"])

    return of_batch(text)


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``counts_before_and_after`` of every document: the id and its fields.  Other columns are ignored."""
    return docs.select(F.col(id_col), counts_before_and_after(F.col(text_col), ranks_path).alias("of")).select(id_col, "of.*")


_COUNTED = "text string, n_tokens long, leaves array<array<long>>"


def counted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Documents with their token counts and what it takes to keep these exact: ``id, text, n_tokens, leaves``.

    ``leaves`` has the characters and tokens of each run of pre-tokens.  Null texts
    become empty.
    """
    @F.pandas_udf("n_tokens long, leaves array<array<long>>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = _ranks(ranks_path)
        for texts in batches:
            trees = [TokenTree.of(t, ranks) for t in texts]
            yield pd.DataFrame({"n_tokens": [t.tokens for t in trees], "leaves": [t.levels[0].tolist() for t in trees]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), text.alias("text")).withColumn("of", of_batch("text")).select(id_col, "text", "of.*")


def recounted(documents: DataFrame, edits: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``counted`` documents after a table of edits, encoding only what the edits touch.

    ``edits`` has the documents' id column, under its name, and ``start``, ``end`` and
    ``new``: ``text[start:end]`` becomes ``new``.  All places are those of the text
    before the edits.  Of edits that overlap the first counts, by place and then
    length; places beyond the text mean its end, a null ``new`` is empty, and edits
    without a place do nothing.  Adds ``n_chars_encoded``, 0 for documents without an
    edit, which are not touched at all.
    """
    id_col = documents.columns[0]
    by_id = (edits.filter("start >= 0 and end >= start").groupBy(id_col)
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", F.coalesce("new", F.lit("")).alias("new")))).alias("edits")))

    @F.pandas_udf(f"{_COUNTED}, n_chars_encoded long")
    def of_batch(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        ranks = _ranks(ranks_path)
        for texts, leaves, changes in batches:
            rows = []
            for text, old, wanted in zip(texts, leaves, changes):
                usable, at = [], 0
                for e in wanted:
                    start, end = min(e["start"], len(text)), min(e["end"], len(text))
                    if start >= at:
                        usable.append((start, end, e["new"]))
                        at = end
                text, tree, encoded = TokenTree(np.array([list(x) for x in old], np.int64)).edited(text, usable, ranks)
                rows.append((text, tree.tokens, tree.levels[0].tolist(), encoded))
            yield pd.DataFrame(rows, columns=["text", "n_tokens", "leaves", "n_chars_encoded"])

    changed = documents.join(by_id, id_col).select(id_col, of_batch("text", "leaves", "edits").alias("of")).select(id_col, "of.*")
    same = documents.join(by_id, id_col, "left_anti").select(id_col, "text", "n_tokens", "leaves", F.lit(0).cast("long").alias("n_chars_encoded"))
    return changed.unionByName(same)
