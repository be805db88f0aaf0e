"""Ranked search for words: the best documents for each query by rare, frequent and concentrated terms.

Documents are indexed once by the terms that the queries use.  Each task inverts
blocks of that index into lists by term, with the highest score of each term and of
pairs of terms in one document.  A query then skips every document that its
terms' highest scores cannot lift into the best found so far.  The bound of a pair
is the highest joint score in its intersection list, or the higher of the two terms
alone; it is lower than the sum of both, so more documents are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.tables import stored

#: Queries that one pass over the documents answers.
QUERIES = 10_000

# Letters in lower case, digits and everything beyond ASCII stay; all else separates terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each document holds each term of a vocabulary.

    Returns ``doc_id, n_terms, terms, counts`` for every document with an id and at
    least one term of any kind; ``terms`` are numbers of the vocabulary.
    """
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch["text"]:
                words = text.as_buffer().to_pybytes().translate(_FOLD).split() if text.is_valid else []
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                found += known
                counts += known.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    return rows.mapInArrow(of_partition, "doc_id long, n_terms long, terms array<int>, counts array<int>").filter("n_terms > 0")


class _Block:
    """The lists of a block of documents by term, with highest scores by term and by pair of terms."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = batch["doc_id"].to_numpy()
        self.pairs: dict[tuple[int, int], int] = {}
        spread = 75 + 25 * batch["n_terms"].to_numpy() * n_docs // n_terms
        lengths = batch["terms"].value_lengths().to_numpy()
        term, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(self.ids)), lengths)
        score = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * spread[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, ascending, and its score in each."""
        part = slice(self.ends[term], self.ends[term + 1])
        return self.doc[part], self.score[part]

    def highest(self, term: int) -> int:
        return int(self.postings(term)[1].max(initial=0))

    def at(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The scores of a term in the given documents, 0 where they lack it."""
        held, score = self.postings(term)
        if not len(held):
            return np.zeros(len(docs), np.int64)
        place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[place] == docs, score[place], 0)

    def joint(self, a: int, b: int) -> int:
        """The highest score that two terms have together in a document that holds both, 0 if none does."""
        if (a, b) not in self.pairs:
            docs, score = self.postings(a)
            other = self.at(b, docs)
            self.pairs[a, b] = int((score + other)[other > 0].max(initial=0))
        return self.pairs[a, b]


def _bound(block: _Block, unit: tuple[tuple[int, int], ...]) -> int:
    """The most that a term, or a pair of terms, with its repeats in the query can add to a document's score."""
    alone = [repeats * block.highest(term) for term, repeats in unit]
    if len(unit) == 1 or not all(alone):
        return max(alone)
    (a, m), (b, n) = unit
    both = min(m, n)
    joint = block.joint(a, b)
    return max(*alone, joint and both * joint + (m - both) * block.highest(a) + (n - both) * block.highest(b))


def _search(block: _Block, units: list[tuple[tuple[int, int], ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block that score ``least`` or more, and their scores."""
    bounds = sorted((bound, unit) for unit in units if (bound := _bound(block, unit)))
    skipped, rest = 0, 0
    while skipped < len(bounds) and rest + bounds[skipped][0] < least:  # these units alone lift no document far enough
        rest += bounds[skipped][0]
        skipped += 1
    scores = np.zeros(len(block.ids), np.int64)
    for _, unit in bounds[skipped:]:
        for term, repeats in unit:
            docs, added = block.postings(term)
            scores[docs] += repeats * added
    docs = np.flatnonzero(scores)
    scores = scores[docs]
    for bound, unit in reversed(bounds[:skipped]):
        hopeful = scores + rest >= least
        docs, scores = docs[hopeful], scores[hopeful]
        for term, repeats in unit:
            scores = scores + repeats * block.at(term, docs)
        rest -= bound
    found = scores >= max(least, 1)
    return block.ids[docs[found]], scores[found]


def _units(query: Counter[int], frequency: np.ndarray) -> list[tuple[tuple[int, int], ...]]:
    """A query's terms with their repeats, in pairs of neighbours from the most frequent term down.

    Frequent terms meet in many documents and in many queries, so their joint scores
    say most and are looked up again and again.
    """
    ordered = sorted(query, key=lambda t: (-frequency[t], t))
    return [tuple((t, query[t]) for t in sorted(ordered[k:k + 2])) for k in range(0, len(ordered), 2)]


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    With N documents of any terms, L terms in all of them, n terms in a document and
    df documents that hold a term, the term weighs w = floor(1000 ln((2N + 2) / (2df + 1))).
    Found tf times in a document it scores w * (10^9 tf div (1000 tf + 12 m)), where
    m = 75 + 25 n N div L.  A document scores the sum over the query's terms, repeats
    included.  Higher scores come first, then smaller ids; documents that score 0 are
    left out.

    Null texts hold no terms.  Documents and queries without an id take no part.
    Documents that share an id are ranked each by itself; a repeated query row counts
    once.  Queries are answered in blocks of bounded number, each with one pass over
    the texts and one over their index.
    """
    asked = (queries.select(F.col(query_id_col).alias("item_id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text"))
             .filter("item_id is not null").distinct())
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    results = [_ranked(docs, asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), k, id_col, text_col) for b in range(blocks)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _ranked(docs: DataFrame, asked: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """``ranked_documents`` for one block of queries."""
    items = [(row["item_id"], terms(row["text"])) for row in asked.orderBy("item_id", "text").collect()]
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, found in items for t in found}))}
    index = stored(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    total = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
        frequency[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * frequency + 1))).astype(np.int64)
    units = [_units(Counter(vocabulary[t] for t in found), frequency) for _, found in items]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in units]
        for batch in batches:
            block = _Block(batch, weights, total["docs"], total["terms"])
            for q, query in enumerate(units):
                ids, scores = best[q]
                new_ids, new_scores = _search(block, query, scores[-1] if len(scores) == k else 0)
                if len(new_ids):
                    ids, scores = np.append(ids, new_ids), np.append(scores, new_scores)
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [np.concatenate([b[c] for b in best] or [np.empty(0, np.int64)]) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), *map(pa.array, columns)], names=["query", "doc_id", "score"])

    found = index.mapInArrow(of_partition, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)],
                                              f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
