"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.llm.components import connected_components
from pvlake.llm.tables import stored

BITS = 64
HASH_SEED = 42
#: Above this many fingerprints, a bucket is linked through shared neighbours instead of pairs.
DENSE_BUCKET = 500
_BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    The text is lower-cased (A to Z) and cut at ASCII white space; each run of
    ``shingle_words`` words, joined by blanks, is hashed, repeats included.  A
    shorter text is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, _BLOCK):
        runs = [words[at + k: min(n, at + _BLOCK) + k] for k in range(shingle_words)] if n > 1 or len(words) == shingle_words else [[b" ".join(words)]]
        hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in zip(*runs)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a text column, as a LONG."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text.cast("binary"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """``2^(radius+1) - 1`` bit masks such that fingerprints within ``radius`` agree under one of them.

    Each bit gets a non-zero label of ``radius + 1`` bits, and the mask of a
    non-zero vector ``v`` holds the bits whose label has an odd number of ones in
    common with ``v``.  Up to ``radius`` differing bits state ``radius`` linear
    equations for ``v`` in ``radius + 1`` unknowns, so some non-zero ``v`` solves
    them all: its mask leaves out every differing bit.
    """
    vectors = range(1, 1 << (radius + 1))
    labels = [1 + i % len(vectors) for i in range(bits)]
    return [_signed(sum(1 << i for i, x in enumerate(labels) if (x & v).bit_count() % 2)) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, radius: int = 3, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``prints`` (distinct, column ``print``) within ``radius`` bits.

    Fingerprints that agree under a covering mask share a bucket.  In a bucket of
    up to ``dense_bucket`` fingerprints the pairs within the radius are the links.
    A larger bucket would have too many pairs, so each fingerprint there visits
    the values a few bit flips away: two fingerprints within ``radius`` meet at a
    value at most ``radius // 2`` flips from one of them, and all that meet at
    such a value are within ``radius`` of that one, which they are linked to.
    The links differ from those of a small bucket, what they connect does not.
    """
    spark = prints.sparkSession
    masks = covering_masks(radius)
    keys = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keys.join(shared, ["mask", "key"]), "simhash-buckets")

    small = members.filter(F.col("n") <= dense_bucket)
    pairs = (small.select("mask", "key", F.col("print").alias("a"))
             .join(small.select("mask", "key", F.col("print").alias("b")), ["mask", "key"])
             .filter((F.col("a") < F.col("b")) & (_distance("a", "b") <= radius)).select("a", "b"))

    near = radius // 2
    free = [[i for i in range(BITS) if not m >> i & 1] for m in masks]
    flips = spark.createDataFrame(
        [(k, _signed(sum(1 << i for i in c)), n <= near) for k, bits in enumerate(free) for n in range(radius - near + 1) for c in combinations(bits, n)],
        "mask int, flip long, near boolean")
    visits = (members.filter(F.col("n") > dense_bucket).join(F.broadcast(flips), "mask")
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), "near").distinct())
    hubs = visits.filter("near").groupBy("value").agg(F.min("print").alias("hub"))
    met = visits.join(hubs, "value").filter("print <> hub").select("print", "hub")
    return pairs.union(met).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 3, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns one row per input row: the id, ``print`` (the fingerprint as a LONG),
    ``component_id``, the smallest id of its group, itself included, and ``root``, a
    fingerprint that names the group also where ids repeat across groups.  Other
    columns of ``docs`` are ignored, whatever their names.  Null and wordless texts
    have fingerprint zero and are linked like any other.  Rows with a null id take
    part and have their group's id, null if no member has one.
    """
    hashed = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")), "simhash-prints")
    prints = hashed.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(prints.select("print"), radius, dense_bucket))
    grouped = (prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("root", F.coalesce("root", "print")))
    groups = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    component = grouped.join(groups, "root").select("print", "component_id", "root")
    return hashed.join(component, "print").select(F.col("id").alias(id_col), "print", "component_id", "root")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One whole row of each group of near duplicates: the one with the smallest id, null ids last.

    Rows are chosen by group, not by id, so texts that share an id across groups stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    order = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), "print")
    chosen = groups.groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.id").alias("chosen id"), F.col("first.print").alias("chosen print"))
    printed = docs.withColumn("its print", fingerprint(F.col(text_col), shingle_words))
    same = (F.col("its print") == F.col("chosen print")) & F.equal_null(F.col(id_col), F.col("chosen id"))
    return printed.join(chosen, same, "left_semi").dropDuplicates(["its print"]).drop("its print")
