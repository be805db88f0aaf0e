"""Mixing the texts of several sources to target weights, in fixed-length blocks of words.

1. Each source's words are laid end to end, documents in pseudorandom order, and
   cut into blocks of ``block_words``.
2. A source's target gives it a number of slots in the mix.  Every slot falls on
   one of the output shards by a uniform draw, so a shard's counts by source are
   multinomial, given that every source's slots add up to its target.
3. A keyed permutation of each source's block numbers maps slots to blocks.  A
   source takes every block once before it takes any a second time.

Every draw is a hash of its seed, source and number: the same input gives the
same mix, on any cluster and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.columns import evaluate_once
from pvlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Documents of a source are laid out in this many stretches, which bounds the rows one task sorts.
STRETCHES = 1024
_ROUNDS = 16
_SLOT_RUN = 4096


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space.  Null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAPS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words each source gives to the mix: ``source, source_size, target, rank``.

    ``sizes`` has ``source, size``.  Sources in order of their names, null last,
    have the weights in turn and share ``total`` times all words by weight.  No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight, until none is above.  That ends with one level for all:
    taking sources by size per weight, those that the level of the rest would
    overfill are full, and the others have the level times their weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    fill = Window.orderBy("full_at", "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("weight", weight)
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (total * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy()))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"), "rank"))


def _permuted(x: Column, n: Column, *key: Column) -> Column:
    """A keyed pseudorandom permutation of the numbers from 0 to ``n - 1``, applied to ``x``.

    Each round pairs the numbers up by a reflection and swaps a pair or not by
    one hashed bit of its larger member, which is one to one whatever ``n`` is.
    """
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, other), turn, F.lit("swap"), *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x, swap)


def lay_out(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Where each document's words begin in its source: ``row, size, rank, at``.

    ``sizes`` has ``row`` (unique), ``id, source, size``; documents without words
    have no place.  The order within a source is that of a hash of the id.  Its
    running sum is taken per stretch of hashes and then over the stretches, so a
    source with a large share of all documents is not summed in one place.
    """
    ranks = targets.select(F.col("source").alias("of"), "rank")
    drawn = (sizes.filter("size > 0").join(ranks, F.col("source").eqNullSafe(F.col("of")))
             .select("row", "size", "rank", F.xxhash64(F.lit(seed), "id").alias("draw"))
             .withColumn("stretch", F.pmod("draw", F.lit(STRETCHES))))
    lengths = drawn.groupBy("rank", "stretch").agg(F.sum("size").alias("length"))
    starts = lengths.select("rank", "stretch", (F.sum("length").over(Window.partitionBy("rank").orderBy("stretch")) - F.col("length")).alias("start"))
    within = F.sum("size").over(Window.partitionBy("rank", "stretch").orderBy("draw", "size", "row").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (drawn.withColumn("within", within).join(starts, ["rank", "stretch"])
            .select("row", "size", "rank", (F.col("start") + F.col("within")).alias("at")))


def pieces(at: Column, size: Column, block_words: int = BLOCK_WORDS) -> Column:
    """How blocks cut a document that begins at word ``at`` of its source.

    An array of ``block, first, words``: the piece's first word in the document,
    from 0, and how many words it has.
    """
    def cut(block: Column) -> Column:
        first = F.greatest(block * block_words - at, F.lit(0))
        return F.struct(block.alias("block"), first.alias("first"), (F.least((block + 1) * block_words - at, size) - first).alias("words"))

    return F.transform(F.sequence(F.floor(at / block_words), F.floor((at + size - 1) / block_words)), cut)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The slots of the mix and the block in each: ``shard, rank, slot, block``.

    ``targets`` is the result of ``source_targets``.
    """
    n, slot = F.col("blocks"), F.col("slot")
    quotas = (targets.filter("source_size > 0")
              .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
              .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
              .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks))).filter("slots > 0"))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (quotas.select("rank", "blocks", "slots", "shards", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(_SLOT_RUN))).alias("from"))
            .repartition(tasks, "rank", "from"))  # few rows, but each stands for many slots
    slots = runs.select("rank", "blocks", "shards", F.explode(F.sequence("from", F.least(F.col("from") + _SLOT_RUN, "slots") - 1)).alias("slot"))
    return slots.select(F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "rank", "slot"), F.col("shards")).alias("shard"), "rank", "slot",
                        _permuted(F.pmod(slot, n), n, F.lit(seed), F.col("rank"), F.floor(slot / n)).alias("block")).hint("merge")  # far more rows than its source


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row, id, source, size`` of each document, stored; other columns are ignored, whatever their names."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing-sizes")


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes, without building it.

    One row per input row: the id, ``size`` (words), ``source_size``, ``target``
    (the words its source should give) and ``taken`` (the words the mix has of
    it, repeats counted).  Null and blank texts have size 0 and give nothing.
    """
    sizes = word_counts(docs, id_col, text_col, source_col)
    targets = stored(source_targets(sizes), "mixing-targets")
    cut = (lay_out(sizes, targets, seed).select("row", "rank", F.explode(pieces(F.col("at"), F.col("size"), block_words)).alias("piece"))
           .select("row", "rank", "piece.block", "piece.words"))
    times = draw_slots(targets, block_words, seed=seed).groupBy("rank", "block").agg(F.count("*").alias("times")).hint("merge")
    taken = cut.join(times, ["rank", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (sizes.join(taken, "row", "left").join(of, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself, one row per piece of a document in a slot.

    ``shard`` and ``slot`` say where the block goes, ``source`` and the id where
    the piece is from, ``first`` which of the document's words it begins with and
    ``text`` holds its words, joined by blanks.  The pieces of a slot, ordered by
    ``place``, make up its block.
    """
    kept = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.col(text_col).alias("text")), "mixing-texts")
    sizes = stored(kept.select("row", "id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")

    def with_text(words: Column, cut: Column) -> Column:
        return F.transform(cut, lambda p: F.struct(p["block"].alias("block"), p["first"].alias("first"),
                                                   F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")), " ").alias("text")))

    placed = kept.join(lay_out(sizes, targets, seed).select("row", "size", "rank", "at"), "row")
    split = evaluate_once(placed, words=words_of(F.col("text"))).drop("text")  # once per document, not per piece
    cut = (split.select("id", "source", "rank", "at", F.explode(with_text(F.col("words"), pieces(F.col("at"), F.col("size"), block_words))).alias("piece"))
           .select("id", "source", "rank", (F.col("at") + F.col("piece.first")).alias("place"), "piece.*"))
    return (cut.join(draw_slots(targets, block_words, seed=seed), ["rank", "block"])
            .select("shard", "rank", "slot", "place", "source", F.col("id").alias(id_col), "first", "text"))
