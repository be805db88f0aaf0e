"""From raw documents to a training mix, in stages that are each written before the next begins.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents with the same
columns, the last one the mix.  ``tables_dir`` holds the other tables that a stage
needs: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm import decontamination, mixing, quality_model, secret_scan, simhash
from pvlake.llm.queries import GOOD_SCORE, quality_weights
from pvlake.llm.tables import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for good.

    Null and empty texts score what the model expects of any text.
    """
    weights = quality_weights(docs, table(spark, tables_dir, "labels"))
    return docs.filter(quality_model.quality_score(F.col("text"), weights) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Wordless texts, null ones included, are copies of each other.  Rows may share an
    id: what counts is their texts.
    """
    return simhash.one_per_group(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item; null and empty texts contain none."""
    return decontamination.without_items(docs, table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; ``n_chars`` follows."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Build the mix: pieces of documents by output shard and slot; null and wordless texts have none."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mix."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, tables_dir), stage[0].replace(" ", "-")), STAGES, table(spark, tables_dir, "documents"))
