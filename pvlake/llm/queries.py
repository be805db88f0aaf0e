"""Jobs ``(spark, tables_dir) -> DataFrame`` over whole tables of documents and web pages."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm import (chat_format, decontamination, lexical_search, main_text, mixing, pseudonyms, quality_model, quality_rules, secret_scan, simhash,
                        token_counts, url_filter)
from pvlake.llm.tables import table

#: One document in so many is kept from training and tells how good a model is.
FOLDS = 5
#: Quality scores from here on mean a good text.
GOOD_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by form, all spans, and a digest of those found by form."""
    found = table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(by_form), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), count("entropy"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or with few edits."""
    return decontamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed draw by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train the quality model on the labelled documents that are not held out."""
    return quality_model.train(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, from a model trained on the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    weights = quality_weights(docs, table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_model.quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether fixed and learned quality rules keep it."""
    judged = quality_rules.judged(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "dropped_by")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document before and after its repeated lines are taken out."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's address is blocked or allowed, by rule or else by its characters."""
    return url_filter.judged_urls(table(spark, tables_dir, "pages"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with personal numbers, dates and addresses replaced by pseudonyms.

    The session's ``pvlake.pseudonym.key`` is the secret that links them.  Without it
    a random one is drawn for the run, so pseudonyms of two runs don't match.
    """
    key = spark.conf.get("pvlake.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(table(spark, tables_dir, "documents"), key)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    return lexical_search.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation: its turns, and what a model learns from it.

    ``turns_sha256`` covers role and text of every turn, each ended by a line break,
    ``loss_sha256`` all text that a model learns, without a separator.
    """
    text = chat_format.formatted(turns)
    plain = chat_format.escaping()[1]
    id_field = text.select("conv_id").limit(0).toArrow().schema.field("conv_id")
    counts = ("n_turns", "loss_chars", "formatted_chars")

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, key=itemgetter("conv_id")):  # the parts of a conversation follow each other
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss = length = 0
            for part in parts:
                for role, words in chat_format.read_turns(part["text"]):
                    said.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for span in part["learned"]:
                    words = plain(part["text"][span["start"]:span["end"]])
                    learned.update(words.encode())
                    loss += len(words)
                length += len(part["text"])
            found.append((conv_id, n_turns, loss, length, said.hexdigest(), learned.hexdigest()))
        types = [id_field.type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                             names=["conv_id", *counts, "turns_sha256", "loss_sha256"])

    schema = f"conv_id {text.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, turns_sha256 string, loss_sha256 string"
    return text.mapInArrow(of_partition, schema).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
