"""Each stage of the text pipeline on odd rows, all made up for the tests (the credential too)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(n))


ITEM = _text(99, 30)
GOOD = [(k, _text(k), "en", "ab"[k % 2], 9) for k in range(40)]
ODD = [(100, None, None, None, None), (101, "", "en", "a", 0), (102, " \n", "en", None, 2), GOOD[3], GOOD[3], (3, _text(1000), "en", "a", 9), (50, _text(1000), "en", "b", 9),
       (None, _text(1001), "en", "a", 9), (None, _text(1002), "en", "a", 9), (103, f"{_text(7, 20)} {ITEM} {_text(8, 20)}", "en", "a", 9),
       (104, _text(9) + " password = hunter2hunter2", "en", "a", 9)]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(GOOD + ODD, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, docs, tables_dir, name, stage):
    whole, none = stage(spark, docs, tables_dir), stage(spark, docs.limit(0), tables_dir)
    assert none.count() == 0 and whole.columns == none.columns
    if name != corpus_pipeline.STAGES[-1][0]:
        assert whole.columns == docs.columns
        assert (Counter(map(tuple, whole.collect())) - Counter(map(tuple, docs.collect()))).total() <= 1  # at most the redacted one differs


def test_one_text_of_each_group_stays(spark, docs, tables_dir):
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables_dir).collect()]
    texts = {text if (text or "").strip() else "" for _, text, *_ in GOOD + ODD}
    assert {text if (text or "").strip() else "" for _, text in kept} == texts and len(kept) == len(texts)
    assert (3, _text(1000)) in kept and (3, GOOD[3][1]) in kept and (100, None) in kept  # a shared id loses no text


def test_leaks_go_and_secrets_are_hidden(spark, docs, tables_dir):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables_dir)
    assert kept.count() == docs.count() - 1 and kept.filter("doc_id = 103").count() == 0
    hidden = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, tables_dir).collect()}
    assert "hunter2" not in hidden[104]["text"] and hidden[104]["n_chars"] == len(hidden[104]["text"]) and hidden[100]["text"] is None


def test_the_whole_pipeline_gives_texts_of_kept_documents(spark, docs, tables_dir):
    mixed = corpus_pipeline.run(spark, tables_dir).select("doc_id", "text").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] not in (3, 104, None)}
    assert mixed and all(r["text"] in texts[r["doc_id"]] for r in mixed if r["doc_id"] in texts) and 103 not in {r["doc_id"] for r in mixed}
