"""Hard negatives, ranked search and chat formatting against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pvlake.llm import chat_format, chat_template, hard_negatives, lexical_search
from pvlake.llm.queries import conversation_digests

VECTORS = "vec_id long, embedding array<float>, label int, score string, id string"  # two names clash with results


def _mined(rows: list[tuple], every: int, k: int = 5) -> set[tuple]:
    """The contract in plain Python: all scores of each anchor, sorted."""
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            whole[vec_id] = min(row, whole.get(vec_id, row))
    found = set()
    for a in (i for i in whole if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i) for i, (_, v) in whole.items() if i != a)
        for p, positive in [x for x in scored if whole[x[1]][0] == whole[a][0]][:k]:
            fits = [x for x in scored if whole[x[1]][0] != whole[a][0] and 80 * -p <= 100 * -x[0] <= 100 * -p]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:k], 1)}
    return found


def _negatives(spark, rows: list[tuple], every: int) -> list[tuple]:
    frame = spark.createDataFrame(rows, VECTORS)
    return [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize("tile", [7, 512])
def test_hard_negatives_are_those_of_all_scores(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ANCHORS", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 8 * tile)
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(3)]
    rows = [(k, [round(c + rng.gauss(0, .4), 1) for c in rng.choice(centres)], rng.randrange(4), "", "") for k in range(300)]
    rows += [(k, rows[3][1], k % 4, "", "") for k in range(300, 380)]  # many ties
    rows += [(None, [1.0] * 4, 1, "", ""), (400, None, 1, "", ""), (410, [1.0] * 4, None, "", ""), (420, [1.0, None], 1, "", ""),
             (430, [math.nan] * 4, 1, "", ""), (440, [math.inf] * 4, 1, "", ""), (450, [], 1, "", ""), (460, [2.0], 2, "", ""), rows[10], rows[10]]
    found = _negatives(spark, rows, 10)
    assert len(found) == len(set(found)) and set(found) == _mined(rows, 10)


def test_large_components_are_compared_exactly(spark):
    rows = [(k, [float(2 ** 20 + k), float(k % 3)], k % 2, "", "") for k in range(40)]
    assert set(_negatives(spark, rows, 10)) == _mined(rows, 10)


def test_tables_without_anchors_or_positives_give_no_negatives(spark):
    assert _negatives(spark, [], 10) == []
    assert _negatives(spark, [(10, [1.0], 1, "", ""), (11, [1.0], 2, "", "")], 10) == []


def _ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    held = [(i, Counter(split.findall((text or "").translate(lower)))) for i, text, *_ in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n_docs, total, frequency = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    found = set()
    for item, text in {(i, t or "") for i, t, *_ in items if i is not None}:
        scored = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in split.findall(text.translate(lower)) if t in c), doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scored if x[0])[:k], 1)}
    return found


@pytest.mark.parametrize("batch", [7, 10_000])
def test_ranking_is_that_of_all_scores(spark, batch):
    rng = random.Random(12)
    words = ["the", "The", "of", "été", "Été", "naïve", "x1", "a b", *("".join(rng.choices("abcdef", k=3)) for _ in range(80))]
    weights = [1 / (k + 1) for k in range(len(words))]

    def text(n: int) -> str:
        return "".join(w + rng.choice(" ,\n-\x00") for w in rng.choices(words, weights, k=n))
    docs = [(k, text(rng.choice([1, 5, 30, 300])), "", "") for k in range(300)]
    docs += [(k, docs[5][1], "", "") for k in range(300, 340)] + [(None, "the", "", ""), (400, None, "", ""), (401, " ,;", "", ""), (402, "of " * 50_000, "", "")]
    items = [(k, text(rng.choice([1, 2, 20, 60])), "") for k in range(25)] + [(30, None, ""), (31, "unheard", ""), (None, "the", ""), (32, docs[7][1], "")]
    items.append(items[0])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string, item_id string, score string"),
                                                spark.createDataFrame(items, "item_id long, text string, rank string"), k=6).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _ranked(docs, items, 6)


def test_joint_scores_skip_documents_that_single_ones_do_not():
    """Two terms that score high only apart bound a pair by less than their sum."""
    import numpy as np
    import pyarrow as pa
    lists = [pa.array(x, pa.list_(pa.int32())) for x in ([[0], [1], [0, 1]], [[9], [9], [1, 1]])]
    block = lexical_search._Block(pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([9, 9, 2]), *lists], names=["doc_id", "n_terms", "terms", "counts"]),
                                  np.array([1000, 1000]), 3, 20)
    pair = lexical_search._bound(block, ((0, 1), (1, 1)))
    assert max(block.highest(0), block.highest(1)) <= pair < block.highest(0) + block.highest(1)


def test_search_without_documents_or_queries(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


def _render(template: str, *messages: dict) -> str:
    return "".join(p[0] for p in chat_template.compiled(template)(messages) if p)


def test_template_language():
    each = "{% for m in messages %}"
    m = {"role": "user", "text": " Hi ", "n": None}
    assert _render(each + "{{ m.role + ':' + m['text'] | trim }}{% if not loop.last %}, {% endif %}{% endfor %}!", m, m) == "user:Hi, user:Hi!"
    assert _render(each + " {%- if not m.role == 'user' %}a{% elif m.text and (loop.first or false) %}b{% else %}c{% endif -%} {% endfor %}", m, m) == "bc"
    assert _render(each + "{{ m.n }}{{ m.missing.more }}{{ other }}{{ \"it's\" }}{% endfor %}", m) == "it's"
    assert _render("none", m) == "none" and _render(each + "x{% endfor %}") == ""


def test_constants_are_folded():
    functions = chat_template.OPERATORS | {f"|{n}": f for n, f in chat_template.FILTERS.items()}
    tree = chat_template.fold(chat_template.parse("a{{ 'b' + 'c' | upper }}{% if 'x' == 'y' %}no{% elif true %}d{% else %}no{% endif %}{{ none }}e"), functions)
    assert tree == (chat_template.Show(chat_template.Constant("abCde")),)


@pytest.mark.parametrize("template", ["{% for m in messages %}", "{% endif %}", "{{ m.role | exec }}", "{{ m.__class__() }}", "{{ 'a' 'b' }}", "{% import os %}",
                                      "{% for x in m.parts %}{% endfor %}", "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}", "{{ }}"])
def test_what_the_language_lacks_is_refused(template):
    with pytest.raises(chat_template.TemplateError):
        chat_template.compiled(template)


def test_escaping_gives_back_any_text():
    escape, plain = chat_format.escaping()
    rng = random.Random(13)
    pieces = [*chat_format.CONTROL, "<", "|", "\\", "[", "s>", "im_end|>", "INST]", "/", " ", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 8)))
        assert plain(escape(text)) == text and not any(c in escape(text) for c in chat_format.CONTROL)
    with pytest.raises(ValueError):
        chat_format.escaping(("<<a>>",))


TURNS = "conv_id long, turn int, role string, text string, part string, learned string"


def test_conversations_come_back_from_their_text(spark, monkeypatch):
    rng = random.Random(14)
    pieces = [*chat_format.CONTROL, "<|im_end", "\\", "word ", "\n", "é😀", "assistant"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "<|im_sep|>", None, ""]),
             rng.choice([None, "", "".join(rng.choices(pieces, k=9))]), "", "") for c in [None, *range(40)] for t in range(rng.randint(1, 6))]
    rows += [(50, t, "assistant", "long " * 60_000, "", "") for t in range(12)] + [(51, None, None, None, "", ""), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, TURNS)
    expected = {}
    for c in {r[0] for r in rows}:
        turns = sorted((r[1:4] for r in rows if r[0] == c), key=lambda r: tuple((x is not None, x) for x in r))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        expected[c] = len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()
    found = conversation_digests(frame).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in found} == expected and len(found) == len(expected)
    parts = chat_format.formatted(frame).filter("conv_id = 50").orderBy("part").collect()
    assert len(parts) > 1 and sum(len(p["text"]) for p in parts) == next(r["formatted_chars"] for r in found if r["conv_id"] == 50)
    assert conversation_digests(frame.limit(0)).count() == 0
