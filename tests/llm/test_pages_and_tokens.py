"""Page texts, URL verdicts and token counts, on rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from pvlake.llm import main_text, token_counts, url_filter


def test_main_text_leaves_out_what_surrounds_it(spark):
    article = "<h1>Title</h1><p>First paragraph with a <a href=x>link</a> &amp; enough   text to be one.<p>Short.<br>Line</p>"
    around = ("<head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
              "<div class='cookie-notice'>We use cookies and tell you so at some length here.</div>{}"
              "<div id=comments><p>A reader's long comment about the article and other things.</p></div><aside>See also</aside>"
              "<form>Name <input></form><footer>&copy; Someone</footer>")
    expected = "Title\nFirst paragraph with a link & enough text to be one.\nShort. Line"
    pages = [around.format(f"<article>{article}</article>"), around.format(f"<div class=content>{article}</div>"), None, "", "<p", "plain words"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").select("page_id", main_text.extracted(F.col("html")).alias("t"))
    assert [r["t"] for r in rows.orderBy("page_id").collect()][:4] == [expected, expected, "", ""]
    assert main_text.main_text("plain words") == "plain words"


def test_wrappers_named_like_surroundings_keep_the_article():
    paragraphs = [f"Paragraph {k} of the article, with enough words in it to be running text." for k in range(6)]
    article, expected = "".join(f"<p>{p}</p>" for p in paragraphs), "\n".join(paragraphs)
    around = "<div class=sidebar><p>About the author of these pages.</p></div><form><label>Search</label></form><footer>Someone</footer>"
    widgets = "".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in paragraphs)
    pages = [f"<form id=aspnetForm><nav>Menu</nav><div>{article}</div>{around}</form>", f"<div class=has-sidebar><div>{article}</div>{around}</div>",
             f"<div class='content-sidebar-wrap'><main>{article}</main>{around}</div>", widgets + around,
             f"<main>{article}<ol class=comment-list>" + f"<li><article>{'A long comment by a reader. ' * 9}</article>" * 3 + f"</ol></main>{around}"]
    assert [main_text.main_text(f"<body>{p}</body>") for p in pages] == [expected] * len(pages)


def test_short_paragraphs_with_links_belong_to_the_article():
    sizes = [200, 1400, 150, 1800, 120, 1600, 300, 180, 160, 140]
    link = "<a href=/x>twenty letters here!</a>"
    article = "".join(f"<p>{('word ' * (n // 5)).strip()} {link if k in (0, 8) else 'end'}</p>" for k, n in enumerate(sizes))
    menu = "<div><a href=/>Home</a> <a href=/a>About these pages</a></div>"
    lines = main_text.main_text(f"<body>{menu}<div class=text>{article}</div>{menu}</body>").split("\n")
    assert len(lines) == len(sizes) and all(x.startswith("word") for x in lines)


PARAGRAPHS = [f"Paragraph {k} of the article, with enough words in it to be running text." for k in range(6)]
ARTICLE, TEXT = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(("page", "expected"), [
    (f"<html><head><title>T</title><meta charset=utf-8><body>{ARTICLE}", TEXT),
    (f"<html><head><title>T</title>{ARTICLE}", TEXT),
    (f"<head><title>T</title>{PARAGRAPHS[0]}<body>{ARTICLE}", f"{PARAGRAPHS[0]}\n{TEXT}"),
    (f"<body><article><p>Before <svg/>after</p>{ARTICLE}</article>", f"Before after\n{TEXT}"),
    (f"<body><article><p>Before <svg><path d=x/><g></g></svg>after</p>{ARTICLE}</article>", f"Before after\n{TEXT}"),
    (f"<body><article><p>Before <select><option>a<option>b</select>after</p>{ARTICLE}</article>", f"Before after\n{TEXT}"),
    (f"<body><article>{ARTICLE}<section class=related-work>{ARTICLE}</section><div id=search-strategy>{ARTICLE}</div></article>", "\n".join([TEXT] * 3)),
    (f"<body><article>{ARTICLE}<div class=related><a href=/x>{PARAGRAPHS[0]}</a></div></article>", TEXT),
    (f"<body><article>{ARTICLE}</article><article>{ARTICLE}</article><footer>Someone</footer>", f"{TEXT}\n{TEXT}"),
])
def test_articles_are_whole_on_pages_with_odd_markup(page, expected):
    assert main_text.main_text(page) == expected


@pytest.mark.parametrize("page", ["<div class=comment>text ", "<article>text ", "<section></b>", "<div class=related-nav><p class=share>", "<svg><g/>", "<select><option>"])
def test_nesting_without_end_takes_time_in_proportion(page):
    main_text.main_text(page * 50_000)


def test_urls_are_judged_like_known_ones(spark):
    """No host here has a word of the built-in list.  All addresses are made up."""
    rng = random.Random(2)
    fair = ["garden", "river", "school", "museum", "recipe", "weather", "history", "letters", "village", "science"]
    foul = ["lottery", "jackpot", "roulette", "payday", "slots"]

    def address(words):
        return f"https://{rng.choice(words)}-{rng.choice(words)}.example/{rng.choice('abcdef')}{rng.randrange(999)}"

    known = [(address(fair), False) for _ in range(600)] + [(address(foul), True) for _ in range(200)] + [(None, True), ("https://x.example/", None)]
    pages = [(k, address(foul if k % 4 == 0 else fair)) for k in range(200)] + [(200, None), (201, "https://slots.example.net/en/")]
    found = url_filter.judged_urls(spark.createDataFrame(pages, "page_id int, url string"), known=spark.createDataFrame(known, "url string, rejected boolean"))
    blocked = {r["page_id"] for r in found.collect() if r["verdict"] == "block"}
    assert found.count() == 202 and {200, 201}.isdisjoint(blocked)
    assert len(blocked & set(range(0, 200, 4))) >= 48 and len(blocked - set(range(0, 200, 4))) <= 3


def test_urls_by_rule_and_by_characters(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["th", "er", "on", "an", "re"], k=3))
    rows = [(k, f"https://{word()}.example.com/en/{k}") for k in range(400)]
    rows += [(1000 + k, f"http://{rng.choice(['casino', 'big-casino'])}-{k % 9}.example.com/{k}") for k in range(60)]
    rows += [(2000, "http://A.Example.NET/en/x?q#f"), (2001, "http://a.net/x"), (2002, "http://net"), (2003, None), (2004, "no address"), (2005, "http://casinos.example.com/7"),
             (2000, "http://A.Example.NET/en/x?q#f")]
    found = {r["page_id"]: r for r in url_filter.judged_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert tuple(found[2000])[1:5] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert tuple(found[2001])[1:5] == ("a.net", "/x", "net/", "block")
    assert tuple(found[2002])[1:4] == ("net", "", None)
    assert tuple(found[2003])[1:5] == tuple(found[2004])[1:5] == ("", "", None, "allow")
    assert found[2005]["verdict"] == "block"  # alike, but not the word itself
    assert sum(found[k]["verdict"] == "block" for k in range(400)) <= 8


def test_edits_keep_token_counts_exact():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder, rng = token_counts.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")), random.Random(3)
    text_of = lambda n: "".join(rng.choices("ab'sre  \n\t1,.é\x1c", k=n))
    for _ in range(400):
        text = text_of(rng.choice((0, 1, 5, 40, 3000)))
        tree = token_counts.TokenTree.of(text, encoder)
        for _ in range(4):
            places = sorted(rng.choices(range(len(text) + 1), k=2 * rng.choice((0, 1, 1, 2, 9))))
            edits = [(a, min(b, a + rng.choice((0, 1, 3, 60))), text_of(rng.choice((0, 1, 2, 9, 300)))) for a, b in zip(places[::2], places[1::2])]
            wanted = text
            for start, end, new in reversed(edits):
                wanted = wanted[:start] + new + wanted[end:]
            text, tree, _ = tree.edited(text, edits, encoder)
            assert text == wanted and tree.tokens == len(encoder.encode(text)) and tree.levels[-1][0, 0] == len(text)


def test_a_table_of_edits_encodes_only_what_changed(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    text = "Some words of a long text. " * 2000
    docs = spark.createDataFrame([(1, text, 1), (2, text, 1), (3, None, 1), (None, "x", 1)], "doc_id long, text string, start int")
    edits = spark.createDataFrame([(1, 27_000, 27_004, "Other"), (1, 27_002, 27_009, "overlap"), (1, 10**9, 10**9, " End"), (3, 0, 5, "new"), (1, None, 4, "no place"),
                                   (1, 5, 5, None), (9, 0, 0, "no document")], "doc_id long, start long, end long, new string")
    found = {r["doc_id"]: r for r in token_counts.recounted(token_counts.counted(docs), edits).collect()}
    changed = text[:27_000] + "Other" + text[27_004:] + " End"
    again = {r["doc_id"]: r for r in token_counts.counted(spark.createDataFrame([(1, changed), (3, "new")], "doc_id long, text string")).collect()}
    assert [(found[k]["text"], found[k]["n_tokens"]) for k in (1, 3)] == [(again[k]["text"], again[k]["n_tokens"]) for k in (1, 3)]
    assert 0 < found[1]["n_chars_encoded"] < 2000 and found[2]["n_chars_encoded"] == 0 and found[2]["text"] == text and found[None]["n_tokens"] == 1
    assert token_counts.recounted(token_counts.counted(docs.limit(0)), edits).count() == 0


def test_repeated_lines_take_time_in_proportion(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = token_counts.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    text = "".join(f"again\n{k}\n" for k in range(30_000))
    edits = token_counts.repeated_lines(text)
    left, tree, _ = token_counts.TokenTree.of(text, encoder).edited(text, edits, encoder)
    assert len(edits) == 29_999 and left.count("again") == 1 and tree.tokens == len(encoder.encode(left))


def test_token_counts_of_odd_rows(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "a line\nother\na line\n", 7), (2, None, 7), (3, "", 7), (None, "x", 7)], "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: tuple(r)[1:4] for r in token_counts.token_counts(docs).collect()}
    assert found[2] == found[3] == (0, 0, 0) and found[1][1] == 1 and found[1][2] < found[1][0] and found[None][0] == 1
