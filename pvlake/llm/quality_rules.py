"""Quality rules for documents: fixed limits, and a decision list learned from labelled documents.

All statistics are column expressions.  Learning counts labelled rows per
statistic and threshold with aggregations; only those counts, bounded in number,
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.columns import evaluate_once
from pvlake.llm.mixing import words_of
from pvlake.llm.tables import stored

WINDOW_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"
#: What learned rules test: shares, so that they say the same of short and long texts.
RATES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
CUTS = 64
MAX_CONDITIONS = 3
#: Least share of bad documents among those a learned rule drops, where it was not grown.
LEAST_PRECISION = 0.95


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more.

    Runs are compared by a 64-bit hash.  Only if some are equal are they sorted,
    which brings equal ones together; each of their places then adds the words
    that lie before the next.
    """
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) >= window, F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda k: F.xxhash64(*[F.get(w, k + j) for j in range(window)])))

    def places(runs: Column) -> Column:
        def again(k: Column) -> Column:
            here = F.get(runs, k)["h"]
            return F.coalesce(F.get(runs, k - 1)["h"] == here, F.lit(False)) | F.coalesce(F.get(runs, k + 1)["h"] == here, F.lit(False))

        return F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(runs) - 1), again), lambda k: F.get(runs, k)["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.size(at) - 1), F.lit(0),
                           lambda n, k: n + F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - F.get(at, k), F.lit(window))))

    def count(h: Column) -> Column:
        runs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _with(_with(runs, places), covered)).otherwise(0)

    return F.coalesce(_with(hashes(words), count), F.lit(0))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, characters, symbols and repeats in each text, and the rates learned rules test.

    One row per input row; columns of ``docs`` other than the id and the text are
    ignored, whatever their names.  Null and blank texts count zero throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    split = evaluate_once(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words=words_of(F.col("text")), lines=lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", "")),
    }
    counted = split.select(F.col("id").alias(id_col), *[c.cast("long").alias(n) for n, c in counts.items()])
    return counted.withColumns({n: F.expr(rate) for n, rate in RATES.items()})


@dataclass(frozen=True)
class Condition:
    """A statistic above or up to a limit."""

    rate: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.rate) > self.limit if self.above else F.col(self.rate) <= self.limit

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most: bad rows it keeps, times how much purer it leaves them."""
    def place(rate: str) -> Column:
        """How many cuts lie below the row's value."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[rate])), lambda cut: cut < F.col(rate)))

    places = F.array(*[F.struct(F.lit(rate).alias("rate"), place(rate).alias("place")) for rate in cuts])
    counts = rows.select("bad", F.inline(places)).groupBy("rate", "place").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    by_rate: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counts:
        by_rate.setdefault(r["rate"], {})[r["place"]] = (r["bad"], r["n"])
    best, choice = 1e-9, None
    for rate, found in sorted(by_rate.items()):
        bad, n = (sum(x) for x in zip(*found.values()))
        low_bad = low_n = 0
        for place, limit in enumerate(cuts[rate]):
            more = found.get(place, (0, 0))
            low_bad, low_n = low_bad + more[0], low_n + more[1]
            for above, b, m in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                if b and m < n and (gain := b * (math.log2(b / m) - math.log2(bad / n))) > best:
                    best, choice = gain, Condition(rate, above, limit)
    return choice


def learn_rules(examples: DataFrame, least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """An ordered list of rules that pick out bad documents, by sequential covering.

    ``examples`` has the rates of ``document_statistics``, ``bad`` (1 or 0) and
    ``part``: rules grow on two thirds of the rows (``part`` 0 and 1) and are cut
    back on the rest.  A rule grows by the condition that gains most until it
    holds for bad rows only, loses the last conditions that do not make it more
    precise on rows it has not seen, and is kept if it is precise enough there.
    The next rule is learned from the rows that no rule holds for, until one is not
    precise enough.
    """
    rates = list(RATES)
    quantiles = examples.select([F.percentile_approx(r, [k / CUTS for k in range(CUTS + 1)]).alias(r) for r in rates]).first()
    values = {r: sorted(set(quantiles[r] or ())) for r in rates}
    cuts = {r: [(a + b) / 2 for a, b in zip(v, v[1:])] for r, v in values.items() if len(v) > 1}  # halfway, to be as far from either side
    rules: list[Rule] = []
    while cuts:
        left = examples.filter(~reduce(Column.__or__, map(_holds, rules), F.lit(False)))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (more := _best_condition(left.filter("part < 2").filter(_holds(rule)), cuts)):
            rule += (more,)
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        if not starts:
            break
        seen = left.filter("part = 2").agg(*[f(F.when(_holds(s), F.col("bad"))) for s in starts for f in (F.sum, F.count)]).first()
        precision = [(seen[2 * k] or 0) / max(1, seen[2 * k + 1]) for k in range(len(starts))]
        best = max(range(len(starts)), key=lambda k: (precision[k], -k))
        if precision[best] < least_precision:
            break
        rules.append(starts[best])
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that holds for a row of ``document_statistics``, as text; null if none does."""
    verdict = F.when(F.lit(False), "")
    for rule in rules:
        verdict = verdict.when(_holds(rule), " and ".join(map(str, rule)))
    return verdict


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``base_failed`` marks documents of under ten words or with over a fifth of
    their words in repeated runs.  ``dropped_by`` names the first learned rule
    that holds.  ``kept`` is true if neither applies.  ``labels`` has the ids of
    some documents and ``label_col`` (1 good, 0 bad); without any, no rule is
    learned.
    """
    statistics = stored(document_statistics(docs, id_col, text_col), "quality-statistics")
    statistics = statistics.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    marked = labels.select(F.col(id_col), (1 - F.col(label_col).cast("int")).alias("bad")).dropna()
    examples = stored(statistics.filter("not base_failed").join(marked, id_col).withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(3))), "quality-examples")
    return (statistics.withColumn("dropped_by", first_rule(learn_rules(examples)))
            .withColumn("kept", ~F.col("base_failed") & F.col("dropped_by").isNull()))
