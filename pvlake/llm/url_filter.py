"""Judging web addresses by rules and, where none fits, by two character language models.

One model is learned from accepted addresses, the other from rejected ones.  Both
are Markov models whose context is as long as the counts support: each order is
smoothed by the next shorter one.  An address is blocked if its characters are
likelier under the rejected model by more than accepted addresses ever are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm.tables import stored

#: Host, path and verdict.  A rule fits its host and all subdomains where the path begins with the rule's.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words by which hosts of unwanted kinds are known: gambling, pills, adult pages, adverts and spam.
UNWANTED = ("casino", "poker", "bets", "betting", "pills", "viagra", "pharma", "porn", "xxx", "ads", "adserver", "spam", "replica")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4
#: Examples that the next shorter context counts for.
PRIOR = 4.0
#: Letters, ``0`` for any digit, three signs, ``_`` for anything else and ``^`` for what is before the start.
SYMBOLS = 32
#: Share of accepted addresses, kept from training, that the limit may cost.
LOSS = 0.005


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    chosen = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        chosen = chosen.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
    return chosen


def _grams(text: Column) -> Column:
    """The last ``ORDER`` characters up to each place of a text, in the reduced alphabet."""
    plain = F.regexp_replace(F.regexp_replace(F.translate(text, UPPER, LOWER), "[0-9]", "0"), "[^a-z0./-]", "_")
    padded = F.concat(F.lit("^" * (ORDER - 1)), plain)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.substr(padded, k, F.lit(ORDER)))


def _likelihood(count: str) -> Column:
    """Smoothed probability of a gram's last character after the others, by its counts in ``count``."""
    p = F.lit(1 / SYMBOLS)
    for n in range(1, ORDER + 1):
        context = Window.partitionBy(F.substring("gram", ORDER - n + 1, n - 1)) if n > 1 else Window.partitionBy()
        seen = F.sum(count).over(Window.partitionBy(F.substring("gram", ORDER - n + 1, n)))
        p = (seen + PRIOR * p) / (F.sum(count).over(context) + PRIOR)
    return p


def _mean_score(texts: DataFrame, model: DataFrame) -> DataFrame:
    return (texts.select("text", F.explode(_grams(F.col("text"))).alias("gram")).join(F.broadcast(model), "gram")
            .groupBy("text").agg(F.avg("score").alias("score")))


def rejection_scores(examples: DataFrame) -> tuple[DataFrame, float]:
    """How much likelier each text is among rejected than among accepted ones, and the limit for a verdict.

    ``examples`` has distinct ``text`` and ``rejected`` (true, false, or null for
    texts of unknown kind).  The score is the mean log-likelihood ratio per
    character.  A fifth of the texts is kept from training; the limit is the score
    that all but ``LOSS`` of the accepted ones among them stay under, zero at
    least.  The models have a row per gram, at most ``SYMBOLS ** ORDER`` (about a
    million) however many texts there are, so they fit a broadcast.
    """
    tasks = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Short texts, but each becomes a row per character: keep them dealt out.  By the
    # text itself Spark would take them for dealt out already and merge small partitions.
    known = examples.repartition(tasks, F.xxhash64("text")).withColumn("kept_out", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    learned = F.when(~F.col("kept_out"), F.col("rejected"))
    counts = (known.select(learned.alias("rejected"), F.explode(_grams(F.col("text"))).alias("gram")).groupBy("gram")
              .agg(F.count(F.when(F.col("rejected"), 1)).alias("bad"), F.count(F.when(~F.col("rejected"), 1)).alias("good")))
    model = stored(counts.select("gram", F.log(_likelihood("bad") / _likelihood("good")).alias("score")), "url-model")
    scores = stored(_mean_score(known, model), "url-scores")
    accepted = scores.join(known.filter("kept_out and not rejected"), "text")
    limit = accepted.agg(F.percentile_approx("score", 1 - LOSS)).first()[0]
    return scores, max(0.0, limit or 0.0)


def judged_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
                unwanted: Sequence[str] = UNWANTED, known: DataFrame | None = None) -> DataFrame:
    """``host, path, rule, verdict`` of each page's address, and the ``score`` behind verdicts without a rule.

    The models learn from ``known``, addresses judged before (``url, rejected``; one
    judged both ways is rejected), as of reviewers or of a block list.  Without it the
    examples are the pages' own hosts and paths: those with one of the ``unwanted``
    words in the host are rejected ones, the others accepted ones.  One row per input row; other columns are ignored, whatever their names.  An
    address without a host has no character to judge and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
             .withColumn("text", F.concat("host", "path")))
    if known is None:
        words = F.concat(F.lit("-"), F.translate("host", ".", "-"), F.lit("-"))
        examples = parts.select("text", reduce(Column.__or__, [words.contains(f"-{w}-") for w in unwanted], F.lit(False)).alias("rejected"))
    else:
        examples = parts.select("text", F.lit(None).cast("boolean").alias("rejected")).union(known.select(F.concat(host, path), "rejected"))
    scores, limit = rejection_scores(examples.groupBy("text").agg(F.max("rejected").alias("rejected")).filter("text <> ''"))
    fit = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).join(scores, "text", "left")
    own = F.when(F.col("score") > limit, "block").otherwise("allow")
    return fit.select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "score")
