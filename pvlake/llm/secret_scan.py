"""Finding credentials in texts by their form and by the entropy of their characters."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of finding, in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORDS = ("passw", "secret", "token", "api")

#: Strings that may be random: unbroken runs of the base-64 alphabets.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits per character that a window must reach, by the classes of character the string mixes.
#: A random window of 20 has about 3.4 bits over 16 characters, 4.0 over 36 and 4.1 over 62;
#: words of one case stay below 3.7.
THRESHOLDS = {"hex": 3.1, "letters and digits": 3.6, "mixed case and digits": 3.7}
#: Random-looking strings that are no secrets.
ALLOWED = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",  # UUIDs
    r"(sha1|sha256|sha384|sha512|md5)-[A-Za-z0-9+/]+=*",  # integrity digests
    r"[A-Za-z]+([-_/][A-Za-z]+)*[-_/]?[0-9]{0,8}",  # words, paths and names with a number
    r"[0-9+/_=-]+",  # numbers, dates and rules
)

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def _character_class(text: str) -> str | None:
    """The class whose threshold applies; None for strings of letters or of digits alone."""
    lower, upper, digits = (any(a <= c <= z for c in text) for a, z in ("az", "AZ", "09"))
    if not digits or not (lower or upper):
        return None
    if not text.strip("0123456789abcdef") or not text.strip("0123456789ABCDEF"):
        return "hex"
    return "mixed case and digits" if lower and upper else "letters and digits"


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any window of the text.

    The counts of the window's characters are carried along, so each step costs
    the same whatever the window.
    """
    counts: dict[str, int] = {}
    total, best = 0.0, 0.0
    for k, c in enumerate(text):
        n = counts.get(c, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[c] = n + 1
        if k >= window:
            old = text[k - window]
            n = counts[old]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[old] = n - 1
        if k >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _left(start: int, end: int, cut: list[tuple[int, int]], at: int) -> Iterator[tuple[int, int]]:
    """What is left of a span without the spans ``cut`` from place ``at`` on, in pieces of ``WINDOW`` characters or more."""
    while at < len(cut) and cut[at][0] < end:
        if cut[at][0] - start >= WINDOW:
            yield start, cut[at][0]
        start = max(start, cut[at][1])
        at += 1
    if end - start >= WINDOW:
        yield start, end


def find_secrets(text: str | None, allowed: re.Pattern[str]) -> list[tuple[str, int, int]]:
    """Findings ``(kind, start, end)`` in code points, end exclusive, by start and then kind.

    A finding by form is an assignment to a credential's name with a value of six
    characters or more, an access key id of 20 or more, or a hexadecimal run of 24
    or more.  A finding by entropy is a string without spaces whose characters are
    as random as its class of character allows somewhere, unless ``allowed``
    matches all of it.  Findings by form are cut out of such a string first, and
    what is left on either side is judged by itself.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    by_form, at = _joined([(a, b) for _, a, b in found]), 0
    for m in _CANDIDATE.finditer(text):
        while at < len(by_form) and by_form[at][1] <= m.start():  # both are in order
            at += 1
        if allowed.fullmatch(m[0]):
            continue
        for a, b in _left(*m.span(), by_form, at):
            piece = text[a:b]
            if (kind := _character_class(piece)) and not allowed.fullmatch(piece) and highest_entropy(piece) >= THRESHOLDS[kind]:
                found.append(("entropy", a, b))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _pattern(allowed: tuple[str, ...]) -> re.Pattern[str]:
    return re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The findings of a text column as ``array<struct<kind, start, end>>``; null and empty texts have none.

    ``allowed`` lists patterns of strings that entropy alone must not report.
    """
    pattern = _pattern(allowed)

    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, pattern)] for t in texts], dtype=object)

    return of_batch(text)


def redact(text: str | None, allowed: re.Pattern[str], mark: str = "[SECRET]") -> str | None:
    """The text with each finding, or run of overlapping findings, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text, allowed):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(docs: DataFrame, text_col: str = "text", size_col: str | None = "n_chars", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The documents with their secrets replaced by a mark.

    ``size_col``, if the table has it, becomes the length of a text that changed.
    All else stays as it is; null texts stay null.
    """
    pattern = _pattern(allowed)

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:  # only a changed text travels back
            yield pd.Series([new if (new := redact(t, pattern)) is not t else None for t in texts], dtype=object)

    changed = "text without secrets"
    marked = docs.withColumn(changed, of_batch(F.col(text_col)))
    new = {text_col: F.coalesce(F.col(changed), F.col(text_col))}
    if size_col in docs.columns:
        new[size_col] = F.when(F.col(changed).isNotNull(), F.length(changed)).otherwise(F.col(size_col)).cast(docs.schema[size_col].dataType)
    return marked.withColumns(new).select(*docs.columns)
