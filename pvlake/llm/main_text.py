"""Extracting the main text of web pages.

The page is read as a stream of parser events and laid out as lines, one per
block of text.  Each line has a ratio of text to markup; smoothed over its
neighbours, the ratios of running text stand out from those of menus and lists,
and a threshold found by clustering them in two separates the content lines.
The region they lie in is the page's main text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that end the line before them and begin one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
#: Elements whose contents are no text of the page.
HIDDEN = frozenset("head script style noscript template title iframe object svg canvas audio video select datalist math".split())
#: Elements that hold what surrounds an article, unless they hold the article itself.
SURROUNDINGS = frozenset("nav footer aside form button dialog menu search".split())
#: Elements to look at even without attributes.
MARKED = HIDDEN | SURROUNDINGS | {"header"}
#: The same by ``role``.
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: The same by a word of ``class`` or ``id``.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead topbar toolbar share sharing "
    "social related recommended comment comments disqus reply replies respond newsletter subscribe signup login search pagination pager "
    "widget widgets copyright".split())
#: Names of what readers wrote, which may be longer than the article.
DISCUSSION = frozenset("comment comments disqus reply replies respond".split())
#: Share of a page's text from which a discussion is all there is to the page.
ALL = 0.8
#: Characters beside its links from which a section of an article is running text.
RUNNING = 200
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset(("article", "main"))
PLAIN = BLOCKS | frozenset("a abbr b br cite code em i mark q s small span strong sub sup time u".split())
#: What may stand in a page's head; anything else ends the head, whose end tag may be left out.
HEAD = frozenset("base basefont link meta noscript script style template title".split())
#: Elements of other languages, where a slash before the bracket does end an element.
FOREIGN = frozenset(("svg", "math"))
#: Names of surroundings that a section of an article may have for its subject.
SUBJECTS = frozenset("related search notice notices social sharing share recommended navigation promotion banner".split())
#: Elements that end where the next of their kind begins.
REPEATING = frozenset("p li dt dd option tr td th".split())
#: Standard deviation, in lines, of the smoothing.
SMOOTHING = 1.0


class _Line:
    """One block of a page: its text, the tags among it, and the innermost article or main element around it.

    Each part of the text comes with the innermost element around it that looks
    like an article's surroundings, and whether it is in a link.
    """

    __slots__ = ("holder", "parts", "tags")

    def __init__(self, holder: int) -> None:
        self.holder, self.parts, self.tags = holder, [], 1


class _Nested:
    """Elements of one sort, numbered from 1 as they open, each with the one around it; 0 is the page."""

    def __init__(self) -> None:
        self.around = [0]
        self.places: list[int] = []  # of those open here, among all open elements
        self.open: list[int] = [0]

    def begin(self, place: int) -> None:
        self.around.append(self.open[-1])
        self.open.append(len(self.around) - 1)
        self.places.append(place)

    def end(self, place: int) -> None:
        """End those from this place on."""
        while self.places and self.places[-1] >= place:
            self.places.pop()
            self.open.pop()

    def summed(self, own: Counter[int]) -> list[int]:
        """What each holds, those inside it included."""
        sums = [own[n] for n in range(len(self.around))]
        for n in range(len(sums) - 1, 0, -1):
            sums[self.around[n]] += sums[n]
        return sums

    def spread(self, chosen: set[int]) -> list[bool]:
        """Whether each is chosen or within a chosen one."""
        inside = [0 in chosen]
        for n in range(1, len(self.around)):
            inside.append(n in chosen or inside[self.around[n]])
        return inside


class _Reader(HTMLParser):
    """Turns parser events into lines, leaving out hidden elements and marking what looks like an article's surroundings."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.line = _Line(0)
        self.open: list[str] = []
        self.count: Counter[str] = Counter()  # of the open elements
        self.out: int | None = None  # place in ``open`` of the outermost hidden element
        self.holders = _Nested()  # article and main elements
        self.marks = _Nested()  # elements that look like surroundings
        self.signs: list[frozenset[str]] = [frozenset()]  # by number: what each was marked for
        self.marked_around = [0]  # by number of an article or main element: the marked one around it
        self.held_by = [0]  # by number of a marked element: the article or main element around it
        self.links = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def parse_starttag(self, i: int) -> int:
        end = self.rawdata.find(">", i, i + 12)
        if end > 0 and (tag := self.rawdata[i + 1:end]) in PLAIN:  # most tags have no attributes to look for
            self.handle_starttag(tag, [])
            return end + 1
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        end = self.rawdata.find(">", i, i + 13)
        if end > 0 and self.cdata_elem is None and (tag := self.rawdata[i + 2:end]) in PLAIN:
            self.handle_endtag(tag)
            return end + 1
        return super().parse_endtag(i)

    def end_line(self) -> None:
        if self.line.parts:
            self.lines.append(self.line)
            self.line = _Line(self.holders.open[-1])
        else:
            self.line.holder, self.line.tags = self.holders.open[-1], 1

    def _signs(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str] | None:
        """What makes the element look like an article's surroundings; None if it is hidden."""
        if tag in HIDDEN:
            return None
        signs = {tag} if tag in SURROUNDINGS or tag == "header" and not self.holders.places else set()  # an article's own header has its title
        if attrs:
            found = dict(attrs)
            if "hidden" in found or (found.get("aria-hidden") or "").lower() == "true":
                return None
            if tag not in ("html", "body", "article", "main"):
                words = f"{found.get('class') or ''} {found.get('id') or ''}".lower().replace("-", " ").replace("_", " ").split()
                signs |= NAMES.intersection(words) | ROLES.intersection([(found.get("role") or "").lower()])
        return frozenset(signs)

    def _close(self, place: int) -> None:
        """Close the open elements from this place on."""
        self.count.subtract(closed := self.open[place:])
        if self.links:
            self.links -= closed.count("a")
        self.holders.end(place)
        self.marks.end(place)
        del self.open[place:]
        if self.out is not None and self.out >= place:
            self.out = None

    def _end_head(self) -> None:
        """End the head if it is what hides the text here."""
        if self.out is not None and self.out == len(self.open) - 1 and self.open[-1] == "head":
            self._close(self.out)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.line.tags += 1
        if tag not in HEAD:
            self._end_head()
        hidden, block = self.out is not None, tag in BLOCKS
        if block:
            if tag in REPEATING and self.open and self.open[-1] == tag:
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.line.parts.append(("\n", self.marks.open[-1], False))
        if tag not in VOID:
            if self.out is None and (attrs or tag in MARKED):
                signs = self._signs(tag, attrs)
                if signs is None:
                    self.out = len(self.open)
                elif signs:
                    self.marks.begin(len(self.open))
                    self.signs.append(signs)
                    self.held_by.append(self.holders.open[-1])
            self.open.append(tag)
            self.count[tag] += 1
            if tag == "a":
                self.links += 1
            elif tag in CONTENT:
                self.holders.begin(len(self.open) - 1)
                self.marked_around.append(self.marks.open[-1])
        if block and not hidden:
            self.end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in FOREIGN and not (self.count["svg"] or self.count["math"]):
            self.handle_starttag(tag, attrs)  # HTML ignores the slash of an element that needs an end tag

    def handle_endtag(self, tag: str) -> None:
        self.line.tags += 1
        block = tag in BLOCKS
        for place in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            if self.open[place] == tag:
                self._close(place)
                break
            if not block and tag not in HIDDEN and self.open[place] in BLOCKS:
                return  # an inline element does not end across the block around it
        if block and self.out is None:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if self.out is not None and not data.isspace():
            self._end_head()
        if self.out is None:
            self.line.parts.append((data, self.marks.open[-1], self.links > 0))


def _surroundings(reader: _Reader) -> set[int]:
    """The marked elements that do hold an article's surroundings.

    Others hold the article: an article or main element about as long as the
    page's longest, or most of the page's running text, alone or together with
    the others that were marked for the same.  A section of an article whose name
    may be its subject is kept if it is mostly running text.
    """
    marks = reader.marks
    if len(marks.around) == 1:
        return set()
    by_mark, by_holder, linked = Counter(), Counter(), Counter()
    for line in reader.lines:
        for data, mark, link in line.parts:
            if n := len(data.strip()):
                if link:
                    linked[mark] += n
                else:
                    by_mark[mark] += n
                    by_holder[line.holder] += n
    inside, held = marks.summed(by_mark), reader.holders.summed(by_holder)
    total, longest = inside[0], max(held[1:], default=0)
    article = {m for m, n in enumerate(inside) if 2 * n > total}
    for holder, n in enumerate(held):
        mark = reader.marked_around[holder] if holder and n and 2 * n >= longest else 0
        while mark and mark not in article:
            article.add(mark)
            mark = marks.around[mark]
    article = {m for m in article if DISCUSSION.isdisjoint(reader.signs[m]) or inside[m] > ALL * total}
    links = marks.summed(linked)
    article |= {m for m, signs in enumerate(reader.signs) if m and reader.held_by[m] and signs <= SUBJECTS and inside[m] > max(2 * links[m], RUNNING)}
    by_sign: Counter[str] = Counter()
    signs_around = [frozenset()]
    for m in range(1, len(marks.around)):
        around = signs_around[marks.around[m]]
        signs_around.append(around if m in article or reader.signs[m] <= around else around | reader.signs[m])
    for mark, n in by_mark.items():
        for sign in signs_around[mark]:
            by_sign[sign] += n
    common = {sign for sign, n in by_sign.items() if 2 * n > total} - DISCUSSION
    return {m for m, signs in enumerate(reader.signs) if m and m not in article and not signs <= common}


def _smoothed(ratios: np.ndarray, deviation: float) -> np.ndarray:
    reach = int(3 * deviation)
    weights = np.exp(-np.square(np.arange(-reach, reach + 1) / deviation) / 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """The value halfway between two clusters of the values; the least one if they are all alike."""
    low, high = values.min(), values.max()
    while high > low:
        middle = (low + high) / 2
        upper = values > middle
        if not upper.any() or upper.all():
            break
        now = values[~upper].mean(), values[upper].mean()
        if now == (low, high):
            return middle
        low, high = now
    return float(values.min())


def main_text(html: str | None, deviation: float = SMOOTHING) -> str:
    """The text of a page's article, its blocks in page order, one per line.

    White space within a block is one blank.  Menus, page headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments are left out,
    but not an element that looks like one of them and holds the article.
    The content lines are those whose smoothed ratio of unlinked text to tags lies
    in the upper of two clusters.  If most of their text is in the longest ``article``
    or ``main`` elements (those at least half as long as the longest), the main text
    is all of these; else it reaches from
    the first content line to the last and on to both sides, up to a line that is
    mostly links.  A null or
    empty page, or one without text, gives the empty string.
    """
    if not html:
        return ""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    dropped = reader.marks.spread(_surroundings(reader))
    lines, linked = [], []
    for line in reader.lines:
        parts = [p for p in line.parts if not dropped[p[1]]]
        if text := " ".join("".join([p[0] for p in parts]).split()):
            lines.append((line, text))
            linked.append(sum(len(p[0]) for p in parts if p[2]))
    if not lines:
        return ""
    sizes = np.array([len(t) for _, t in lines], float)
    ratios = np.array([max(0, len(t) - n) / x.tags for (x, t), n in zip(lines, linked)])
    smooth = _smoothed(ratios, deviation)
    chosen = smooth >= _threshold(smooth)

    weight: Counter[int] = Counter()
    for (line, _), n, take in zip(lines, sizes, chosen):
        weight[line.holder] += int(n) if take else 0
    held = reader.holders.summed(weight)
    longest = max(held[1:], default=0)
    inside = reader.holders.spread({h for h, n in enumerate(held) if h and n and 2 * n >= longest})
    if 2 * sum(n for h, n in weight.items() if inside[h]) >= held[0] and longest:
        return "\n".join(t for line, t in lines if inside[line.holder])
    mostly_linked = 2 * np.array(linked) > sizes
    first, last = np.flatnonzero(chosen)[[0, -1]]
    while first and not mostly_linked[first - 1]:
        first -= 1
    while last + 1 < len(lines) and not mostly_linked[last + 1]:
        last += 1
    return "\n".join(t for _, t in lines[first:last + 1])


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages; never null."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return of_batch(html)
