"""Main text of web pages from the density of text between tags.

A streaming parser turns a page into lines, one per block element, and counts the tags in each.  Menus, adverts and other
parts that name themselves are left out, unless they hold the article.  The text-to-tag ratio of the remaining lines is
smoothed with a Gaussian and split at the threshold between its two clusters.  The dense lines select the region: the
smallest that holds them all, or the article and main elements if most of the dense text stands in those.  The text of the
region is returned whole.
"""

from __future__ import annotations

import math
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Block elements that hold one piece of text; any other block element may be the region that holds an article.
PIECES = set("p li dt dd h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption address tr td th".split())
# Elements that never hold article text.
SKIPPED = set(
    "head title script style noscript template svg math iframe object canvas audio video nav footer aside form button "
    "select option textarea dialog menu".split()
)
REGIONS = set("article main".split())
# Words in class, id or role names that mark a part of a page as something else than its article.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
# Elements that a new one of their kind closes, unless a container stands between them.
SELF_CLOSING = set("p li dt dd tr td th".split())

# Lines on which a neighbour still counts fully in the smoothing.
SMOOTHING_LINES = 1.5

# Share of the text, weighted by its density, with which a part stays whatever its name.
NAMED_SHARE = 0.6


class Line(NamedTuple):
    """Text of one block, the tags inside it, and the numbers of the regions around it, outermost first.

    ``parts`` are the pieces of the text, each with the numbers of the elements around it that have a name to skip.
    """

    text: str
    tags: int
    around: tuple[int, ...]
    parts: list[tuple[tuple[int, ...], str]]


def joined(parts: list[tuple[tuple[int, ...], str]]) -> str:
    """The text of some parts, with single spaces."""
    return " ".join("".join([text for _, text in parts]).split())


class PageLines(HTMLParser):
    """Collects the lines of a page outside skipped parts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions: set[int] = set()
        # Tag, number or -1 if no region, whether skipped, and the named elements around it.
        self.open: list[tuple[str, int, bool, tuple[int, ...]]] = []
        self.named: tuple[int, ...] = ()
        self.names = Counter()
        self.skipped = self.elements = self.tags = 0
        self.parts: list[tuple[tuple[int, ...], str]] = []

    def _end_line(self) -> None:
        if text := joined(self.parts):
            around = tuple([number for _, number, _, _ in self.open if number >= 0])
            self.lines.append(Line(text, self.tags, around, self.parts))
        self.parts, self.tags = [], 0

    def _close(self, tag: str) -> None:
        while True:
            name, _, skipped, self.named = self.open.pop()
            self.names[name] -= 1
            self.skipped -= skipped
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append((self.named, " "))
        else:
            self._end_line()
            if tag in SELF_CLOSING and self.names[tag]:
                for name, number, _, _ in reversed(self.open):
                    if name == tag:
                        self._close(tag)
                        break
                    if number >= 0:
                        break
        if tag in VOID:
            return
        inside = any(self.names[region] for region in REGIONS)
        skipped = tag in SKIPPED or (tag == "header" and not inside)
        self.elements += 1
        if tag in REGIONS:
            self.regions.add(self.elements)
        piece = tag in INLINE or tag in PIECES
        self.open.append((tag, -1 if piece else self.elements, skipped, self.named))
        if tag not in ("html", "body", *REGIONS):
            # The id of a piece of text is only a place to link to.
            names = ("class", "role") if piece else ("class", "id", "role")
            if any(name in names and value and not SKIPPED_NAMES.isdisjoint(value.lower().split()) for name, value in attrs):
                self.named += (self.elements,)
        self.names[tag] += 1
        self.skipped += skipped

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        if self.names[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append((self.named, data))

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(ratios: list[float]) -> list[float]:
    """Gaussian mean of each value with its neighbours."""
    reach = math.ceil(3 * SMOOTHING_LINES)
    kernel = [math.exp(-((step / SMOOTHING_LINES) ** 2) / 2) for step in range(-reach, reach + 1)]
    out = []
    for at in range(len(ratios)):
        low, high = max(0, at - reach), min(len(ratios), at + reach + 1)
        weights = kernel[low - at + reach : high - at + reach]
        out.append(sum(map(float.__mul__, weights, ratios[low:high])) / sum(weights))
    return out


def cluster_threshold(values: list[float]) -> float:
    """The border between the means of two clusters; values that do not differ all lie above it."""
    threshold = (min(values) + max(values)) / 2
    for _ in range(20):
        low = [value for value in values if value < threshold]
        high = [value for value in values if value >= threshold]
        if not low or not high:
            break
        before, threshold = threshold, (sum(low) / len(low) + sum(high) / len(high)) / 2
        if threshold == before:
            break
    return threshold


def without_named(lines: list[Line], regions: set[int]) -> list[Line]:
    """Lines without the parts that have a name to skip.

    Such a part stays if it holds most of the dense text, on pages with article or main elements most of the text in those.
    It also stays if it wraps one of these elements and none of them has text outside such parts.
    """
    if not any(named for line in lines for named, _ in line.parts):
        return lines
    weight, total, wrapping, free = Counter(), 0.0, set(), False
    marked = any(not regions.isdisjoint(line.around) for line in lines)
    for line, density in zip(lines, smoothed([len(line.text) / (1.0 + line.tags) for line in lines])):
        innermost = max(regions.intersection(line.around), default=0)
        if marked and not innermost:
            continue
        for named, text in line.parts:
            if chars := len(text.strip()):
                total += chars * density
                for number in named:
                    weight[number] += chars * density
                wrapping.update(number for number in named if number < innermost)
                free |= not named
    kept = {number for number, share in weight.items() if share >= NAMED_SHARE * total}
    if not free:
        kept |= wrapping
    out = []
    for line in lines:
        parts = [part for part in line.parts if kept.issuperset(part[0])]
        if text := joined(parts):
            out.append(line._replace(text=text, parts=parts))
    return out


def main_text(html: str) -> str:
    """Text of a page's main region, one line per block."""
    parser = PageLines()
    parser.feed(html)
    parser.close()
    lines = without_named(parser.lines, parser.regions)
    if not lines:
        return ""
    density = smoothed([len(line.text) / (1.0 + line.tags) for line in lines])
    threshold = cluster_threshold(density)
    # The innermost region that holds all dense text, or the article or main elements in which most of that text stands.
    marked, common, dense, in_marked = set(), None, 0, 0
    for line, value in zip(lines, density):
        if value >= threshold:
            inside = parser.regions.intersection(line.around)
            marked |= inside
            dense += len(line.text)
            in_marked += len(line.text) if inside else 0
            common = set(line.around) if common is None else common.intersection(line.around)
    if 2 * in_marked < dense:
        marked = {max(common)} if common else set()
    if not marked:
        return "\n".join(line.text for line in lines)
    return "\n".join(line.text for line in lines if not marked.isdisjoint(line.around))


def page_text(html: Column) -> Column:
    """Main text column of an HTML column; empty for pages without text and for null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())

    return extract(html)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
