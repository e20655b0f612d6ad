"""The main text of web pages, as the best-scoring stretch of their words and tags."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold text of the page's own.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "head", "title", "iframe", "object", "canvas"}

# Elements for moving about, entering or trading, wherever they stand.
ASIDE = {"nav", "aside", "footer", "form", "button", "select", "textarea", "menu", "dialog"}

# Words in an element's class, id or role that mark it as one of these or as readers' comments. "has-sidebar" and
# "no-sidebar" tell how a page is laid out, and page builders put all text in elements such as "builder-widget-text".
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|(?<![_-])widget)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_NAMES = re.compile(r"comment|disqus", re.IGNORECASE)

# Elements that do not part the text around them.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements of running text. Their tags part its blocks but never count against it, so that a block of one word stays.
RUNNING = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th pre blockquote figure figcaption hr".split()
)

# Elements that only arrange a page. A block of one word outweighs a few of their tags.
LAYOUT = set("div section article main header hgroup center address details summary fieldset search".split())

# Links in these belong to the text, elsewhere they look like a menu.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "figcaption", "dd", "pre"}

# What a head can hold; anything else begins the body, as the head's end tag may be left out.
HEAD_CONTENT = {"base", "link", "meta", "title", "noscript", "style", "script", "template", "head"}

# Start tags and the open elements that they end, as the end tags of these may be left out.
ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr main menu nav ol p pre search section summary table ul".split(),
    {"p"},
) | {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "option": {"option"},
    "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr", "caption"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"p", "td", "th", "tr", "caption", "thead", "tbody", "tfoot"}),
}

# Elements whose text is the main text of a page that has exactly one of them: the page's own label.
LABELS = ("article", "main")


@dataclass(slots=True)
class Part:
    """An element that is an article, the main element or marked as aside, with its blocks ``first`` to ``end`` - 1."""

    tag: str
    names: str
    named: bool
    marked: bool
    first: int
    end: int = 0

    def holds(self, other: Part) -> bool:
        return self.first <= other.first < other.end <= self.end


class Page(HTMLParser):
    """A page as a list of blocks and of the tags between them.

    ``blocks`` holds [text, labelled, aside] and ``tags`` the tags before each
    block and after the last.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.tags: list[list[str]] = [[]]
        self._open: list[tuple[str, bool, Part | None]] = []
        self._text: list[str] = []
        self._in_link, self._linked = False, 0
        # Words in links like those of a menu in each block.
        self.linked: list[int] = []
        # Words outside links in each block, and the blocks before which a first-level heading begins.
        self._running: list[int] = []
        self._headings: list[int] = []
        self._parts: list[Part] = []
        self.labels: Counter[str] = Counter()
        self.feed(html or "")
        self.close()
        self._end_block()
        self._end_elements(0)
        self._mark_aside()

    def _end_block(self) -> None:
        found = "".join(self._text).split()
        if found:
            inside = any(tag in LABELS for tag, _, _ in self._open)
            self.blocks.append((" ".join(found), inside, False))
            linked = min(self._linked, len(found))
            self._running.append(len(found) - linked)
            self.linked.append(0 if inside or (self._open and self._open[-1][0] in TEXT_BLOCKS) else linked)
            self.tags.append([])
        self._text, self._in_link, self._linked = [], False, 0

    def _end_elements(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        for _, _, part in self._open[place:]:
            if part:
                part.end = len(self.blocks)
        del self._open[place:]

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._end_elements(len(self._open) - 1)

    def _mark_aside(self) -> None:
        """Mark the blocks of all parts that are aside, but not those of parts that wrap the page's own text.

        A part wraps it if it holds the main element or the longest article.
        On a page without these, it does if it holds most words outside
        links; readers often write more than the page itself, so comments
        need the page's heading too. Elements that are aside by their tag wrap
        only a main element, except forms, which some sites put around the page.
        """
        marked = [p for p in self._parts if p.marked]
        if not marked:
            return
        running = [0, *accumulate(self._running)]
        mains = [p for p in self._parts if p.tag == "main" and p.first < p.end]
        articles = [p for p in self._parts if p.tag == "article" and not p.named and p.first < p.end]
        own = max(articles, key=lambda p: running[p.end] - running[p.first], default=None)

        def wraps(part: Part) -> bool:
            if mains and part.holds(mains[0]):
                return True
            if part.tag == "header" or part.tag in ASIDE - {"form"}:
                return False
            if own or mains:
                return bool(own) and part.holds(own)
            if COMMENT_NAMES.search(part.names):
                place = bisect_left(self._headings, part.first)
                if place == len(self._headings) or self._headings[place] >= part.end:
                    return False
            return 2 * (running[part.end] - running[part.first]) > running[-1]

        change = [0] * (len(self.blocks) + 1)
        for part in marked:
            if not wraps(part):
                change[part.first] += 1
                change[part.end] -= 1
        self.blocks = [(text, inside, depth > 0) for (text, inside, _), depth in zip(self.blocks, accumulate(change))]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            self._in_link |= tag == "a"
            return
        self._end_block()
        if tag == "body":
            self._end_elements(next((i for i, (t, _, _) in enumerate(self._open) if t == "head"), len(self._open)))
        ended = ENDS.get(tag, ())
        while self._open and self._open[-1][0] in ended:
            self._end_elements(len(self._open) - 1)
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        named = tag not in ("html", "body") and bool(ASIDE_NAMES.search(names))
        # A page's header is aside; the header of an article belongs to it.
        outer_header = tag == "header" and not any(t in LABELS for t, _, _ in self._open)
        marked = tag in ASIDE or outer_header or (named and tag not in LABELS)
        hidden = (bool(self._open) and self._open[-1][1]) or tag in HIDDEN or any(key == "hidden" for key, _ in attrs)
        self.tags[-1].append(tag)
        self.labels[tag] += tag in LABELS
        if tag == "h1":
            self._headings.append(len(self.blocks))
        if tag not in VOID:
            part = Part(tag, names, named, marked, len(self.blocks)) if marked or tag in LABELS else None
            if part:
                self._parts.append(part)
            self._open.append((tag, hidden, part))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link &= tag != "a"
            return
        self._end_block()
        self.tags[-1].append(f"/{tag}")
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                self._end_elements(place)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not (self._open and self._open[-1][1]):
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.split())


def scores(page: Page, weights: dict[str, float]) -> list[tuple[float, float]]:
    """(score of the tags before a block, score of its words) for each block."""
    found = []
    for tags, (text, _, aside), linked in zip(page.tags, page.blocks, page.linked):
        words = len(text.split())
        said = weights["aside word"] * words if aside else weights["word"] * (words - linked) + weights["linked word"] * linked
        found.append((sum(weights.get(t, weights["tag"]) for t in tags), said))
    return found


def best_stretch(scored: list[tuple[float, float]]) -> tuple[int, int]:
    """First and last + 1 of the blocks whose scores, with those of the tags between them, sum highest."""
    best, found, total, first = 0.0, (0, 0), 0.0, 0
    for place, (tags, words) in enumerate(scored):
        if total + tags <= 0:
            total, first = 0.0, place
        else:
            total += tags
        total += words
        if total > best:
            best, found = total, (first, place + 1)
    return found


def learn_weights(pages: Iterable[str], rounds: int = 5) -> dict[str, float]:
    """Weights of words (positive) and tags (negative) under which labelled pages give their labelled text.

    Words that are aside count nothing: they are left out wherever they stand.

    A page labels itself if it has exactly one ``article`` or ``main``
    element. Where the best stretch is another than the labelled one, the tags
    of the wrong stretch lose weight and those of the right one gain some (a
    structured perceptron), and so do words in menu-like links, which begin
    below 0. The tags of running text keep weight 0, those of layout begin near it.
    """
    running = {f"{end}{tag}": 0.0 for tag in RUNNING for end in ("", "/")}
    layout = {f"{end}{tag}": -0.1 for tag in LAYOUT for end in ("", "/")}
    weights = {"word": 1.0, "aside word": 0.0, "linked word": -0.5, "tag": -1.0} | layout | running
    labelled = [p for p in map(Page, pages) if any(p.labels[label] == 1 for label in LABELS) and any(b[1] for b in p.blocks)]
    for _ in range(rounds):
        wrong = 0
        for page in labelled:
            inside = [i for i, block in enumerate(page.blocks) if block[1]]
            right, guess = (inside[0], inside[-1] + 1), best_stretch(scores(page, weights))
            if guess == right:
                continue
            wrong += 1
            for (first, last), step in ((guess, -1.0), (right, 1.0)):
                for tag in (t for tags in page.tags[first + 1 : last] for t in tags if t not in running):
                    size = 0.1 if tag in layout else 1.0
                    weights[tag] = min(weights.get(tag, weights["tag"]) + step * size, -0.01)
                if any(page.linked[first:last]):
                    weights["linked word"] = min(weights["linked word"] + 0.1 * step, 0.5)
        if not wrong:
            break
    return weights


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, without those that are aside, two line breaks between them."""
    page = Page(html)
    first, last = best_stretch(scores(page, weights))
    return "\n\n".join(text for text, _, aside in page.blocks[first:last] if not aside)


def extract_main_text(pages: DataFrame, html_column: str = "html", *, keep: list[str] | None = None, labelled_pages: int = 500) -> DataFrame:
    """``pages`` (its columns ``keep``, else all) in a struct column ``page``, with the ``text`` of each: empty if there is none.

    The weights come from at most ``labelled_pages`` pages that label
    themselves, picked by a hash of their html. Null html has no text.
    """
    html = F.col(html_column)
    place = F.xxhash64(html)
    labelled = pages.where(html.rlike(r"(?i)<(article|main)\b"))
    picked = labelled.select(place.alias("place")).distinct().orderBy("place").limit(labelled_pages)
    last = picked.agg(F.max("place")).first()[0]
    sample = labelled.where(place <= F.lit(last)).select(html.alias("html")).distinct().orderBy("html").collect()
    weights = learn_weights(row.html for row in sample)
    rows = pages.select(F.struct(*(keep or ["*"])).alias("page"), html.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), weights) for h in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["page", "text"])

    return rows.mapInArrow(run, rows.schema)
