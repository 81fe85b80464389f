"""Main text of a web page by composite text density.

Every element gets a density: characters per tag, lowered by the share of link
text.  The element whose children have the largest sum of densities holds the
article; elements beside it count as well when their density reaches the lowest
one on the way from the article up to the body.

Elements that frame an article are left out before.  A form, or an element that
only its name calls a frame, may also be a wrapper around the page's content: it
is judged by what it holds.
"""

from __future__ import annotations

import html
import re
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_blocks

MARKUP = re.compile(
    r"<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*>""", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article, whatever their text.
FRAME = frozenset("aside button dialog footer head menu nav select".split())
FRAME_NAME = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|promotion|related|replies|share|sharing|sidebar|social|sponsor[a-z]*"
    r"|subscribe|widget)(?![a-z])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements that an equal element closes when it is still open in the same container.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
CONTAINERS = frozenset("article aside blockquote body div dl fieldset footer form header main nav ol section table td th ul".split())
WHOLE = frozenset(["article", "main"])
# An element without an article inside is a wrapper when it holds so many times the text outside all frames.
WRAPPED = 10


class Page:
    """The elements of a page as flat lists (parents come first), and its pieces of text."""

    def __init__(self, source: str):
        self.parent, self.name, self.framed = [-1], ["body"], [False]
        self.doubtful = [False]     # frames unless they turn out to be wrappers
        self.chars = 0              # all text of the page, frames included
        self.pieces: list[tuple[int, int, str]] = []    # element, block number, text
        self.block = 0
        open_now, at = [0], 0
        for tag in MARKUP.finditer(source):
            self._text(open_now[-1], source[at:tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name in BLOCKS:
                self.block += 1
            if name == "br":
                self.pieces.append((open_now[-1], self.block, " "))
            if not name or name in VOID or name in ("html", "body"):
                continue
            if tag["end"]:
                self._close(open_now, name)
            else:
                self._open(open_now, name, tag["attributes"])
        self._text(open_now[-1], source[at:])
        if any(self.doubtful):
            self._settle()

    def _text(self, element: int, text: str) -> None:
        self.chars += len(text.strip())
        if text and not self.framed[element]:
            self.pieces.append((element, self.block, html.unescape(text) if "&" in text else text))

    def _close(self, open_now: list[int], name: str) -> None:
        for i in range(len(open_now) - 1, 0, -1):
            if self.name[open_now[i]] == name:
                del open_now[i:]
                return
            if name not in BLOCKS and self.name[open_now[i]] in BLOCKS:
                return      # a stray end tag of an inline element does not close the block around it

    def _open(self, open_now: list[int], name: str, attributes: str) -> None:
        for i in range(len(open_now) - 1, 0, -1):
            other = self.name[open_now[i]]
            if name in CLOSED_BY.get(other, ()):
                del open_now[i:]
                break
            if other in CONTAINERS:
                break
        inside = open_now[-1]
        named = " ".join(NAMED.findall(attributes)) if "=" in attributes else ""
        in_article = any(self.name[i] in WHOLE for i in open_now)
        framed = self.framed[inside] or name in FRAME or name == "header" and not in_article
        doubtful = name == "form" or name not in WHOLE and not re.match("h[1-6]$", name) and bool(FRAME_NAME.search(named))
        self.parent.append(inside)
        self.name.append(name)
        self.framed.append(framed)
        self.doubtful.append(doubtful and not framed)
        open_now.append(len(self.parent) - 1)

    def _settle(self) -> None:
        """Decide from the outside in which doubtful elements are wrappers; the others are frames."""
        size = len(self.parent)
        own = [0] * size
        for element, _, text in self.pieces:
            own[element] += len(text.strip())
        chars = own[:]
        holds = {name: [n == name and not f for n, f in zip(self.name, self.framed)] for name in WHOLE}
        for i in range(size - 1, 0, -1):
            up = self.parent[i]
            chars[up] += chars[i]
            for inside in holds.values():
                inside[up] = inside[up] or inside[i]
        while True:
            framed, outermost = self.framed[:], []
            for i in range(1, size):
                if framed[self.parent[i]]:
                    framed[i] = True
                elif self.doubtful[i] and not framed[i]:
                    framed[i] = True
                    outermost.append(i)
            rest = sum(n for n, f in zip(own, framed) if not f)
            has_article = any(n in WHOLE and not f for n, f in zip(self.name, framed))
            wrappers = [i for i in outermost if holds["main"][i] or not has_article and (
                chars[i] > rest if holds["article"][i] else chars[i] > WRAPPED * rest and 2 * chars[i] > self.chars)]
            if not wrappers:
                break
            for i in wrappers:
                self.doubtful[i] = False
        self.framed = framed
        self.pieces = [piece for piece in self.pieces if not framed[piece[0]]]

    def densities(self) -> tuple[list[float], list[float]]:
        """Composite text density of each element, and the sum over its children and its own text."""
        size = len(self.parent)
        chars, linked, tags, links = [0] * size, [0] * size, [1] * size, [0] * size
        own = [0] * size
        for element, _, text in self.pieces:
            own[element] += len(text.strip())
        for i in range(size - 1, -1, -1):
            chars[i] += own[i]
            if self.name[i] == "a":
                linked[i], links[i] = chars[i], links[i] + 1
            if i and not self.framed[i]:
                up = self.parent[i]
                chars[up] += chars[i]
                linked[up] += linked[i]
                tags[up] += tags[i]
                links[up] += links[i]
        share = linked[0] / max(chars[0], 1)

        def density(c: int, lc: int, t: int, lt: int) -> float:
            return c / t * log(1 + c / max(lc, 1) * t / max(lt, 1)) / log(c / max(c - lc, 1) * lc + share * c + e)
        each = [0.0 if self.framed[i] else density(chars[i], linked[i], tags[i], links[i]) for i in range(size)]
        sums = [density(n, 0, 1, 0) for n in own]
        for i in range(1, size):
            sums[self.parent[i]] += each[i]
        return each, sums

    def chosen(self) -> list[bool]:
        """Which elements belong to the main text."""
        each, sums = self.densities()
        size = len(self.parent)
        best = max(range(size), key=lambda i: (sums[i], -i))
        above = [best]
        while above[-1]:
            above.append(self.parent[above[-1]])
        threshold = min(each[i] for i in above)
        whole = [i for i in above if self.name[i] in WHOLE]
        best = whole[-1] if whole else best
        above = set(above[above.index(best) + 1:])
        taken = [False] * size
        for i in range(size):
            beside = i and self.parent[i] in above and i not in above and each[i] >= threshold > 0
            taken[i] = not self.framed[i] and (i == best or bool(beside) or i > 0 and taken[self.parent[i]])
        return taken


def main_text(source: str | None) -> str:
    """Main text of a page: one line for each block, single spaces, no markup; empty if there is none."""
    if not source:
        return ""
    page = Page(source)
    taken = page.chosen()
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.pieces:
        if taken[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """Main text and its length in code points for every page row; a null page has an empty text."""
    def work(block):
        texts = [main_text(t) for t in block.column(2).to_pylist()]
        return pa.record_batch([block.column(0), block.column(1), pa.array(texts, pa.string()),
                                pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return map_blocks(pages.select(F.col("page_id").cast("long"), "url", "html"), work,
                      "page_id long, url string, text string, n_chars long")
