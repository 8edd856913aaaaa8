"""Visible text of HTML pages, laid out as a text browser would show it.

A scanner finds tags and text; a stack of open elements supplies the end tags that authors leave out
and knows what is hidden; a renderer turns the elements into lines.  Paragraphs, headings, lists and
tables stand apart by a blank line, other blocks begin a line, list items get a bullet or number and
their depth, and the cells of a table are aligned in columns, below cells that span rows too.  Every
visible word is kept.

Elements are hidden by their kind, by attributes, and by rules of the page's own style sheets with simple
selectors: an element's name, a class, an id, or a name with one of these.  What is not displayed goes with
all its parts, while parts of an invisible element can be visible again.

A null or empty page gives an empty text.  Broken mark-up never fails; an unclosed tag, comment or
script reaches to the end of the page.  Work and memory grow in proportion to a page's length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loomnet.llm.text import map_texts, text_blocks

#: A quote opens a value only behind the equals sign of an attribute; elsewhere it is an ordinary character.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)|(?=>|\Z))|(?!\s*+=))"""
ATTRIBUTE = re.compile(_ATTRIBUTE)
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>")
SPACES = re.compile(r"[ \t\n\r\f]+")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
STYLE = re.compile(r"<style(?:\s+type=[\"']?text/css[\"']?)?\s*>(.*?)</style", re.I | re.S)
COMMENT = re.compile(r"/\*.*?\*/|<!--|-->", re.S)
#: A rule for some media only (with its own rules), or another instruction to the browser.
AT_RULE = re.compile(r"@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})")
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SELECTOR = re.compile(r"([a-z][a-z0-9]*|\*?)([.#][\w-]+)?", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noframes", "xmp"}
HIDDEN = {"head", "script", "style", "title", "noscript", "iframe", "noframes", "template", "datalist", "object", "audio", "video", "canvas"}
#: Parts of drawings (svg) and formulas (math) that are not shown, and those that hold HTML again.
HIDDEN_FOREIGN = {"annotation", "annotation-xml", "clippath", "defs", "desc", "marker", "mask", "metadata", "mphantom", "pattern", "symbol"}
HOLDS_HTML = {"foreignobject", "desc", "title", "annotation-xml", "mi", "mn", "mo", "ms", "mtext"}
ENDS_FOREIGN = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: Parts of a formula whose own parts stand apart.
APART = {"mfrac", "mover", "mroot", "mtable", "mtr", "munder", "munderover"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "menu", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "optgroup", "option", "section", "summary"}
CELLS = {"td", "th"}
ROWS = {"tr", "thead", "tbody", "tfoot", "caption", "colgroup"}

#: What a start tag ends, and the elements it can't look beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": (CELLS | {"caption"}, {"tr", "table"}),
    "th": (CELLS | {"caption"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": (ROWS, {"table"}),
    "tbody": (ROWS, {"table"}),
    "tfoot": (ROWS, {"table"}),
    "option": ({"option"}, {"select", "table"}),
    "optgroup": ({"option", "optgroup"}, {"select", "table"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "caption", "legend", "optgroup", "option"}
PARAGRAPH_SCOPE = {"table", "td", "th", "caption", "button"}

DEEPEST_INDENT = 20
WIDEST_COLUMN = 60
MOST_SPANNING = 100  # cells that can keep their columns free in the rows below at one time


def declarations(style: str) -> dict[str, str]:
    """Display and visibility that a style asks for."""
    return {name.lower(): value.lower() for name, value in DECLARATION.findall(style)} if ":" in style else {}


def style_rules(html: str) -> dict[tuple[str, str], dict[str, str]]:
    """What the page's style sheets say about display and visibility, by element name and class or id."""
    rules: dict[tuple[str, str], dict[str, str]] = {}
    for sheet in STYLE.findall(html) if "<style" in html.lower() else ():
        for selectors, body in RULE.findall(AT_RULE.sub("", COMMENT.sub("", sheet))):
            found = declarations(body)
            for selector in selectors.split(",") if found else ():
                if simple := SELECTOR.fullmatch(selector.strip()):
                    rules.setdefault((simple[1].lower().strip("*"), simple[2] or ""), {}).update(found)
    return rules


class Flow:
    """Lines of text under way: words are joined by single spaces, breaks wait for the next word."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.breaks = 0
        self.depth = 0
        self.bullet = ""

    def end_line(self, breaks: int) -> None:
        """At least ``breaks`` line ends before what follows."""
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line, self.breaks = [], 1
        self.space = False
        self.breaks = max(self.breaks, breaks)

    def _begin(self) -> None:
        if not self.line:
            if self.lines:
                self.lines.extend([""] * (self.breaks - 1))
            self.breaks = 0
            self.line.append("  " * min(max(0, self.depth - 1), DEEPEST_INDENT) + (self.bullet or "  " * (self.depth > 0)))
            self.bullet = ""

    def text(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if words[0] == " ":
            self.space = True
            words = words[1:]
        if words:
            if self.space and self.line:
                self.line.append(" ")
            self._begin()
            self.space = words[-1] == " "
            self.line.append(words[:-1] if self.space else words)

    def verbatim(self, text: str) -> None:
        for i, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            if i:
                self.breaks += not self.line
                self.end_line(self.breaks)
            if line:
                self._begin()
                self.line.append(line)

    def finish(self) -> str:
        self.end_line(0)
        return "\n".join(self.lines)


class Table:
    """Cells of a table under way; each has its text and the numbers of columns and rows it spans."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[str, int, int]]] = []

    def placed(self) -> Iterator[list[tuple[int, int, list[str]]]]:
        """First column, span and lines of each row's cells; a cell from a row above has no lines."""
        above: list[tuple[int, int, int]] = []  # first column, span and rows left
        for row in self.rows:
            cells, at, taken = [], 0, iter(above)
            held = next(taken, None)
            for text, span, _ in row:
                while held and held[0] <= at:
                    cells.append((*held[:2], []))
                    at, held = max(at, held[0] + held[1]), next(taken, None)
                cells.append((at, span, text.split("\n")))
                at += span
            new = [(column, span, down) for (column, span, lines), (_, _, down) in zip((c for c in cells if c[2]), row) if down > 1]
            above = sorted([(c, span, left - 1) for c, span, left in above if left > 1] + [(c, span, down - 1) for c, span, down in new])[:MOST_SPANNING]
            yield cells

    def lines(self) -> list[str]:
        rows = list(self.placed())
        widths: dict[int, int] = {}
        for row in rows:
            for at, span, cell in row:
                if span == 1 and cell:
                    widths[at] = min(WIDEST_COLUMN, max(widths.get(at, 0), *map(len, cell)))
        out = []
        for row in rows:
            for i in range(max((len(cell) for *_, cell in row), default=0)):
                line = []
                for at, span, cell in row:
                    width = sum(widths.get(c, 0) for c in range(at, at + span)) + 3 * (span - 1)
                    line.append((cell[i] if i < len(cell) else "").ljust(width))
                out.append(" | ".join(line).rstrip())
        return out


def spanned(value: str, most: int) -> int:
    """A span from 1 to ``most``; what is no number counts as 1."""
    return min(most, max(1, int(value))) if re.fullmatch(r"[0-9]{1,9}", value) else 1


class Page:
    """Open elements of a page and the text they have given so far."""

    def __init__(self, rules: dict[tuple[str, str], dict[str, str]]) -> None:
        self.rules = rules
        self.open: list[str] = []
        self.visible = [True]  # of the page and each open element
        self.foreign = [False]  # whether the page, and each open element, holds parts of a drawing or formula
        self.count: Counter[str] = Counter()
        self.hidden_from: int | None = None
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []
        self.spans: list[tuple[int, int]] = []

    def _end_head(self) -> None:
        """What can't stand in a head ends it, as authors may leave out its end tag and that of the body."""
        if self.open and self.open[-1] == "head":
            self._pop()

    def style(self, tag: str, values: dict[str, str]) -> dict[str, str]:
        """Display and visibility of an element: a more specific rule counts more, its own style most."""
        style = {"display": "none"} if "hidden" in values else {}
        if self.rules:
            names = ["", *(f".{c}" for c in values.get("class", "").split()), f"#{values.get('id', '')}"]
            for name in names:
                style |= self.rules.get(("", name), {}) | self.rules.get((tag, name), {})
        return style | declarations(values.get("style", ""))

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        while self.foreign[-1] and tag in ENDS_FOREIGN:
            self._pop()
        foreign = self.foreign[-1] or tag in ("svg", "math")
        if foreign and attributes.endswith("/"):
            return
        closes, stops = IMPLIED_ENDS.get(tag, (set(), set()))
        if closes:
            self._end_nearest(closes, stops)
        if tag in ENDS_PARAGRAPH and self.count["p"]:
            self._end_nearest({"p"}, PARAGRAPH_SCOPE)
        values = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
        flow = self.flows[-1]
        if tag in VOID:
            if self.hidden_from is None and tag == "br":
                flow.breaks += not flow.line
                flow.end_line(flow.breaks)
            elif self.hidden_from is None and tag == "hr":
                flow.end_line(2)
            return
        style = self.style(tag, values) if values or self.rules else {}
        if self.hidden_from is None and (tag in HIDDEN or style.get("display") == "none" or (tag == "dialog" and "open" not in values)):
            self.hidden_from = len(self.open)
        if self.hidden_from is None and foreign:
            style = {"visibility": values["visibility"]} | style if "visibility" in values else style
            if tag in HIDDEN_FOREIGN or values.get("display") == "none":
                self.hidden_from = len(self.open)
            elif tag == "text" or (tag == "tspan" and ("x" in values or "y" in values)) or (self.open and self.open[-1] in APART):
                flow.space = True
        seen = style.get("visibility", "inherit")
        self.visible.append(self.visible[-1] if seen == "inherit" else seen not in ("hidden", "collapse"))
        self.open.append(tag)
        self.foreign.append(foreign and tag not in HOLDS_HTML)
        self.count[tag] += 1
        if self.hidden_from is not None:
            return
        if tag in CELLS and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            self.spans.append((spanned(values.get("colspan", ""), 1000), spanned(values.get("rowspan", ""), 65534)))
            self.flows.append(Flow())
            return
        if tag in BLOCKS:
            flow.end_line(2 if tag in SPACED and not (self.lists and tag in ("ul", "ol", "menu")) else 1)
        if tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in ("ul", "ol", "menu"):
            start = values.get("start", "1")
            self.lists.append(int(start) if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1 if tag == "ol" else None)
            flow.depth += 1
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.bullet = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1

    def end(self, tag: str) -> None:
        if self.count[tag]:
            self._end_nearest({tag}, {"table"} if tag in CELLS or tag in ROWS else set() if tag in ("table", "body", "html") else CELLS)
        elif tag == "p" and self.hidden_from is None:
            self.flows[-1].end_line(2)
        elif tag == "br":
            self.start("br", "")

    def _end_nearest(self, tags: set[str], stops: set[str]) -> None:
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] in tags:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i] in stops:
                return

    def _pop(self) -> None:
        tag = self.open.pop()
        self.count[tag] -= 1
        self.visible.pop()
        foreign = self.foreign.pop()
        if self.hidden_from is not None:
            if self.hidden_from == len(self.open):
                self.hidden_from = None
            return
        if tag in CELLS and self.spans and self.tables:
            self.tables[-1].rows[-1].append((self.flows.pop().finish(), *self.spans.pop()))
            return
        flow = self.flows[-1]
        if (foreign and tag == "text") or (self.open and self.open[-1] in APART):
            flow.space = True
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
            flow.depth -= 1
        if tag == "table":
            flow.end_line(2)  # text outside the cells stands before the table
            for line in self.tables.pop().lines():
                flow.verbatim(line)
                flow.end_line(1)
        if tag == "li":
            flow.bullet = ""
        if tag in BLOCKS:
            flow.end_line(2 if tag in SPACED and not (self.lists and tag in ("ul", "ol", "menu")) else 1)

    def text(self, text: str, escaped: bool = True) -> None:
        text = unescape(text) if escaped and "&" in text else text
        if text.strip(" \t\n\r\f"):
            self._end_head()
        if text and self.hidden_from is None and self.visible[-1]:
            if self.count["pre"]:
                self.flows[-1].verbatim(text)
            else:
                self.flows[-1].text(text)

    def finish(self) -> str:
        while self.open:
            self._pop()
        return self.flows[0].finish()


def visible_text(html: str) -> str:
    """The text a reader of the page sees."""
    page, at, size = Page(style_rules(html)), 0, len(html)
    while at < size:
        begin = html.find("<", at)
        if begin < 0:
            page.text(html[at:])
            break
        follows = html[begin + 1 : begin + 3]
        if not re.match(r"/?[a-zA-Z]|[!?]|/.", follows):
            page.text(html[at : begin + 1])
            at = begin + 1
            continue
        page.text(html[at:begin])
        tag = TAG.match(html, begin)
        if tag:
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                page.end(name)
                continue
            raw = name in RAW and not page.foreign[-1]
            page.start(name, tag[3])
            if raw:
                close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                if name == "textarea":
                    page.text(html[at : close.start() if close else size])
                at = close.start() if close else size
        elif re.match(r"/?[a-zA-Z]", follows):
            break
        elif page.foreign[-1] and html.startswith("<![CDATA[", begin):
            end = html.find("]]>", begin)
            page.text(html[begin + 9 : end if end >= 0 else size], escaped=False)
            at = end + 3 if end >= 0 else size
        else:
            end = html.find("-->", begin + 4) if html.startswith("<!--", begin) else html.find(">", begin)
            at = size if end < 0 else end + (3 if html.startswith("<!--", begin) else 1)
    return page.finish()


def rendered_pages(pages: DataFrame) -> DataFrame:
    """``page_id`` and visible ``text`` of every row."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, html in text_blocks(batch, "html"):
                text = [visible_text(x) for x in html.to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([rows.column("page_id").cast(pa.int64()), pa.array(text, pa.string())], names=["page_id", "text"])

    return map_texts(pages.select("page_id", "html"), render, "page_id long, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return rendered_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
