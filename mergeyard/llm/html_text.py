"""The visible text of HTML pages, laid out: blocks apart, lists with markers, table cells in columns.

The builder keeps the stack of open elements, closes those whose end tags are implied, skips what a
browser would not show (by styles of the elements or of the page), keeps the labels of drawings and the signs of formulas, and lets every list item and table cell collect its own text first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style title template noscript datalist iframe object audio video canvas".split())
# Parts of drawings and formulas that are not shown, and those that hold HTML again.
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
HOLDS_HTML = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
# HTML elements that end a drawing or formula they open in.
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
                         "ruby s small span strong strike sub sup table tt u ul var".split())
# What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCK = APART | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form header hr html legend li main nav "
                          "option optgroup search section summary tr td th caption center".split())
# Elements whose end tag is implied when one of these opens, and the elements that stop the search for them.
IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
           **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"}))}
# Elements that an end tag does not reach past: those of other elements, and those of a table's own parts.
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
CLOSED_IN = frozenset("html table caption td th template".split())
STYLE_COMMENT = re.compile(r"/\*(?:.*?\*/|.*)", re.S)
SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
# Blocks of a style sheet that hold for some media only, and other rules that start with a sign.
AT_RULE = re.compile(r"@[^{};]*+(?:;|\{(?:[^{}]++|\{[^{}]*+\})*+\}?|)")
PLAIN_SELECTOR = re.compile(r"[a-z0-9]*(?:[.#][\w-]+)?", re.I)
SELECTOR_PART = re.compile(r"[.#]?[\w-]+")
SPACE = re.compile(r"[ \t\n\r\f]+")
DEEPEST_INDENT = 12
WIDEST_COLUMN = 60


class Flow:
    """Text with pending white space: the largest break asked for between two texts counts."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.lines = 0
        self.space = False
        self.column = 0  # of a table cell

    def add(self, text: str) -> None:
        if self.parts and (self.lines or self.space):
            self.parts.append("\n" * self.lines or " ")
        self.parts.append(text)
        self.lines, self.space = 0, False

    def text(self) -> str:
        return "".join(self.parts)


def number(text: str | None, otherwise: int) -> int:
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 9 else otherwise


def shown_by(style: str) -> dict[str, str]:
    """What a style says about ``display`` and ``visibility``; the last word counts."""
    return {name.lower(): value.lower() for name, value in SHOWN.findall(STYLE_COMMENT.sub("", style))}


class Table:
    """The rows of a table's cells, with the columns that cells of earlier rows reach into."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.taken: dict[int, int] = {}  # by column, the first row that is free again

    def place(self, columns: int, rows: int) -> int:
        """Make room for a cell in the last row, and return its column."""
        if not self.rows:
            self.rows.append([])
        row = self.rows[-1]
        while self.taken.get(len(row), 0) >= len(self.rows):
            row.append("")
        column = len(row)
        row += [""] * columns
        if rows > 1:
            self.taken |= dict.fromkeys(range(column, column + columns), len(self.rows) + rows - 1)
        return column


class Layout(HTMLParser):
    """Builds the text of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.ended = False
        self.open: list[str] = []
        self.flows = [Flow()]
        self.unseen = 0  # height of the stack at which something unseen was opened
        self.drawings = 0  # open drawings and formulas
        self.lists: list[int | None] = []  # the last number of each open list; None: bullets
        self.tables: list[Table] = []
        self.styles: dict[str, dict[str, str]] = {}  # what the page's own style sheets show and hide, by selector
        self.revealed: list[set[str]] = []  # what an element must be and have for another rule to show it
        self.sight: list[tuple[int, bool]] = []  # heights of the stack at which text was made invisible or visible again

    def close(self) -> None:
        self.ended = True
        super().close()

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ended else end  # an open comment hides the rest

    def drawing(self) -> int | None:
        """The place in the stack of the drawing or formula that is being read; none within HTML it holds."""
        found = None
        for n in range(len(self.open) - 1 if self.drawings else -1, -1, -1):
            if self.open[n] in HOLDS_HTML:
                break
            if self.open[n] in ("svg", "math"):
                found = n
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and "head" in self.open:
            self.close_to(self.open.index("head"))
        elif self.open and self.open[-1] == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in ENDS_DRAWING and (start := self.drawing()) is not None:
            self.close_to(start)
        if tag in IMPLIED:
            closed, stops = IMPLIED[tag]
            for n in range(len(self.open) - 1, -1, -1):
                if self.open[n] in closed:
                    self.close_to(n)
                    break
                if self.open[n] in stops:
                    break
        if tag in BLOCK and self.open and self.open[-1] == "p":
            self.close_to(len(self.open) - 1)
        if self.unseen:
            if tag not in VOID:
                self.open.append(tag)
            return
        if tag in ("br", "hr"):
            flow = self.flows[-1]
            flow.lines = flow.lines + 1 if tag == "br" else max(flow.lines, 1)
        elif tag == "img" and (alt := SPACE.sub(" ", dict(attrs).get("alt") or "").strip()):
            self.handle_data(alt)
        if tag in VOID:
            return
        about = dict(attrs)
        self.open.append(tag)
        style = self.style_of(tag, about)
        closed = "hidden" in about or tag == "dialog" and "open" not in about
        if tag in UNSEEN or tag in UNDRAWN and self.drawings or style.get("display", "none" if closed else "") == "none":
            self.unseen = len(self.open)
            return
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            self.sight.append((len(self.open), style["visibility"] == "visible"))
        self.drawings += tag in ("svg", "math")
        self.part(tag)
        if tag in ("ul", "ol"):
            self.lists.append(None if tag == "ul" else number(about.get("start"), 1) - 1)
        elif tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in ("thead", "tbody", "tfoot") and self.tables:
            self.tables[-1].taken.clear()
        if tag == "li" or tag in ("td", "th") and self.tables:
            self.flows.append(Flow())
            if tag != "li":
                columns, rows = number(about.get("colspan"), 1), number(about.get("rowspan"), 1)
                self.flows[-1].column = self.tables[-1].place(min(max(1, columns), 1000), rows or 1 << 16)  # 0: to the end

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag in self.open:
            stops = ("table", "template") if tag in TABLE_PARTS else CLOSED_IN
            for n in range(len(self.open) - 1, -1, -1):
                if self.open[n] == tag:
                    self.close_to(n)
                    break
                if self.open[n] in stops:
                    break

    def read_styles(self, sheet: str) -> None:
        """Note what a style sheet hides. Only selectors of one element, class or id hide, and only outside of media
        rules; any selector that an element may meet can show it again, so that no shown text is lost."""
        sheet = STYLE_COMMENT.sub("", sheet)
        for block in AT_RULE.sub("", sheet).split("}"):
            selectors, _, rules = block.partition("{")
            if style := shown_by(rules):
                for selector in filter(PLAIN_SELECTOR.fullmatch, map(str.strip, selectors.split(","))):
                    self.styles[selector] = self.styles.get(selector, {}) | style
        for block in sheet.split("}"):
            selectors, _, rules = block.rpartition("{")
            if shown_by(rules).get("display", "none") != "none":
                for selector in selectors.rpartition("{")[2].split(","):
                    if not PLAIN_SELECTOR.fullmatch(selector.strip()) or "{" in selectors:
                        last = re.split(r"[\s>+~]+", selector.strip())[-1]
                        if ":" not in last:
                            self.revealed.append(set(SELECTOR_PART.findall(last)))

    def style_of(self, tag: str, about: dict[str, str | None]) -> dict[str, str]:
        """What the page's style sheets and the element itself say about showing it."""
        style: dict[str, str] = {}
        if self.styles:
            own = [tag, *[f".{c}" for c in (about.get("class") or "").split()], *([f"#{about['id']}"] if about.get("id") else [])]
            for selector in [*own, *[tag + part for part in own[1:]]]:
                style |= self.styles.get(selector, {})
            if style.get("display") == "none" and any(parts <= {*own} for parts in self.revealed):
                del style["display"]
        return style | shown_by(about.get("style") or "")

    def close_to(self, height: int) -> None:
        """Close open elements until ``height`` are left."""
        while len(self.open) > height:
            tag = self.open.pop()
            if self.sight and self.sight[-1][0] > len(self.open):
                self.sight.pop()
            if self.unseen:
                if len(self.open) < self.unseen:
                    self.unseen = 0
                continue
            if tag in ("td", "th") and self.tables:
                cell = self.flows.pop()
                self.tables[-1].rows[-1][cell.column] = cell.text()
            elif tag == "li":
                self.item(self.flows.pop().text())
            elif tag in ("ul", "ol"):
                self.lists.pop()
            elif tag == "table" and (text := aligned(self.tables.pop().rows)):
                self.part("table")
                self.flows[-1].add(text)
            self.part(tag)
            self.drawings -= tag in ("svg", "math")

    def part(self, tag: str) -> None:
        """Ask for a new line or an empty line around a block, a label or a table row of a formula, and for a
        space around the other signs of a formula."""
        if self.drawings and tag in ("text", "foreignobject", "mtr"):
            self.flows[-1].lines = max(self.flows[-1].lines, 1)
        elif self.drawings and tag in ("mi", "mo", "mn", "ms", "mtext"):
            self.flows[-1].space = True
        if tag in BLOCK:
            nested = tag in ("ul", "ol") and len(self.lists) > 0 and "li" in self.open
            self.flows[-1].lines = max(self.flows[-1].lines, 2 if tag in APART and not nested else 1)

    def item(self, text: str) -> None:
        mark = "- "
        if self.lists and self.lists[-1] is not None:
            self.lists[-1] += 1
            mark = f"{self.lists[-1]}. "
        self.part("li")
        if text:
            deep = len(self.lists) > DEEPEST_INDENT
            self.flows[-1].add(mark + (text if deep else text.replace("\n", "\n" + " " * len(mark))))

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and SPACE.sub("", data):
            self.close_to(len(self.open) - 1)
        if self.open and self.open[-1] == "style":
            self.read_styles(data)
        if self.unseen or self.sight and not self.sight[-1][1]:
            return
        if (start := self.drawing()) is not None and self.open[start] == "svg" and "text" not in self.open[start:]:
            return  # drawings show only the text of labels
        flow = self.flows[-1]
        if "pre" in self.open or "textarea" in self.open:
            if text := data.replace("\r\n", "\n").strip("\n"):
                flow.add(text)
            flow.lines = max(flow.lines, len(data) - len(data.rstrip("\n")) if data.strip("\n") else min(1, len(data)))
            return
        text = SPACE.sub(" ", data)
        if text.strip(" "):
            flow.space = flow.space or text[0] == " "
            flow.add(text.strip(" "))
            flow.space = text[-1] == " "
        elif text:
            flow.space = True


def aligned(rows: list[list[str]]) -> str:
    """Rows of cells as text in columns. If a cell has several lines, the table is taken for page layout,
    and its cells follow one another."""
    rows = [row for row in rows if any(row)]
    if any("\n" in cell for row in rows for cell in row):
        return "\n".join(cell for row in rows for cell in row if cell)
    widths: dict[int, int] = {}
    for row in rows:
        for n, cell in enumerate(row):
            widths[n] = max(widths.get(n, 0), min(len(cell), WIDEST_COLUMN))
    return "\n".join("  ".join(cell.ljust(widths[n]) for n, cell in enumerate(row)).rstrip() for row in rows)


def page_text(html: str) -> str:
    """The visible text of one page."""
    layout = Layout()
    layout.feed(html)
    layout.close()
    layout.close_to(0)
    return layout.flows[0].text()


def with_page_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Replace ``html`` by the page's visible text. Null pages give null, pages that show nothing an empty
    text; every row and its other columns stay, but an existing column of that name is replaced."""
    kept = [c for c in df.columns if c.lower() not in (html.lower(), name.lower())]
    rows = df.select(F.col(f"`{html}`").cast("string").alias("_html"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else page_text(h) for h in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(texts, pa.string())], ["_row", "_text"])

    return rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _text string").select("_row.*", F.col("_text").alias(name))
