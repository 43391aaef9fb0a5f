"""Main text of web pages by line-block distribution.

A page without its markup is a list of lines, one per block element.  Text is
dense where the article stands and thin around it, so the sums of text length
over a sliding window of lines surge where the article begins and dive where it
ends; what lies between the first surge and the last dive is kept, with the
headline before it and short paragraphs after it.  Lines of menus, notices, forms and the like
count as empty, and so do lines of links on pages that do not mark their article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import small_batches
from clickmart.sources.tables import read_table

#: Elements whose content is never text; annotations repeat a formula in another notation.
SILENT = "script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|canvas|audio|video|textarea|select|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
#: Elements that end a line.  Inside a line, other markup leaves no trace, and a line break is white space.
BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol "
             "option p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that cannot hold other blocks: the next block ends them.
LINES = set("p li dt dd h1 h2 h3 h4 h5 h6 td th tr option summary legend label".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLE = {"article", "main"}
ASIDE = set("aside button dialog fieldset footer form head label menu nav search".split())
#: Parts of class names and ids, between hyphens, that tell what is no part of the article; and how others begin.
ASIDE_NAMES = set("ad ads banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr "
                  "menu modal nav navbar navigation newsletter notice notices pagination popup related reply replies share "
                  "sharing sidebar skip social subscribe toolbar widget".split())
ASIDE_STARTS = ("advert", "promo", "sponsor")
PAGE_HEADERS = {start + mark + "header" for start in ("", "site", "page", "top") for mark in ("", "-", "_")}
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none")


def _aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ARTICLE or name in ("html", "body"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes.lower()):
        value = "".join(values)
        if key == "hidden" or (key == "style" and NOT_SHOWN.search(value)):
            return True
        if key in ("class", "id", "role"):
            for word in value.split():
                parts = word.replace("_", "-").split("-")
                if word in PAGE_HEADERS or any(part in ASIDE_NAMES or part.startswith(ASIDE_STARTS) for part in parts):
                    return True
    return False


def page_lines(html: str) -> list[tuple[str, int, bool, str]]:
    """Text, length of the text that counts, whether it stands in an article, and its block, for each line of a page."""
    lines, parts, linked, link = [], [], 0, False
    # Open blocks: name, whether it or one around it is no part of the article, whether it lies in an article.
    opened = [("", False, False)]
    places: dict[str, list[int]] = {}  # where blocks of each name stand in it

    def end_line() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            block, aside, inside = opened[-1]
            counts = not aside and (inside or linked * 2 <= len(text))
            lines.append((text, len(text) if counts else 0, inside, block))
        parts, linked = [], 0

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += (token.start() - at) * link
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            link = not token[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_line()
            if token[2]:
                if places.get(name):
                    place = places[name][-1]
                    for closed, *_ in opened[place:]:
                        places[closed].pop()
                    del opened[place:]
                continue
            if opened[-1][0] in LINES and (opened[-1][0] == "p" or name in LINES - {"p"}):
                places[opened.pop()[0]].pop()
            if name != "hr":
                _, aside, inside = opened[-1]
                places.setdefault(name, []).append(len(opened))
                opened.append((name, aside or _aside(name, token[4], inside), inside or name in ARTICLE))
    parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str, window: int = 3, surge: int = 60) -> str:
    """The article of a page, one line per block; empty if there is none.

    Text surges where a window of lines holds over ``surge`` characters, and dives where a whole window is empty;
    the article reaches from the dive before the first surge to the dive after the last.  It begins earlier at a
    headline, and ends later at a paragraph.  All of its lines that count are kept.  On a page that marks its
    article, or has less text than that, every line that counts is kept.
    """
    lines = page_lines(html)
    marked = any(inside and size for _, size, inside, _ in lines)
    sizes = [size if inside or not marked else 0 for _, size, inside, _ in lines]
    sums = [sum(sizes[max(0, i - window + 1):i + 1]) for i in range(len(sizes))]
    start, end = 0, len(lines)
    dense = [i for i, total in enumerate(sums) if total > surge]
    if dense and not marked:
        start = max((i + 1 for i in range(dense[0]) if not sums[i]), default=0)
        end = next((i for i in range(dense[-1], len(sums)) if not sums[i]), len(sums))
        heads = [(lines[i][3], i) for i in range(start) if sizes[i] and lines[i][3] in HEADINGS]
        start = next((i for name, i in reversed(heads) if name == "h1"), heads[-1][1] if heads else start)
        end = max((i + 1 for i in range(end, len(lines)) if sizes[i] and lines[i][3] == "p"), default=end)
    return "\n".join(lines[i][0] for i in range(start, end) if sizes[i])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    A null or empty page, and one without an article, has an empty text.  Columns of ``pages`` that carry one of
    the added names are replaced.
    """
    small_batches(pages.sparkSession)
    kept = pages.drop(*({"text", "n_chars"} - {html}))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch["_html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["_row", "text", "n_chars"])

    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns if c not in (html, "text", "n_chars")]).alias("_row"), F.col(html).alias("_html"))
    schema = rows.select("_row", F.lit("").cast("string").alias("text"), F.lit(None).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(extract, schema).select("_row.*", "text", "n_chars")


def pages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
