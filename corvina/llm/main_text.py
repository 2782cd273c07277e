"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a list of text blocks.  A classifier, trained on the pages
themselves, scores each block by how it is written, and what its elements declare
adds to that; these costs are the capacities between the block and the two terminals.  Blocks that follow each other or share a parent
element are tied, so that a doubtful block goes with those around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.block_classifier import PRIOR, features, fit
from corvina.llm.min_cut import content_side
from corvina.sources.tables import read_table

PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*)>|<[!?][^<>]*>""", re.S)
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template textarea select button svg iframe object title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same kind.
REPEATED = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: Words in class, id or role that tell what an element is for.
BOILERPLATE = re.compile(
    r"(?i)(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|side-?bar|breadcrumbs?|"
    r"cookies?|consent|notices?|pop-?up|modal|newsletter|subscri\w*|sign-?up|log-?in|comments?|comment-?list|respond|"
    r"repl(?:y|ies)|disqus|shar(?:e|ing)|social|related|recommend\w*|widget|pagination|pager|copyright|toolbar)(?![a-z])")
#: Of these, names of elements whose articles are not the page's own.
FOREIGN = re.compile(r"(?i)(?<![a-z])(ads?|advert\w*|sponsor\w*|comments?|comment-?list|respond|repl(?:y|ies)|disqus|"
                     r"related|recommend\w*)(?![a-z])")
#: Names that tell how a page is laid out, what is open on it or what an article is about, not what the element is for.
LAYOUT = re.compile(r"(?i)(?<![\w-])(?:(?:has|have|no|not|with|without|hide|show|category|cat|tag|topic|format)[-_][\w-]+|"
                    r"[\w-]+[-_](?:open|opened|closed?|collapsed?|expanded|enabled|disabled))(?![\w-])")
CONTENT = re.compile(r"(?i)(?<![a-z])(article\w*|main|content|post|entry|story|body-?text|prose)(?![a-z])")
PURPOSE = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")

#: What an element declares, as evidence beside the text's own.
DECLARED = {"boilerplate": -10.0, "content": 5.0}
TIE_NEIGHBOUR, TIE_PARENT = 0.3, 0.8


class Block(NamedTuple):
    text: str
    linked: int
    parent: int
    purpose: str
    heading: bool


@lru_cache(4096)
def purpose_of(tag: str, attributes: str, inherited: str) -> str:
    """What an element is for: ``boilerplate``, ``named`` or ``foreign`` boilerplate, ``content`` or nothing.

    Boilerplate stays so, whatever it holds.  Where only a name says so, the
    page's main part is content again, and so are articles, whatever their own
    names, unless these or those around them are ``foreign``, such as comments.
    """
    if inherited == "boilerplate" or tag in BOILERPLATE_TAGS and not (tag == "header" and inherited == "content"):
        return "boilerplate"
    names = " ".join(PURPOSE.findall(attributes))
    telling = LAYOUT.sub("", names)
    if tag == "main" or tag == "article" and inherited != "foreign" and not FOREIGN.search(telling):
        return "content"
    if tag != "body" and BOILERPLATE.search(telling):
        return "foreign" if inherited == "foreign" or FOREIGN.search(telling) else "named"
    return "content" if inherited not in ("named", "foreign") and CONTENT.search(names) else inherited


def judge_forms(blocks: list[Block], forms: list[int]) -> list[Block]:
    """``blocks`` with those in forms as boilerplate, except in a form that holds most of the page.

    ``forms`` has the form around each block, 0 for none, and less than 0
    where an article or main part begins inside the form, which stays content.
    """
    held: Counter[int] = Counter()
    for block, form in zip(blocks, forms):
        if block.purpose != "boilerplate":
            held[abs(form)] += len(block.text)
    small = {form for form, size in held.items() if 2 * size <= held.total()}
    return [b._replace(purpose="boilerplate") if form > 0 and form in small else b for b, form in zip(blocks, forms)]


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space made single."""
    blocks: list[Block] = []
    forms: list[int] = []
    stack = [("", 0, "", 0)]
    words: list[str] = []
    state = {"linked": 0, "in_link": 0}
    at = elements = 0

    def add(text: str) -> None:
        if text:
            words.append(text)
            if state["in_link"]:
                state["linked"] += len(text)

    def finish() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            tag, element, purpose, form = stack[-1]
            purpose = "boilerplate" if purpose in ("named", "foreign") else purpose
            forms.append(form)
            parent = stack[-2][1] if tag in REPEATED or tag in HEADINGS else element
            blocks.append(Block(text, state["linked"], parent, purpose, tag in HEADINGS))
        words.clear()
        state["linked"] = 0

    while found := PART.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in HIDDEN:
            if not closing and not found[3].endswith("/"):
                end = re.compile(f"(?i)</{re.escape(tag)}\\s*>").search(page, at)
                at = end.end() if end else len(page)
            add(" ")
        elif tag == "br":
            add(" ")
        elif tag in INLINE:
            if tag == "a":
                state["in_link"] = 0 if closing else 1
        else:
            finish()
            state["in_link"] = 0
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth and (tag not in REPEATED or depth == len(stack) - 1):
                    del stack[depth:]
            elif tag not in VOID:
                while len(stack) > 1 and stack[-1][0] in REPEATED and (tag == stack[-1][0] or stack[-1][0] == "p"):
                    stack.pop()
                elements += 1
                form = elements if tag == "form" else -abs(stack[-1][3]) if tag in CONTENT_TAGS else stack[-1][3]
                stack.append((tag, elements, purpose_of(tag, found[3], stack[-1][2]), form))
    add(page[at:])
    finish()
    return judge_forms(blocks, forms)


def score(block: Block, weights: Sequence[float]) -> float:
    """The evidence that a block is content; a positive sum speaks for it."""
    written = features(block.text, block.linked, block.heading)
    return DECLARED.get(block.purpose, 0.0) + sum(w * x for w, x in zip(weights, written))


def main_text(page: str | None, weights: Sequence[float] = tuple(PRIOR.values())) -> str:
    """The content blocks of a whole page, joined by empty lines."""
    blocks = read_blocks(page or "")
    ties = [(i, i + 1, TIE_NEIGHBOUR) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            ties.append((last[block.parent], i, TIE_PARENT))
        last[block.parent] = i
    kept = content_side([score(b, weights) for b in blocks], ties)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def train_classifier(pages: DataFrame, html_col: str = "html", sample_pages: int = 2000) -> tuple[float, ...]:
    """Classifier weights from the blocks that declare their purpose on about ``sample_pages`` pages.

    The pages are drawn by a hash of their text, so that the same table gives
    the same weights however it is partitioned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((*features(b.text, b.linked, b.heading), b.purpose == "content")
                           for page in batch.column(0) for b in read_blocks(page.as_py()) if b.purpose)
            if seen:
                cells = [pa.array(map(float, c)) for c in zip(*seen)]
                yield pa.RecordBatch.from_arrays([*cells, pa.array(seen.values(), pa.int64())], [*PRIOR, "content", "n"])

    share = min(1.0, sample_pages / max(1, pages.count()))
    drawn = pages.select(html_col).where(F.col(html_col).isNotNull() & (
        F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < share * 1_000_000))
    keys = [*PRIOR, "content"]
    counted = drawn.mapInArrow(run, ", ".join(f"{k} double" for k in keys) + ", n long") \
        .groupBy(keys).agg(F.sum("n")).orderBy(keys).collect()
    cells = np.array(counted, dtype=float).reshape(-1, len(keys) + 1)
    return fit(cells[:, :-2], cells[:, -2], cells[:, -1])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html", sample_pages: int = 2000) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    The classifier is trained on about ``sample_pages`` of them first.  Null
    and empty pages have an empty text; repeated rows each get their row.
    """
    weights = train_classifier(pages, html_col, sample_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            cells = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(cells, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
