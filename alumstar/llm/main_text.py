"""Main text of web pages by maximum-scoring subsequence.

A page is read as words and tags. Words score positive and tags negative, with weights learned
from pages whose authors mark the main text themselves (<article> or <main>); one linear scan
finds the contiguous region with the highest sum. Elements that never hold main text (menus,
footers, forms, adverts, scripts, reader comments ...) score against a region and are left out
of its text. Some are known by their class or id only; such a name counts for nothing on a
paragraph or heading, on the outermost <article>, or on an element that holds the page's <h1> or
nearly all of its words. Blocks are joined in page order by one line break.

Null, empty or text-free pages give an empty text. Unclosed and stray tags are tolerated. At
most ``LABELLED_PAGES`` pages are used to learn the weights; without any, fixed weights
apply. Repeated rows are treated alike; an empty table gives an empty result. Columns of the
input named like an added one are replaced.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_PAGES = 300
LABELLED_CHARS = 200_000

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>|\Z", re.I) for name in ("script", "style", "title", "textarea", "noscript", "template", "svg", "iframe")}
_LANDMARKS = {"article", "main"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_SIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Elements of running text, where a link is part of a sentence.
_PROSE = {"p", "blockquote", "dd", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
_UNNAMED = {"html", "body", *_PROSE}
_SIDE_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comment\w*|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])", re.I)
#: Names of a page's header; inside the main text they hold its title.
_HEADER_NAMES = re.compile(r"(?:class|id)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:(?:site|page|top)-)?header(?![\w-])", re.I)
_DEFAULT_WORD, _DEFAULT_TAG, _SIDE_WORD = 1.0, -0.5, -0.25


def read_blocks(page: str) -> list[tuple[str, bool, bool, Counter]]:
    """Text blocks in page order: (text, beside the main text, inside <article> or <main>, features).

    Features count the words by enclosing element and the tags opened since the last block.
    """
    blocks, parts, features = [], [], Counter()
    open_: list[tuple[str, bool]] = []  # (name, whether it starts a side element)
    side = landmark = named = 0
    within: list[int] = []  # elements around the text that only their names put beside the main text
    held, whole = Counter(), set()  # words in such elements, and those that hold the main text after all

    def close_block() -> None:
        nonlocal parts, features
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, side > 0, landmark > 0, features, tuple(within)))
            held.update(dict.fromkeys([0, *within], len(text.split())) if not side else ())
            features = Counter()
        parts = []

    def add(text: str) -> None:
        if text:
            parts.append(entities.unescape(text))
            inside = next((n for n, _ in reversed(open_) if n not in _INLINE), "body")
            if inside not in _PROSE and any(name == "a" for name, _ in open_[-3:]):
                inside = "a"
            features["word " + inside] += len(text.split())

    at = 0
    while tag := _TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_block()
        if tag[1]:
            if any(n == name for n, _ in open_):
                while open_:
                    was, marked = open_.pop()
                    side -= marked is True
                    if marked is None:
                        within.pop()
                    landmark -= was in _LANDMARKS
                    if was == name:
                        break
            continue
        features["tag " + name] += 1
        if name == "br":
            parts.append(" ")
        if name in _RAW:
            at = _RAW[name].search(page, at).end()
        elif name not in _VOID:
            marked = name in _SIDE or not landmark and (name == "header" or bool(_HEADER_NAMES.search(tag[3])))
            if not marked and name not in _UNNAMED and _SIDE_NAMES.search(tag[3]) and (
                    landmark or within or name not in _LANDMARKS):
                marked = None
                named += 1
                within.append(named)
            if name == "h1" and not side:
                whole.update(within)
            if name in _LANDMARKS and marked is False and side and not landmark:
                # An unclosed menu or a form around the whole page.
                open_, side = [(n, None if m is None else False) for n, m in open_], 0
            side += marked is True
            landmark += name in _LANDMARKS
            open_.append((name, marked))
    add(page[at:])
    close_block()
    whole.update(k for k, words in held.items() if words > 0.9 * held[0])
    return [(text, beside or not whole.issuperset(names), inside, found) for text, beside, inside, found, names in blocks]


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Scaled log-odds of each feature to lie in the marked main text; tags stay negative.

    Words of side elements teach nothing about other words, as they have a weight of their own.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for _, side, landmark, features in read_blocks(page):
            (inside if landmark and not side else outside).update(
                {f: n for f, n in features.items() if f.startswith("tag") or not side})
    weights = {}
    for name in inside | outside:
        odds = max(-4.0, min(4.0, math.log((inside[name] + 1) / (outside[name] + 1)))) / 4
        weights[name] = odds if name.startswith("word") else min(odds, 0.0) / 2 - 0.1
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best contiguous region of a page."""
    blocks = read_blocks(page)
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for k, (_, side, _, features) in enumerate(blocks):
        words = sum(n * (_SIDE_WORD if side else weights.get(f, _DEFAULT_WORD)) for f, n in features.items() if f[0] == "w")
        tags = sum(n * weights.get(f, _DEFAULT_TAG) for f, n in features.items() if f[0] == "t")
        if total + tags <= 0:
            total, start, tags = 0.0, k, 0.0  # tags before the first block of a region are not part of it
        total += tags + words
        if total > best:
            best, region = total, (start, k + 1)
    return "\n".join(text for text, side, _, _ in blocks[slice(*region)] if not side)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text", labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """Add ``text``, the main text of the page in ``html``."""
    column = F.col(html).cast("string")
    marked = column.rlike(r"(?i)<(article|main)[\s>]") & (F.length(column) <= LABELLED_CHARS)
    # Choose by hash first, so that no more pages than needed ever travel.
    hashed = pages.where(marked).select(F.xxhash64(column).alias("key"), column.alias("html"))
    keys = [row["key"] for row in hashed.select("key").distinct().orderBy("key").limit(labelled_pages).collect()]
    sample = hashed.where(F.col("key").isin(keys)).dropDuplicates(["key"]).orderBy("key").collect() if keys else []
    weights = learn_weights([row["html"] for row in sample])
    udf = F.arrow_udf(lambda batch: pa.array([main_text(p.as_py() or "", weights) for p in batch], pa.string()), "string")
    return pages.withColumn(text, udf(column))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
