"""Main text of web pages.

A page becomes a flat list of text blocks.  Each block has its word count,
its share of linked words, the same of the blocks before and after it, and
two marks: whether an enclosing element is named as something beside the
article (a menu, an advert, reader comments), and how it lies to the page's
article element.  A decision tree trained on a small labelled table keeps or
drops each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled blocks.  Words and link share of the block, the one before and the one
#: after; marked as beside the article; article (1 inside it, -1 outside, 0 page has
#: none); main text or not.
LABELLED_BLOCKS = """
1 1.0 1 1.0 1 1.0 1 -1 0
2 1.0 1 1.0 1 1.0 0 0 0
3 1.0 2 1.0 2 1.0 0 -1 0
1 1.0 1 1.0 9 0.0 1 0 0
9 0.0 1 1.0 12 0.0 1 -1 0
12 0.0 1 1.0 11 0.0 1 0 0
30 0.0 2 1.0 60 0.0 1 -1 0
45 0.1 30 0.0 25 0.0 1 1 0
8 0.0 70 0.0 40 0.0 1 1 0
60 0.0 80 0.0 55 0.0 1 0 0
12 0.0 9 0.0 40 0.0 0 1 1
60 0.0 12 0.0 80 0.0 0 1 1
1 0.0 60 0.0 45 0.0 0 1 1
1 0.0 9 0.0 1 0.0 0 1 1
2 0.0 1 0.0 8 0.0 0 1 1
150 0.05 60 0.0 8 0.0 0 1 1
25 0.4 60 0.0 80 0.0 0 1 1
6 1.0 60 0.0 80 0.0 0 1 1
9 0.0 80 0.0 0 0.0 0 1 1
14 0.0 80 0.0 0 0.0 0 -1 0
40 0.0 1 1.0 10 0.0 0 -1 0
9 0.1 20 0.0 0 0.0 0 -1 0
70 0.0 10 0.0 80 0.0 0 0 1
35 0.1 80 0.0 60 0.0 0 0 1
20 0.0 50 0.0 45 0.0 0 0 1
6 0.0 70 0.0 60 0.0 0 0 1
8 0.0 3 1.0 90 0.0 0 0 1
4 0.0 2 1.0 3 1.0 0 0 0
5 0.0 2 1.0 0 0.0 0 0 0
18 0.9 60 0.0 12 0.9 0 0 0
12 0.8 18 0.9 10 0.9 0 0 0
90 0.0 0 0.0 0 0.0 0 0 1
7 0.0 1 1.0 12 0.0 0 1 1
11 0.0 1 1.0 30 0.0 0 1 1
5 0.0 2 1.0 4 0.0 0 1 1
40 0.0 1 1.0 0 0.0 0 1 1
22 0.0 40 0.0 1 1.0 0 1 1
3 0.0 8 0.0 2 1.0 0 1 1
65 0.0 3 1.0 1 1.0 0 1 1
2 0.5 20 0.0 30 0.0 0 1 1
1 0.0 6 1.0 3 0.0 0 1 1
33 0.0 50 0.0 20 0.0 1 1 0
10 0.0 25 0.0 90 0.0 1 1 0
4 0.5 60 0.0 80 0.0 1 1 0
80 0.0 60 0.0 90 0.0 1 -1 0
50 0.0 70 0.0 90 0.0 0 -1 0
7 0.0 9 0.0 85 0.0 0 -1 0
25 0.0 40 0.0 30 0.0 0 -1 0
70 0.0 50 0.0 40 0.0 1 0 0
55 0.0 2 1.0 1 1.0 0 0 1
4 1.0 0 0.0 9 0.0 0 1 1
3 1.0 9 0.0 2 0.0 0 1 1
5 1.0 1 0.0 18 0.8 0 1 1
18 0.8 5 1.0 0 0.0 0 1 1
12 1.0 14 0.9 10 1.0 0 1 1
7 1.0 30 0.0 1 1.0 0 1 1
2 1.0 1 1.0 40 0.0 0 1 1
1 1.0 12 1.0 0 0.0 0 1 1
1 0.0 1 0.0 0 0.0 0 1 1
3 0.0 2 1.0 2 0.0 0 1 1
2 0.0 1 1.0 1 0.0 0 1 1
4 0.0 2 1.0 0 0.0 0 1 1
5 0.0 1 0.0 3 1.0 0 1 1
1 1.0 1 1.0 1 1.0 0 1 1
2 1.0 20 0.0 3 0.0 0 1 1
9 0.9 6 0.0 30 0.0 0 1 1
2 0.0 2 1.0 50 0.0 0 0 1
1 0.0 50 0.0 12 0.0 0 0 1
3 0.0 12 0.0 30 0.0 0 0 1
4 0.0 0 0.0 25 0.0 0 0 1
5 0.0 40 0.0 7 0.0 0 0 1
2 0.0 30 0.0 2 1.0 0 0 1
3 0.0 3 0.0 60 0.0 0 0 1
4 0.0 2 1.0 50 0.0 0 0 1
5 0.0 1 1.0 20 0.0 0 0 1
6 0.0 3 1.0 12 0.0 0 0 1
3 0.0 1 1.0 9 0.0 0 0 1
40 0.6 30 0.0 50 0.0 0 0 1
25 0.6 2 1.0 20 0.0 0 0 1
9 0.6 40 0.0 2 1.0 0 0 1
6 1.0 60 0.0 80 0.0 0 0 1
4 1.0 2 1.0 70 0.0 0 0 1
60 0.0 30 0.0 9 1.0 0 0 1
12 0.0 2 1.0 14 0.9 0 0 1
6 0.1 20 0.0 12 1.0 0 0 1
30 0.6 9 0.0 8 1.0 0 0 1
8 0.6 12 1.0 12 1.0 0 0 1
6 0.0 2 1.0 2 1.0 0 0 1
6 0.6 1 1.0 0 0.0 0 0 1
5 0.9 3 1.0 60 0.6 0 0 1
12 1.0 9 1.0 48 0.9 0 0 1
2 0.0 40 0.0 9 1.0 0 0 1
2 0.0 9 0.0 2 0.0 0 0 1
1 0.0 3 0.0 5 0.0 0 0 1
3 0.0 0 0.0 2 0.0 0 0 1
4 0.0 5 0.0 0 0.0 0 0 1
1 0.0 1 1.0 1 1.0 0 0 0
2 0.0 2 1.0 0 0.0 0 0 0
9 1.0 40 0.0 12 0.0 0 0 0
14 0.75 30 0.0 44 0.0 0 0 0
6 0.75 8 1.0 30 0.0 0 0 0
3 0.75 1 1.0 9 0.0 0 0 0
1 1.0 2 1.0 2 0.0 0 0 0
2 1.0 30 0.0 3 0.0 0 0 0
3 1.0 60 0.0 2 1.0 0 0 0
3 0.0 2 1.0 0 0.0 0 0 0
3 0.0 1 1.0 2 1.0 0 0 0
"""

BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = set("script style noscript template title svg math iframe object textarea select button".split())
ASIDE_TAGS = {"nav", "aside", "form", "menu", "dialog"}
#: Beside the article unless they stand inside it.
FRAME_TAGS = {"header", "footer"}
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Classes that mark the article itself, whatever else its names say.
MAIN_NAMES = {"article", "content", "entry", "hentry", "main", "post", "story"}
_NAME = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, beside, inside article) for every block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.unseen: list[tuple[str, int]] = []  # with the number of open elements around it
        self.text: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, beside, article = self.open[-1] if self.open else ("", False, False)
            self.blocks.append((text, text.count(" ") + 1, self.linked, beside, article))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN_TAGS:
            self.unseen.append((tag, len(self.open)))
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
        if tag == "a" and any(k == "href" for k, _ in attrs):
            self.links = 1
        if tag in BLOCK_TAGS and tag not in VOID_TAGS:
            _, beside, article = self.open[-1] if self.open else ("", False, False)
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            beside = (
                beside
                or tag in ASIDE_TAGS
                or (tag in FRAME_TAGS and not article)
                or (
                    tag not in ("html", "body", "article", "main")
                    and MAIN_NAMES.isdisjoint(names.split())
                    and not ASIDE_NAMES.isdisjoint(_NAME.findall(names))
                )
            )
            self.open.append((tag, beside, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        hidden = [t for t, _ in self.unseen]
        if tag in hidden:
            del self.unseen[hidden.index(tag) :]
        if tag == "a":
            self.links = 0
        if tag in BLOCK_TAGS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    # a control without an end tag ends with the element around it
                    self.unseen = [(t, depth) for t, depth in self.unseen if depth <= i]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    words = np.array([b[1] for b in blocks], dtype=float)
    share = np.array([b[2] for b in blocks]) / words
    own = np.column_stack([words, np.minimum(share, 1)])
    edge = np.zeros((1, 2))
    article = np.array([b[4] for b in blocks])
    side = np.where(article, 1, -1) if article.any() else np.zeros(len(blocks))
    return np.column_stack([own, np.r_[edge, own[:-1]], np.r_[own[1:], edge], [b[3] for b in blocks], side])


def fit_tree(x: np.ndarray, y: np.ndarray) -> tuple:
    """Decision tree by Gini impurity: (feature, threshold, lower side, upper side), or a leaf (share of ones,)."""
    best = (2 * y.mean() * (1 - y.mean()) * len(y), None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= cut
            impurity = sum(2 * p.mean() * (1 - p.mean()) * len(p) for p in (y[low], y[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, f, cut)
    _, f, cut = best
    if f is None:
        return (float(y.mean()),)
    low = x[:, f] <= cut
    return f, float(cut), fit_tree(x[low], y[low]), fit_tree(x[~low], y[~low])


def tree_share(tree: tuple, x: np.ndarray) -> np.ndarray:
    """Share of ones in the leaf of each row."""
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    f, cut, low, high = tree
    return np.where(x[:, f] <= cut, tree_share(low, x), tree_share(high, x))


def block_tree(labelled: str = LABELLED_BLOCKS) -> tuple:
    """Tree trained on a table of labelled blocks."""
    table = np.array([[float(v) for v in line.split()] for line in labelled.strip().splitlines()])
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: tuple) -> str:
    """Kept blocks of a page joined by line ends; empty for null or if there are none."""
    blocks = page_blocks(html) if html else []
    if not blocks:
        return ""
    kept = tree_share(tree, _features(blocks)) >= 0.5
    return "\n".join(b[0] for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page as column ``out``; null and empty pages give an empty text."""
    tree = block_tree()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(h, tree) for h in html], dtype=object)

    return pages.withColumn(out, extract(F.col(html_col)))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
