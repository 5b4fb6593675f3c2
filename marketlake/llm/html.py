"""Extract the main text of web pages from flat text blocks.

A page becomes a list of text blocks. Each is described by its word count and link
density, those of its neighbours, and whether the markup around it names an
article or a menu, footer, advert and the like. A decision tree trained on a small
labelled table tells article blocks from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|template|noscript|textarea|select|title|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # Quotes enclose a value only where they follow the equals sign.
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.I)
# Words in class, id and role attributes that mark what surrounds an article.
OTHER_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo related search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
OTHER_TAGS = set("nav footer aside form button dialog menu".split())
ARTICLE_TAGS = {"article", "main"}
# How surely markup sets a block apart from the article. A name may only mention a
# part ("has-sidebar"), or be that of the part ("sidebar-right"); an article inside
# named parts is still one, but not inside a menu or where nothing is shown.
MENTIONED, NAMED_PART, OTHER_PART, UNSEEN = 1, 2, 3, 4
# A longer name may only begin like that of another part ("share-price-story"). Inside an
# article, a block of so many words with few links then counts as a mention.
BEGUN, STORY_WORDS, STORY_LINKS = 1.5, 25, 0.2
# Names on these describe the page, not a part of it.
WHOLE_TAGS = {"html", "body", "main"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Labelled blocks: words, link density, words before, link density before, words
# after, link density after, inside an article (1), inside other parts (1 to 4, as
# above), main text (1).
TRAINING = [
    # Articles keep their headings, short lines and linked words.
    (45, 0.0, 60, 0.0, 52, 0.0, 1, 0, 1), (120, 0.02, 8, 0.0, 80, 0.0, 1, 0, 1), (2, 0.0, 40, 0.0, 33, 0.0, 1, 0, 1),
    (1, 0.0, 25, 0.0, 0, 0.0, 1, 0, 1), (9, 0.0, 1, 1.0, 70, 0.0, 1, 0, 1), (14, 0.5, 90, 0.0, 40, 0.1, 1, 0, 1),
    (6, 1.0, 50, 0.0, 45, 0.0, 1, 0, 1), (3, 0.0, 1, 1.0, 2, 0.0, 1, 0, 1), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 1),
    (2, 0.0, 3, 0.0, 4, 0.0, 1, 0, 1), (30, 0.7, 20, 0.8, 25, 0.6, 1, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (3, 0.9, 2, 1.0, 40, 0.0, 1, 0, 1), (1, 0.0, 2, 0.0, 8, 0.2, 1, 0, 1), (5, 0.0, 4, 0.6, 3, 1.0, 1, 0, 1),
    # Menus, footers, adverts, forms and comments, whatever they say.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 2, 0), (2, 1.0, 0, 0.0, 1, 1.0, 0, 2, 0), (12, 0.0, 1, 1.0, 11, 0.0, 0, 2, 0),
    (60, 0.0, 50, 0.0, 3, 0.0, 0, 2, 0), (35, 0.0, 40, 0.0, 30, 0.0, 0, 2, 0), (8, 0.2, 90, 0.0, 0, 0.0, 0, 2, 0),
    (40, 0.0, 55, 0.0, 12, 0.0, 1, 2, 0), (3, 0.0, 70, 0.0, 20, 0.0, 1, 2, 0), (9, 0.0, 30, 0.0, 50, 0.0, 1, 2, 0),
    (80, 0.0, 70, 0.0, 64, 0.0, 0, 2, 0), (25, 0.1, 3, 0.0, 60, 0.0, 0, 2, 0), (120, 0.0, 45, 0.0, 80, 0.0, 1, 2, 0),
    (16, 0.0, 48, 0.0, 37, 0.0, 0, 2, 0), (5, 0.0, 60, 0.0, 44, 0.0, 0, 2, 0), (33, 0.0, 41, 0.0, 28, 0.0, 1, 2, 0),
    # Pages that name neither: length and links decide, then the neighbours.
    (70, 0.0, 5, 0.0, 64, 0.0, 0, 0, 1), (33, 0.05, 41, 0.0, 28, 0.0, 0, 0, 1), (25, 0.1, 3, 0.0, 60, 0.0, 0, 0, 1),
    (16, 0.0, 48, 0.0, 37, 0.0, 0, 0, 1), (5, 0.0, 60, 0.0, 44, 0.0, 0, 0, 1), (4, 0.0, 2, 0.0, 58, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 0.9, 2, 1.0, 40, 0.0, 0, 0, 0), (20, 0.8, 15, 0.9, 9, 1.0, 0, 0, 0),
    (3, 0.0, 1, 1.0, 2, 0.0, 0, 0, 0), (4, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0), (2, 0.0, 4, 0.6, 3, 1.0, 0, 0, 0),
    (30, 0.7, 20, 0.8, 25, 0.6, 0, 0, 0),
    # A long text stays one beside links or alone, and links stay links beside it.
    (44, 0.0, 44, 0.0, 1, 1.0, 0, 0, 1), (60, 0.05, 1, 1.0, 50, 0.0, 0, 0, 1), (38, 0.0, 2, 1.0, 1, 1.0, 0, 0, 1),
    (90, 0.1, 0, 0.0, 0, 0.0, 0, 0, 1), (52, 0.0, 3, 0.0, 2, 0.0, 0, 0, 1), (1, 1.0, 44, 0.0, 1, 1.0, 0, 0, 0),
    (2, 1.0, 60, 0.0, 50, 0.0, 0, 0, 0), (40, 0.9, 45, 0.0, 60, 0.0, 0, 0, 0), (5, 0.0, 2, 1.0, 1, 1.0, 0, 0, 0),
]
# Where names only mention other parts, length and links decide just the same.
TRAINING += [(*row[:6], inside, MENTIONED, row[8]) for row in TRAINING if row[6:8] == (0, 0) for inside in (0, 1)]


def part_named(attributes: str) -> float:
    """How surely the names in a tag's attributes are those of another part."""
    sure = 0
    for value in NAMED.findall(attributes):
        for name in value.lower().strip("\"'").split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if not OTHER_NAMES.isdisjoint(words):
                begun = BEGUN if len(words) > 1 and not words[0].startswith("comment") else NAMED_PART
                sure = max(sure, begun if words[0] in OTHER_NAMES else MENTIONED)
    return sure


def text_blocks(page: str) -> list[tuple[str, float, int, int]]:
    """(text, link density, in an article, how surely in other parts) of each block, in page
    order. Unclosed and misnested tags are tolerated."""
    blocks, parts, linked = [], [], []
    open_tags: list[tuple[str, int, int]] = []
    in_link = False

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(" ".join(html.unescape(" ".join(linked)).split()).split())
            _, article, other = open_tags[-1] if open_tags else ("", 0, 0)
            links, size = min(1.0, words / len(text.split())), len(text.split())
            if other == BEGUN:
                other = MENTIONED if article and size >= STORY_WORDS and links < STORY_LINKS else NAMED_PART
            blocks.append((text, links, article, other))
        parts.clear()
        linked.clear()

    def text_between(start: int, end: int) -> None:
        if start < end:
            parts.append(page[start:end])
            if in_link:
                linked.append(page[start:end])

    at = 0
    for token in TOKEN.finditer(page):
        text_between(at, token.start())
        at = token.end()
        tag = (token.group(3) or "").lower()
        if tag == "a":
            in_link = not token.group(2)
        if tag == "br":
            parts.append(" ")
        named = 0
        if tag and not token.group(2) and token.group(4):
            named = UNSEEN if HIDDEN.search(token.group(4)) else part_named(token.group(4))
        inline = tag in INLINE or "-" in tag or ":" in tag
        if not tag or (inline and not named and all(t != tag for t, _, _ in open_tags)):
            continue
        if token.group(2):
            if any(t == tag for t, _, _ in open_tags):
                flush()
                while open_tags.pop()[0] != tag:
                    pass
            elif not inline:
                flush()
            continue
        flush()
        if tag in VOID or tag == "p":
            continue
        _, article, other = open_tags[-1] if open_tags else ("", 0, 0)
        if named < UNSEEN and (tag in WHOLE_TAGS or (tag == "header" and article) or (tag == "article" and named == MENTIONED)):
            named = 0
        if tag in ARTICLE_TAGS:
            # An article within another one is a comment or teaser if its surroundings are.
            if other <= (MENTIONED if article else NAMED_PART) or (tag == "main" and other < UNSEEN):
                other = 0
            article = 1
        elif tag == "form" or (tag == "header" and not article):
            named = max(named, NAMED_PART)
        elif tag in OTHER_TAGS:
            named = max(named, OTHER_PART)
        open_tags.append((tag, article, max(other, named)))
    text_between(at, len(page))
    flush()
    if any(article and not other for _, _, article, other in blocks):
        # Beside an article, a mention is enough.
        blocks = [(text, links, article, NAMED_PART if other and not article else other) for text, links, article, other in blocks]
    return blocks


def block_features(blocks: list[tuple[str, float, int, int]]) -> np.ndarray:
    words = np.array([0] + [len(b[0].split()) for b in blocks] + [0], dtype=float)
    links = np.array([0] + [b[1] for b in blocks] + [0], dtype=float)
    own = np.array([b[2:] for b in blocks], dtype=float).reshape(-1, 2)
    return np.column_stack([words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:], own])


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a leaf is True or False, a node is
    (feature, limit, tree at or below it, tree above it)."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return bool(share >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(m.sum() * labels[m].mean() * (1 - labels[m].mean()) for m in (low, ~low))
            best = min(best, (impurity, feature, limit))
    if best[0] == np.inf:
        return bool(share >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, limit, train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(1)
def main_text_tree():
    table = np.array(TRAINING, dtype=float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """Main text of a page, one line per block; empty for null or empty pages."""
    blocks = text_blocks(page or "")
    kept = []
    for block, row in zip(blocks, block_features(blocks)):
        node = main_text_tree()
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html),
    repeated rows included; other columns are ignored. Null and empty pages have an
    empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [main_text(page) for page in pdf["html"]]
            yield pd.DataFrame(
                {"page_id": pdf["page_id"].astype("Int64"), "url": pdf["url"], "text": texts, "n_chars": list(map(len, texts))}
            )

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_pages(read_table(spark, base_dir, "pages"))
