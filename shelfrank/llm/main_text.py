"""Main text of web pages: a linear-chain conditional random field over the
page's leaf blocks.

A leaf block is the text between two block-level tags. Its features are the
tags and the class and id words of its ancestors, and a few properties of the
text. The field is trained on labelled pages; Viterbi decoding then marks the
blocks that belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.page_labels import labelled_pages
from shelfrank.sources.tables import table_path

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
             " sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't text of the page.
UNSEEN = set("head script style noscript template svg math iframe object textarea title".split())
RAW = set("script style textarea title".split())
# Tags that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


def leaf_blocks(page: str) -> Iterator[tuple[int, frozenset[str], str, float]]:
    """(position, ancestor features, text, share of link text) of each block with text."""
    none: frozenset[str] = frozenset()
    stack: list[tuple[str, frozenset[str], bool]] = [("", none, False)]
    parts: list[str] = []
    at = began = linked = 0
    above = none

    def block() -> Iterator[tuple[int, frozenset[str], str, float]]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield began, above, text, min(1.0, linked / len(text))
        parts.clear()

    def close(names: set[str], stop: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in stop:
                return

    last = page.rfind(">") + 1
    while at < len(page):
        tag = TAG.search(page, at, last) if at < last else None
        text = page[at : tag.start() if tag else len(page)]
        if text and not stack[-1][2]:
            if not parts:
                began, above, linked = at, stack[-1][1], 0
            parts.append(text)
            linked += len(text) if any(x[0] == "a" for x in stack[-3:]) else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break
            continue
        if name not in INLINE:
            yield from block()
        elif name == "br" and parts:
            parts.append(" ")
        if tag[1]:
            close({name}, none)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in CLOSES:
                close(CLOSES[name], {"ul", "ol", "dl", "table", "select"})
            elif name not in INLINE:
                close({"p"}, {"div", "section", "article", "td", "li", "body"})
            features = {f"<{name}>"}
            for names in NAMES.findall(tag[3]):
                features.update(x.lower() for x in PART.findall("".join(names)))
            stack.append((name, stack[-1][1] | features, stack[-1][2] or name in UNSEEN))
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.start() if end else len(page)
    yield from block()


def block_features(above: frozenset[str], text: str, links: float) -> list[str]:
    """Names of a block's features."""
    return [*above, "any", f"length {min(6, len(text).bit_length() // 2)}", f"links {int(links * 2)}",
            "sentence" if text[-1] in ".!?" else "no sentence", "copyright" if "©" in text else "no copyright"]


class Field:
    """Linear-chain conditional random field with two labels, 1 for main text.

    ``weights`` hold how much a feature speaks for label 1, ``steps`` the
    score of each pair of neighbouring labels.
    """

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(x, 0.0) for x in features) for features in blocks]

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels, by Viterbi's algorithm."""
        best, back = [0.0, 0.0], []
        for k, score in enumerate(self.scores(blocks)):
            ways = [[best[a] + (self.steps[a][b] if k else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(x[1] > x[0]) for x in ways])
            best = [max(ways[0]), max(ways[1]) + score]
        label, labels = int(best[1] > best[0]), []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]

    def learn(self, blocks: list[list[str]], labels: list[int], rate: float, decay: float = 1e-4) -> None:
        """One step up the gradient of the labels' log-likelihood."""
        add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        scores, n = self.scores(blocks), len(blocks)
        ahead, behind = [[0.0, scores[0]]], [[0.0, 0.0]]
        for score in scores[1:]:
            x = ahead[-1]
            ahead.append([add(x[0] + self.steps[0][b], x[1] + self.steps[1][b]) + b * score for b in (0, 1)])
        for score in reversed(scores[1:]):
            x = behind[-1]
            behind.append([add(self.steps[a][0] + x[0], self.steps[a][1] + score + x[1]) for a in (0, 1)])
        behind.reverse()
        total = add(*ahead[-1])
        for k, features in enumerate(blocks):
            missing = labels[k] - exp(ahead[k][1] + behind[k][1] - total)
            for x in features:
                self.weights[x] = self.weights.get(x, 0.0) * (1 - decay) + rate * missing
        change = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, n):
            change[labels[k - 1]][labels[k]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    change[a][b] -= exp(ahead[k - 1][a] + self.steps[a][b] + b * scores[k] + behind[k][b] - total)
        for a in (0, 1):
            for b in (0, 1):
                self.steps[a][b] += rate * change[a][b] / n


def trained_field(pages: list[list[tuple[str, int]]] | None = None, epochs: int = 12) -> Field:
    """A field trained on pages given as lists of (html, label)."""
    examples = []
    for page in labelled_pages() if pages is None else pages:
        ends, total = [], 0
        for part, label in page:
            total += len(part)
            ends.append((total, label))
        blocks = list(leaf_blocks("".join(part for part, _ in page)))
        labels = [next(label for end, label in ends if at < end) for at, *_ in blocks]
        if blocks:
            examples.append(([block_features(*x[1:]) for x in blocks], labels))
    field = Field()
    for epoch in range(epochs):
        for blocks, labels in examples:
            field.learn(blocks, labels, 0.2 / (1 + epoch / 3))
    return field


def main_text(page: str, field: Field) -> str:
    """The page's article: its blocks in page order, an empty line between them."""
    blocks = list(leaf_blocks(page))
    labels = field.decode([block_features(*x[1:]) for x in blocks])
    return "\n\n".join(text for (_, _, text, _), label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null or empty page has an empty text."""
    field = trained_field()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, field) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(x) for x in texts]})

    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
