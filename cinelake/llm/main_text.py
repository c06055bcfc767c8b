"""The main text of web pages, chosen by boosted trees over the nodes of the page."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.boosting import BoostedTrees
from cinelake.llm.dom import Node, parse
from cinelake.llm.sample_pages import labelled_pages

TRAINING_PAGES = 600

_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog fieldset figure address".split())
_TEXT_TAGS = frozenset("p blockquote pre".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner bottom branding breadcrumb comment comments consent cookie copyright"
    " credits discussion footer form header legal login masthead menu message modal nav navbar navigation newsletter"
    " notice popup promo recommended related replies respond search share sidebar signup site social sponsor subscribe"
    " thread top topbar trending warning widget".split()
)
_BODY_WORDS = frozenset("article body content entry main news post story text".split())


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: its subtree's text, its names, its place, and the same of what is above it."""
    size = len(nodes)
    chars, links, stops, blocks, below, inputs = (np.zeros(size) for _ in range(6))
    for i in range(size - 1, -1, -1):
        node = nodes[i]
        own = [text for _, text in node.blocks]
        chars[i] += sum(map(len, own))
        stops[i] += sum(text.count(",") + text.count(".") for text in own)
        links[i] += node.link_chars
        blocks[i] += len(own)
        inputs[i] += node.inputs
        below[i] += 1
        if node.parent >= 0:
            for total in (chars, links, stops, blocks, below, inputs):
                total[node.parent] += total[i]
    above = np.zeros((size, 3))
    rows = np.zeros((size, 20))
    for i, node in enumerate(nodes):
        names = {*node.tokens}
        aside = (node.tag in _ASIDE_TAGS) + len(names & _ASIDE_WORDS)
        body = (node.tag in ("article", "main")) + len(names & _BODY_WORDS)
        up = node.parent
        inherited = above[up] if up >= 0 else (0, 0, 0)
        above[i] = inherited[0] + aside, inherited[1] + body, aside or (0 if body else inherited[2])
        siblings = nodes[up].children if up >= 0 else [i]
        rows[i] = (
            aside, body, *inherited, node.depth, np.log1p(chars[i]), links[i] / (chars[i] + 1),
            stops[i] / (chars[i] + 1), chars[i] / below[i], chars[i] / (blocks[i] + 1), chars[i] / (chars[0] + 1),
            chars[i] / (chars[up] + 1), len(siblings), len(node.children), inputs[i], node.tag in _TEXT_TAGS,
            node.tag[:1] == "h" and node.tag[1:].isdigit(), node.tag in ("ul", "ol", "li"), i / size,
        )
    return rows


@cache
def trained_model() -> BoostedTrees:
    """Trained once per worker, always to the same trees."""
    pages = labelled_pages(TRAINING_PAGES)
    rows = np.vstack([features(nodes) for nodes, _ in pages])
    return BoostedTrees().fit(rows, np.concatenate([label for _, label in pages]).astype(float))


def chosen_blocks(nodes: list[Node], logits: np.ndarray) -> list[str]:
    """The blocks of the kept nodes in page order.

    A dropped node drops all below it. Of all choices that respect this, the one with the
    largest sum of log-odds wins, each node counting by the length of its own text.
    """
    weight = logits * [np.sqrt(sum(len(text) for _, text in node.blocks)) + 0.1 for node in nodes]
    keep, drop = weight.copy(), -weight
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept, found = np.zeros(len(nodes), bool), []
    for i, node in enumerate(nodes):
        kept[i] = keep[i] > drop[i] and (node.parent < 0 or kept[node.parent])
        if kept[i] and logits[i] > 0:
            found += node.blocks
    return [text for _, text in sorted(found)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the page's article with one line per block, to every row.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.
    A null or empty page, and one without an article, gives an empty text.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        parsed = [parse(page) for page in html]
        if not parsed:
            return pd.Series([], dtype=object)
        logits = trained_model().predict(np.vstack([features(nodes) for nodes in parsed]))
        parts = np.split(logits, np.cumsum([len(nodes) for nodes in parsed])[:-1])
        return pd.Series(["\n".join(chosen_blocks(*x)) for x in zip(parsed, parts, strict=True)])

    return pages.withColumn("text", text_of(F.col("html").cast("string")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
