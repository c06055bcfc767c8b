"""Held-out accuracy of the trained operators, and passages found in spite of changed words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinelake.llm import decontamination, main_text, quality_model, quality_rules, toxicity
from cinelake.llm.dom import parse
from cinelake.llm.sample_pages import MARK, sample_page
from tests.llm.conftest import sentence


def test_toxicity_and_quality_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    for job, label in ((toxicity.toxicity_scores, "toxic"), (quality_model.quality_scores, "quality")):
        scored = job(spark, sf01).where("held_out").join(labels, "doc_id")
        right, rows = scored.agg(F.count_if(F.col("predicted") == F.col(label)), F.count("*")).first()
        assert rows > 50 and right >= 0.93 * rows


def test_quality_rules_keep_good_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = quality_rules.judged_documents(spark, sf01).where("not base_failed").join(labels, "doc_id")
    right, rows = judged.agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*")).first()
    assert right >= 0.95 * rows


def test_odd_rows_are_scored(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(17)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == docs.count()
        assert quality_model.score_quality(docs, labels).count() == docs.count()
        assert quality_rules.judge_documents(docs, labels).count() == docs.count()
        assert quality_rules.judge_documents(docs, labels.limit(0)).count() == docs.count()


def test_changed_passages_are_found_and_clean_texts_are_not(spark, odd_docs, no_docs):
    r = random.Random(4)
    items = [sentence(r, n) for n in (8, 20, 45)]
    changed = items[1].split()
    changed[3], changed[12] = "other", "else"
    texts = [f"{sentence(r, 30)} {items[0]} {sentence(r, 9)}", f"{sentence(r, 30)} {' '.join(changed)}", items[2].upper(), sentence(r, 200)]
    benchmark = spark.createDataFrame([*enumerate(items), (7, "too short"), (8, None), (9, "")], "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(texts), (7, None)], "doc_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)}
    assert decontamination.without_benchmark_passages(docs, benchmark).count() == 2
    assert decontamination.benchmark_overlaps(odd_docs, benchmark).count() == 0
    assert decontamination.benchmark_overlaps(no_docs, benchmark).count() == 0


def test_main_text_of_unseen_pages(spark):
    r = random.Random(77)
    pages = [sample_page(r) for _ in range(60)]
    rows = [(i, page.replace(MARK, "")) for i, page in enumerate(pages)] + [(60, None), (61, ""), (62, "<p")]
    found = {x["page_id"]: x["text"] for x in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    expected = ["\n".join(t.replace(MARK, "") for _, t in sorted(b for n in parse(p) for b in n.blocks) if MARK in t) for p in pages]
    assert sum(found[i] == text for i, text in enumerate(expected)) >= 57
    assert found[60] == found[61] == ""


def test_broken_markup_loses_no_text():
    def text(page: str) -> list[str]:
        return [words for _, words in sorted(block for node in parse(page) for block in node.blocks)]

    assert text("<p data-x=it's>Hello world</p><p>It's fine</p><p>End</p>") == ["Hello world", "It's fine", "End"]
    assert text("<div><button>Buy<p>One</p></div><button>Go <b>on</b></button><p>Two") == ["One", "Two"]
    assert text("<select><option>a</select><p title='a > b'>c</p><svg><svg>x</svg>y</svg>d") == ["c", "d"]
    assert text("a < b <p>1 = 2</p><script>'<p>no</p>'") == ["a < b", "1 = 2"]
