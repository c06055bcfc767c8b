"""Phrases and their counts against a plain count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cinelake.llm import phrases
from cinelake.llm.phrases import collocations, compact_paths, count_runs


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        covered = set()
        for longer, n in f.items():
            for size in range(2, len(longer)):
                covered |= {p for i in range(len(longer) - size + 1) if n >= f[p := longer[i : i + size]]}
        ranked = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in covered:
                cuts = [(1000 * a * sizes[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Repeated sentences, one word repeated at length, separators of every kind, nulls and copies."""
    r = random.Random(8)
    words = ["the", "The", "of", "é", "É", "🙂", "b-c", "x y", "\x1c", *(f"w{i}" for i in range(12))]
    fixed = "this licence lets anyone use and copy the whole work free of charge"
    found = [(None, "en"), ("", None), (" \t\n", "en"), ("word " * 3000, "en"), (fixed, "und"), (fixed, None)]
    for i in range(250):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for _ in range(r.randint(1, 60)))
        found.append((f"{text} {fixed}{'!' * (i % 2)} {text[:9]}" if i % 4 == 0 else text, r.choice(["en", "en", "de", None])))
    return found + found[:40]


@pytest.mark.parametrize(("least", "top"), [(2, 10_000), (12, 25)])
def test_phrases_match_a_plain_count(spark, rows, least, top, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 500)
    table = spark.createDataFrame([(*row, "taken", None) for row in rows], "text string, lang string, rank string, doc_id long")
    found = collocations(table, least, top)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, top)


def test_a_fixed_sentence_becomes_one_path(spark):
    sentence = "a b c d e f g h i j k l"
    texts = [sentence] * 5 + [f"{sentence} {tail}" for tail in ("m n o p q", "r s t u v")] + ["z z z z z z z"]
    table = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    paths = compact_paths(count_runs(table, 2), 2).collect()
    assert {(r["path"], r["times"]) for r in paths} == {(sentence, 7), ("z z z z z", 3)}


def test_scores_beyond_64_bits_are_exact(spark):
    n, a, left, right = 9 * 10**14, 10**13 + 1, 10**13 + 7, 10**13 + 9
    row = spark.range(1).selectExpr(f"{n}L AS n", f"{a}L AS a", f"{left}L AS l", f"{right}L AS r").selectExpr(phrases.SCORE).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_empty_tables_have_no_phrases(no_docs):
    assert collocations(no_docs).count() == 0
