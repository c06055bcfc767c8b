"""Operators with an exact result, against plain versions of the same rule."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cinelake.llm import decontamination, line_dedup, packing, quality_rules, repeated_passages, simhash, token_files
from cinelake.llm.components import smallest_reachable
from cinelake.llm.range_coder import compress, expand
from cinelake.llm.tokens import TextEncoder, default_tokenizer
from tests.llm.conftest import sentence

ODD_TEXTS = ["", " ", "a  b", "a   b \n\n c", " \n x", "\tfoo\tbar", "don't  'll <|endoftext|> x", "a <|endoftext|><|endoftext|>", "<|endoftext|>\n <|endoftext", "é\n\n\nfoo\r\nbaz ", "12 3a4 ##  \n", "a\x1c b ½²"]


@pytest.fixture(scope="module")
def encode():
    return TextEncoder(default_tokenizer())


def test_encoder_gives_the_librarys_ids(encode):
    library = Tokenizer.from_file(default_tokenizer())
    for text in ODD_TEXTS:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == expected


def test_packing_is_gapless_whole_and_tight(odd_docs, no_docs, encode):
    rows = packing.pack_documents(odd_docs, default_tokenizer(), capacity=64).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]] += r["length"]
        assert r["piece"] == 0 or r["length"] == 64
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1
    assert documents[3] == len(encode.encode("word " * 30_000)) // 4 + 1 and documents[0] == documents[1] == 1
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_never_beats_or_strays_from_the_bound(seed):
    r = random.Random(seed)
    counts = {r.randint(1, 40): r.randint(1, 9) for _ in range(r.randint(1, 12))}
    found = packing.Packing(dict(counts), 40)
    assert found.ranks == counts and not found.left
    assert -(-sum(a * b for a, b in counts.items()) // 40) <= found.sequences <= sum(counts.values())


def test_token_files_round_trip(spark, odd_docs, encode, tmp_path):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, f"{tmp_path}/tokens", default_tokenizer())
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda x: x["start"])
    start = 0
    for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = encode.encode(doc["text"] or "") + bytes(4)
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc["doc_id"], start, ids)
        start += len(ids) // 4


def test_damaged_blocks_are_refused():
    r = np.random.default_rng(3)
    for ids in (np.zeros(0, int), r.integers(0, 50_000, 3000), np.arange(900), r.integers(0, 2, 5000)):
        assert (expand(compress(ids)) == ids).all()
    for place in (4, 9, 60, -1):  # the count, the vocabulary, the code and the checksum
        block = bytearray(compress(np.arange(900)))
        block[place] ^= 1
        with pytest.raises(ValueError):
            expand(bytes(block))


def test_fingerprints_and_groups_match_all_pairs(odd_docs, no_docs):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r["doc_id"]: plain(r["text"]) for r in odd_docs.collect()}
    groups = {}
    for doc in prints:
        reached, todo = {doc}, [doc]
        while todo:
            a = todo.pop()
            near = {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3} - reached
            reached |= near
            todo += near
        groups[doc] = min((x for x in reached if x is not None), default=None)
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        assert (r["fingerprint"] % (1 << 64), r["component_id"]) == (prints[r["doc_id"]], groups[r["doc_id"]])
    assert simhash.near_duplicates(no_docs).count() == 0


def test_deep_trees_miss_no_pair():
    r = np.random.default_rng(5)
    values = r.integers(0, 1 << 32, 400, dtype="uint32")
    values = np.concatenate([values, values ^ (np.uint32(1) << r.integers(0, 32, 400, dtype="uint32"))])
    rows, leaves, home = simhash.leaves(values, 0, 6, 1)
    living = {row: leaf for row, leaf, own in zip(rows, leaves, home, strict=True) if own}
    visits = set(zip(rows.tolist(), leaves.tolist(), strict=True))
    assert len(living) == 800 and all((i + 400, living[i]) in visits for i in range(400))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {tuple(r) for r in smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_only_later_runs_of_lines_go(odd_docs, no_docs):
    found = line_dedup.without_repeated_lines(odd_docs).collect()
    seen, expected = {}, {}
    for doc in sorted({(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] is not None and r["text"] is not None}):
        lines, gone = doc[1].split("\n"), set()
        full = [n for n, line in enumerate(lines) if line]
        for n, (a, b) in enumerate(zip(full, full[1:], strict=False)):
            first = seen.setdefault(tuple(lines[a : b + 1]), (doc[0], n))
            if first[0] != doc[0] or first[1] + 1 < n:
                gone |= set(range(a, b + 1))
        expected[doc[0]] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    assert len(found) == odd_docs.count() and sum(r["removed_chunks"] for r in found) > 0
    assert all(r["text"] == expected[r["doc_id"]] for r in found if r["doc_id"] in expected)
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_short_passages_go_from_otherwise_different_texts(spark):
    r = random.Random(7)
    own = iter([sentence(r, 9) for _ in range(200)])
    rows, expected = [], {}
    for size in range(2, 6):
        for _ in range(5):
            passage = [next(own) for _ in range(size)]
            before, after = next(own), next(own)
            rows.append((len(rows), "\n".join([next(own), *passage, next(own)])))
            expected[len(rows)] = (f"{before}\n{after}", 1)
            rows.append((len(rows), "\n".join([before, *passage, after])))
    twice = ["a b", "a b"]  # stays: the first two of the four
    rows.append((len(rows), "\n".join(twice + twice)))
    expected[len(rows) - 1] = ("\n".join(twice), 1)
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x["doc_id"]: (x["text"], x["removed_chunks"]) for x in found} == {i: (text, 0) for i, text in rows} | expected


def test_benchmark_passages_are_found_whichever_words_changed(spark):
    """Excerpts of made-up items, cut from the middle, with every choice of changed words."""
    r = random.Random(11)
    items = {1: [f"w{r.randrange(10**9)}" for _ in range(40)], 2: [f"v{r.randrange(10**9)}" for _ in range(10)], 3: ["six", "words", "of", "an", "item", "here"], 4: ["only", "three", "words"]}
    cases = [(1, 14, 13, 2), (1, 14, 14, 3), (1, 14, 16, 3), (1, 0, 13, 3), (1, 27, 13, 2), (2, 0, 10, 2), (2, 0, 10, 3), (3, 0, 6, 0), (3, 0, 6, 1)]
    docs, expected = [], {}
    for item, start, size, changes in cases:
        for changed in itertools.combinations(range(size), changes):
            words = ["x" if n in changed else word for n, word in enumerate(items[item][start : start + size])]
            width = min(13, len(items[item]))
            equal = [0] * start + [int(n not in changed) for n in range(size)] + [0] * (len(items[item]) - start - size)
            best = max(sum(equal[n : n + width]) for n in range(len(equal) - width + 1)) / width
            if best >= (0.8 if item != 3 else 1):
                expected[len(docs)] = (item, best)
            docs.append((len(docs), " ".join(words if len(docs) % 2 else ["y", *words, "z"])))
    for text in ("Only three, words!", "only three words more", "three words", "words three only", "", None):
        docs.append((len(docs), text))
    expected[len(docs) - 6] = (4, 1)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {x["doc_id"]: (x["item_id"], x["similarity"]) for x in found} == expected


def test_repeated_passages_match_every_string_compared(odd_docs, no_docs):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r["doc_id"], r["text"] or "") for r in odd_docs.collect() if r["doc_id"] is not None}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
        expected[doc_id] = (hashlib.sha256(kept).digest(), len(re.findall(b"\1+", bytes(gone))))
    for r in repeated_passages.without_repeated_passages(odd_docs).collect():
        if r["doc_id"] is not None:
            assert (hashlib.sha256(r["kept"]).digest(), r["n_spans"]) == expected[r["doc_id"]]
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0


def test_rule_statistics(odd_docs):
    for r in quality_rules.with_rule_statistics(odd_docs).collect():
        text = r["text"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places, covered = defaultdict(list), set()
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        for starts in places.values():
            covered |= {i + n for i in starts for n in range(5)} if len(starts) > 1 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected


@pytest.mark.parametrize("shared", [quality_rules.SHARED, 2000])
def test_ratio_counts_shared_n_grams_one_by_one(spark, monkeypatch, shared):
    monkeypatch.setattr(quality_rules, "SHARED", shared)
    r = random.Random(13)
    rows = [(i, f"{sentence(r, 400)} the end, {'of it ' * (i % 5)}") for i in range(60)] + [(60, ""), (61, None)]
    rows += [rows[3], (None, rows[4][1])]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    counted = quality_rules.training_labels(labels, "quality").where(f"pmod(xxhash64(doc_id), {quality_rules.THRESHOLD_SHARE}) > 0")
    trusted = {x["doc_id"]: x["label"] for x in counted.collect()}
    grams = []
    for _, text in rows:
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        grams.append([*tokens, *itertools.zip_longest(tokens, tokens[1:])])
    every, own, labelled, where = Counter(), Counter(), Counter(), defaultdict(set)
    for (i, _), some in zip(rows, grams, strict=True):
        every.update(some)
        own.update(some if trusted.get(i) else ())
        if i in trusted:
            labelled.update(some)
            for x in some:
                where[x].add(i)
    apart = {x for x, ids in where.items() if len(ids) > 1 and labelled[x] * shared > labelled.total()}
    assert 0 < len(apart) < len(where)
    others = math.log((own.total() - sum(own[x] for x in apart) + 1) / (every.total() - sum(every[x] for x in apart) + 1))
    base, prior = own.total() / every.total(), quality_rules.PRIOR
    weights = {x: math.log((own[x] + prior * base) / (every[x] + prior)) for x in apart}
    expected = [
        (-1 if i is None else i, sum(weights.get(x, others) for x in some) / len(some) - math.log(base) if some else 0)
        for (i, _), some in zip(rows, grams, strict=True)
    ]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all(x["kept"] <= (not x["base_failed"]) for x in found)
    assert all(x["base_failed"] == (x["n_words"] < 10 or 100 * x["n_repeat_words"] > 20 * x["n_words"]) for x in found)
    found = sorted((-1 if x["doc_id"] is None else x["doc_id"], x["ratio"]) for x in found)
    assert [i for i, _ in found] == [i for i, _ in sorted(expected)]
    assert [x for _, x in found] == pytest.approx([x for _, x in sorted(expected)], abs=1e-5)


def test_piece_checksums(odd_docs, encode):
    rows = packing.pack_documents(odd_docs.where("doc_id = 4"), default_tokenizer()).collect()
    assert rows[0]["ids_crc32"] == zlib.crc32(encode.encode("one two") + (2).to_bytes(4, "little"))
