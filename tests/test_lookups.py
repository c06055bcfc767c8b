"""Lookup, decoding and enrichment jobs against their reference SQL."""

from __future__ import annotations

import pytest


def _answers(spark, rows):
    return spark.createDataFrame(rows, "title_clean string, status int, body string")


def test_decode_edge_cases(spark):
    from cinelake.operators.enrich import decode_answers

    dna = "Data not available"
    # Made-up service answers covering each decoding rule.
    rows = [
        ("a", 200, '{"Response":"True","Director":"A, B","Plot":"p","BoxOffice":"$1,200","Extra":[{"k":1}]}'),
        ("b", 200, '{"Response":"True","Director":"A"}'),
        ("c", 200, '{"Response":"True","Director":null,"Plot":"","BoxOffice":"N/A"}'),
        ("d", 200, '{"Response":"False","Director":"A"}'),
        ("e", 200, '{"Response":true,"Director":"A"}'),
        ("f", 401, '{"Response":"True","Director":"A"}'),
        ("g", 200, "<html>"),
        ("h", 200, ""),
        ("i", 200, '{"response":"True","director":"A"}'),
    ]
    got = {r["title_clean"]: tuple(r)[1:] for r in decode_answers(_answers(spark, rows)).collect()}
    assert got["a"] == ("A, B", "p", "$1,200", True)
    assert got["b"] == ("A", dna, dna, True)
    assert got["c"] == (None, "", "N/A", True)
    assert got["d"] == (dna, dna, dna, True)
    assert got["e"] == (dna, dna, dna, True)
    assert got["f"] == (dna, dna, dna, True)
    assert got["g"] == (dna, dna, dna, False)
    assert got["h"] == (dna, dna, dna, False)
    assert got["i"] == (dna, dna, dna, True)


class CountingService:
    """Made-up service that records the keys it is asked for in a folder."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def fetch(self, key, timeout):
        import os
        import uuid

        with open(os.path.join(self.log_dir, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write(key)
        return 200, '{"Response":"True","Director":"D"}'
