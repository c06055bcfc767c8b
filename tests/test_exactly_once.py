"""What earlier runs and micro-batches committed counts once, and nothing else is lost."""

from __future__ import annotations

import os

import pytest

from cinelake.operators.enrich import classify_answers
from cinelake.sources.warehouse import MANIFESTS, Overtaken, Warehouse


def test_an_old_run_stays_published_and_half_a_manifest_blocks_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("first", {"ratings": "a"})
    warehouse.publish("second", {"ratings": "b"})
    assert warehouse.published_run("first") and not warehouse.published_run("third")
    (tmp_path / MANIFESTS / ".draft-0").write_text('{"seq"')  # as a run leaves it that dies while it writes
    warehouse.publish("third", {"movies": "c"})
    assert warehouse.table_paths() == {"ratings": "b", "movies": "c"}


def test_what_was_built_on_an_older_state_cannot_be_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("first", {"ratings": "a"}, base=None)
    base = warehouse.latest()
    warehouse.publish("second", {"ratings": "b"}, base)
    for older in (None, base):
        with pytest.raises(Overtaken):
            warehouse.publish("third", {"ratings": "c"}, older)
    assert warehouse.table_paths() == {"ratings": "b"} and not warehouse.published_run("third")
    assert sorted(os.listdir(tmp_path / MANIFESTS))[-2:] == [f"{n:012d}" for n in (1, 2)]


@pytest.mark.parametrize(
    ("body", "succeeded", "cacheable"),
    [
        ('{"Response":"True"}', True, True),
        ("{'Response':'True'}", False, False),
        ('{"Response":"True"}<html>', False, False),
        ('{"a":1,"a":2}', False, True),
        ("[1]", False, True),
        ("", False, False),
        ('{"Response":"True"}]<html>', False, False),
        ('{"Response":"True"},"x"]', False, False),
        ('{"Response":"True"},', False, False),
        ('1,2', False, False),
    ],
)
def test_only_whole_valid_json_counts(spark, body, succeeded, cacheable):
    row = spark.createDataFrame([(200, body)], "status int, body string")
    outcome = classify_answers(row).first()["outcome"]
    assert (outcome == "found", outcome != "unreadable") == (succeeded, cacheable)
