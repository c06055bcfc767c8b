"""Secrets by their looks and by their structure. All keys, tokens and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import re

import pytest

from cinelake.llm.secret_scan import find_secrets, secret_spans, secrets_in


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def number(size: int, fill: int = 0x5A) -> bytes:
    return der(2, bytes([fill]) * size)


def field(data: bytes) -> bytes:
    return len(data).to_bytes(4) + data


RSA = der(0x30, der(2, b"\0"), number(256), number(3), number(256), *[number(128)] * 5)
WRAPPED = der(0x30, der(2, b"\0"), der(0x30, der(6, bytes.fromhex("2b6570"))), der(4, der(4, bytes(range(32)))))
ENCRYPTED = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, number(8))), der(4, b"x" * 200))
ELLIPTIC = der(0x30, der(2, b"\1"), der(4, b"k" * 32), der(0xA0, der(6, bytes.fromhex("2a8648ce3d030107"))))
OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 136)
PUBLIC = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d010101")), b"\5\0"), der(3, b"\0" + number(256)))
KEYS = {"rsa": RSA, "wrapped": WRAPPED, "encrypted": ENCRYPTED, "elliptic": ELLIPTIC, "openssh": OPENSSH}


def lines(letters: str, width: int = 64, end: str = "\n") -> str:
    return end.join(letters[i : i + width] for i in range(0, len(letters), width))


def only(kind: str, text: str) -> list[str]:
    return [text[start:end] for found, start, end in secrets_in(text) if found == kind]


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("end", ["\n", "\r\n    ", "\\n", ""])
def test_private_keys_are_found_whole(name, end):
    body = lines(base64.b64encode(KEYS[name]).decode(), end=end)
    text = f"é🙂 before\n-----BEGIN PRIVATE KEY-----{end}{body}{end}-----END PRIVATE KEY-----\nThe text goes on"
    assert only("private_key", text) == [body]


def test_keys_end_where_their_lengths_say():
    body = base64.b64encode(WRAPPED).decode().rstrip("=")
    assert only("private_key", f"key {body} and more words follow here") == [body]
    assert only("private_key", f"{WRAPPED.hex()} and {OPENSSH.hex().upper()}") == [WRAPPED.hex(), OPENSSH.hex().upper()]


def test_a_key_encoded_twice_is_found():
    armoured = f"-----BEGIN PRIVATE KEY-----\n{lines(base64.b64encode(RSA).decode())}\n-----END PRIVATE KEY-----\n"
    twice = base64.b64encode(armoured.encode()).decode()
    assert only("private_key", f"tls.key: {twice}\nkind: x") == [twice]


@pytest.mark.parametrize("data", [PUBLIC, RSA[:-1], RSA[:40] + RSA[41:], b"0\x82" + bytes(300), b"0\x80" + bytes(300), WRAPPED.replace(b"\x04\x22", b"\x04\x23")])
def test_other_or_broken_structures_are_not_keys(data):
    assert only("private_key", base64.b64encode(data).decode() + " tail " * 100) == []
    assert only("private_key", data.hex()) == []


def token(header: object, signature: str = "c2lnbmVk") -> str:
    parts = [json.dumps(x).encode() for x in (header, {"sub": "made up"})]
    return ".".join([*(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in parts), signature])


def test_signed_tokens_need_a_header_with_an_algorithm():
    good, unsigned = token({"typ": "JWT", "alg": "HS256"}), token({"alg": "none"}, "")
    assert only("signed_token", f"Bearer {good}, then {unsigned}") == [good, unsigned]
    for bad in (token({"typ": "JWT"}), token({"alg": 7}), token(["alg"]), token({"alg": "HS256"}, ""), "eyJub3RqsonA.abc.def"):
        assert only("signed_token", bad) == []


def plain(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the three patterns match, each written out as it is stated."""
    found = []
    names, rest = "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
    any_case = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", names)
    for kind, pattern, shortest in (
        (0, f"(?:{any_case})[\"']?\\x20*[:=]\\x20*[\"']?({rest})", 8),
        (1, "(AKIA[A-Z0-9]+)", 16),
        (2, "([0-9a-f]+)", 32),
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[1]) >= shortest]
    return sorted(found)


def test_patterns_and_digest_match_a_plain_scan(spark, odd_docs, no_docs, tmp_path):
    made_up = [
        "PassWord = 'hunter2hunter2' paſſword=abcdefghijk toKen:secret:abcdefghijk",
        f"é🙂 api_key\"  :  \"{'0a' * 20}\" APIKEY=short token=AKIA{'Q7' * 8} AKIAQ7Q7",
        "AKIA" * 5 + " " + "f" * 31 + " " + "f" * 32 + "g" + "0" * 33,
        "token = " + token({"alg": "HS256"}),
    ]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(made_up)], "doc_id long, text string")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_spans(spark, str(tmp_path)).collect()
    texts = {(r["doc_id"]): r["text"] for r in docs.collect()}
    assert len(found) == docs.count()
    kinds = ("assign", "access", "hex")
    for r in found:
        expected = plain(texts[r["doc_id"]])
        places = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in expected)
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(x[1] == i for x in expected) for i in range(3)]
        assert r["base_sha256"] == hashlib.sha256(places.encode()).hexdigest()
        assert set(places.split(",")) - {""} <= set(r["spans"].split(","))
    assert sum(r["n_assign"] for r in found) == 4 and "signed_token:8:" in next(r["spans"] for r in found if r["doc_id"] == 103)
    assert find_secrets(no_docs).count() == 0
