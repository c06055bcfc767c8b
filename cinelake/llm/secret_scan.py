"""Secrets in texts: suspicious patterns, and encodings whose structure confirms them.

Passwords after their name, access key ids and long hexadecimal numbers are found by their
looks alone. Private keys and signed tokens hide in base64 or hexadecimal text that looks
like any other, so candidates are decoded, and reported only if the nested lengths of a key
or the header of a signed token hold.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns that count by their looks, with the group that is measured and its shortest length.
LOOKS = {
    "assign": (
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
        2,
        8,
    ),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(rb"[0-9a-f]{32,}"), 0, 32),
}
#: What every match holds and a plain search finds much sooner: part of a name, or many digits in a row.
_NAME_PARTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_DIGITS = bytes(ord("0") if byte in b"0123456789abcdef" else ord(" ") for byte in range(256))
KINDS = (*LOOKS, "private_key", "signed_token")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: How keys begin in base64: a sequence of up to 64 KiB, an OpenSSH key, or an armoured key encoded once more.
_BASE64_KEYS = [re.compile(x) for x in (r"M[C-I](?=[A-Za-z0-9+/_-]{14})", "b3BlbnNzaC1rZXktdjEA", "LS0tLS1CRUdJTi")]
_HEX_KEYS = [re.compile(x) for x in (r"30[2-8](?=[0-9A-Fa-f]{21})", "6(?i:f70656e7373682d6b65792d763100)")]
_SIGNED = re.compile(r"e[yw](?<![A-Za-z0-9_-]..)[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Base64 letters, and the line breaks, real or escaped, that may stand between two lines of them.
_LETTERS = re.compile(r"[A-Za-z0-9+/_-]+")
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2})+")
_BREAK = re.compile(r"[\t ]*(?:(?:\\[rn]|[\r\n])[\t ]*)+")
_ARMOURED = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----\s?")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Encoded object ids of the schemes that encrypt keys by a password.
_PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_OPENSSH = b"openssh-key-v1\0"
#: Bytes of the longest encoding that counts as a key; lengths of two bytes tell no more.
LONGEST_KEY = (1 << 16) + 4


def _decode(letters: str) -> bytes:
    """The bytes of base64 ``letters`` of either alphabet, without those of an unfinished last group."""
    letters = letters.translate({ord("-"): "+", ord("_"): "/"})
    letters = letters[: len(letters) - (len(letters) % 4 == 1)]
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def _header(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag of the element at ``at``, and where its content starts and ends."""
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        start += size - 0x80
        if not 0x81 <= size <= 0x84:
            raise ValueError("no definite length")
        size = int.from_bytes(data[at + 2 : start])
    return tag, start, start + size


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``start`` to ``end`` exactly."""
    found = []
    while start < end:
        found.append(_header(data, start))
        start = found[-1][2]
    if start != end or end > len(data):
        raise ValueError("lengths do not add up")
    return found


def _is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one whole private key: RSA, DSA, elliptic, wrapped, encrypted or of OpenSSH."""
    try:
        if data.startswith(_OPENSSH):
            return _size(data) == len(data)
        if _ARMOURED.match(data):
            return any(kind == "private_key" for kind, _, _ in confirmed(data.decode("ascii", "replace")))
        ((_, start, end),) = _elements(data, 0, len(data))
        parts = _elements(data, start, end)
        tags = [tag for tag, _, _ in parts]
        if tags[:2] == [_INTEGER, _OCTETS] or set(tags) == {_INTEGER} and len(tags) in (6, 9):
            return True
        at = {(_INTEGER, _SEQUENCE, _OCTETS): 1, (_SEQUENCE, _OCTETS): 0}.get(tuple(tags[:3]))
        if at is None:
            return False
        tag, start, end = _elements(data, *parts[at][1:])[0]
        return tag == _OBJECT_ID and (at == 1 or data[start:end].startswith(_PASSWORD_SCHEMES))
    except (IndexError, ValueError):
        return False


def _size(data: bytes) -> int:
    """Bytes of the key that ``data`` begins with; if its lengths go on behind ``data``, some number beyond."""
    if data.startswith(b"-----"):
        whole = _ARMOURED.match(data)
        return whole.end() if whole else 2 * len(data)
    if data[0] == _SEQUENCE:
        return _header(data, 0)[2]
    at, fields, field = len(_OPENSSH), 4, 0
    while field < fields:  # cipher, key derivation, its options; the public keys; all private keys together
        if at + 4 > len(data):
            return at + 4
        if field == 3 and fields == 4:
            fields, at = 4 + int.from_bytes(data[at : at + 4]), at + 4
            continue
        field, at = field + 1, at + 4 + int.from_bytes(data[at : at + 4])
    return at


def _from_base64(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes from the base64 letters at ``start``, over line breaks, and where those end."""
    lines, left, at, end = [], -(-size * 4 // 3), start, start
    while left and (line := _LETTERS.match(text, at, at + left)):
        lines.append(line[0])
        left, end = left - len(line[0]), line.end()
        gap = _BREAK.match(text, end)
        at = gap.end() if gap else end
    while text.startswith("=", end):
        end += 1
    return _decode("".join(lines))[:size], end


def _from_hex(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes from the hexadecimal digits at ``start``, and where those end."""
    digits = _HEX.match(text, start, start + 2 * size)
    return bytes.fromhex(digits[0]), digits.end()


def _key_end(text: str, start: int, decode: Callable) -> int | None:
    """Where the encoded private key that starts at ``start`` ends, if there is one."""
    size, needed = 0, len(_OPENSSH) + 1
    while size < needed <= LONGEST_KEY:
        size = needed
        data, _ = decode(text, start, size)
        try:
            needed = _size(data)
        except (IndexError, ValueError):
            return None
        if needed > size > len(data):
            return None
    if needed > LONGEST_KEY:
        return None
    data, end = decode(text, start, needed)
    return end if _is_private_key(data) else None


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    for patterns, decode in ((_BASE64_KEYS, _from_base64), (_HEX_KEYS, _from_hex)):
        for pattern in patterns:
            end = 0
            for match in pattern.finditer(text):
                if match.start() >= end and (found := _key_end(text, match.start(), decode)):
                    end = found
                    yield match.start(), end


def _is_signed_token(token: str) -> bool:
    """Whether the first part is a header that names a signature algorithm."""
    header, payload, signature = token.split(".")
    try:
        found = json.loads(_decode(header))
        _decode(payload)
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str) and (bool(signature) or found["alg"] == "none")


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every private key and signed token, confirmed by what it decodes to."""
    for span in _private_keys(text):
        yield "private_key", *span
    for match in _SIGNED.finditer(text):
        if _is_signed_token(match[0]):
            yield "signed_token", *match.span()


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start and then kind."""
    text = text or ""
    found = list(confirmed(text))
    letters = text.encode("ascii", "replace")  # one byte for each code point, so places stay the same
    lower = letters.lower()
    likely = {
        "assign": any(part in lower for part in _NAME_PARTS),
        "access": b"AKIA" in letters,
        "hex": b"0" * 32 in letters.translate(_DIGITS),
    }
    for kind, (pattern, group, shortest) in LOOKS.items():
        if likely[kind]:
            found += [(kind, *m.span()) for m in pattern.finditer(letters) if len(m[group]) >= shortest]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` of every row, ``secrets`` being an array of ``kind, start, end``.

    Null and empty texts have none. Rows that repeat an id, or have none, are scanned one by
    one; other columns are not read. Secrets of different kinds may overlap.
    """

    @F.pandas_udf(SPANS)
    def scan(text: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in secrets_in(t)] for t in text])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), scan(F.col("text").cast("string")).alias("secrets"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the count of each pattern, a digest of their places, and the places of all secrets."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda x: x["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in LOOKS),
        F.sha2(places(of_kinds(*LOOKS)), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
