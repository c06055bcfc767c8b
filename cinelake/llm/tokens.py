"""Token ids of whole texts with a byte-level BPE file of the ``tokenizers`` library.

Calling the library once per text spends most of its time on offsets and token strings
nobody reads here. Byte-level vocabularies never merge across a space that follows a
visible character, so a text is cut there and the ids of each piece are remembered; the
library still splits and merges every piece it has not seen.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import regex

#: Pieces, and words, that one Python worker remembers before it starts over; about 150 MB.
REMEMBERED = 400_000

_SPACE_RUN = re.compile(r"\s\s")
_PIECE_START = re.compile(r"(?<=\S)(?= )")
#: The words that byte-level vocabularies merge within.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + n) for n, byte in enumerate(others)}


def default_tokenizer() -> str:
    """The GPT-2 style vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Remembered(dict):
    """Ids by text, worked out by ``find`` when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[text] = self._find(text)
        return ids


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids, adding no special tokens.

    A text that spells out a special token has its id, as the library does it. An empty text
    has no ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        plain = "ByteLevel(add_prefix_space=False" in repr(self._tokenizer.pre_tokenizer)
        added = self._tokenizer.get_added_tokens_decoder()
        greedy = any(token.lstrip or token.rstrip or token.single_word for token in added.values())
        self._by_piece = plain and self._tokenizer.normalizer is None and not greedy
        self._added = {token.content: array("I", [i]).tobytes() for i, token in added.items()}
        self._cut_out = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or "(?!)")
        self._word_ids = _Remembered(self._merge).__getitem__
        # A piece stands for itself after a space, unless it begins with a line feed.
        self._piece_ids = _Remembered(lambda x: self._split(x if x[:1] == "\n" else " " + x)).__getitem__

    def encode(self, text: str) -> bytes:
        """The ids as bytes of the machine's own order."""
        if not self._by_piece:
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts, end = [], 0
        for found in self._cut_out.finditer(text):
            parts += self._plain(text[end : found.start()]), self._added[found[0]]
            end = found.end()
        return b"".join(parts) + self._plain(text[end:])

    def _plain(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return b"".join(map(self._split, _PIECE_START.split(text)))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._split(first) + b"".join(map(self._piece_ids, rest))

    def _split(self, piece: str) -> bytes:
        return b"".join(map(self._word_ids, _WORDS.findall(piece)))

    def _merge(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker, so that later tasks find its memory warm."""
    return TextEncoder(path)
