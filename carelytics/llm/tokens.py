"""Fast exact tokenization of long texts by remembering the tokens of their pieces between spaces."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Letters that lower-case one to one and have no other composed form.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*]*)").fullmatch

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


_BYTE_OF_CHARACTER = {chr(c): b for b, c in _BYTE_CHARACTERS.items()} | {chr(b): b for b in _PRINTABLE}


def byte_level_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return bytes(map(_BYTE_OF_CHARACTER.__getitem__, entry))


class _Remembered(dict):
    """Values by piece, made on first use; once full, new pieces are still made but no longer kept."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece):
        value = self.make(piece)
        if len(self) < self.limit:
            self[piece] = value
        return value


class PieceEncoder:
    """Token ids or token counts of whole texts, equal to those of the tokenizer file.

    Both supported kinds of tokenizer (byte-level, where a space starts the
    next token, and word-level, which drops white space) never join
    characters across a single space, so a text's ids are those of its pieces
    in turn; for a word-level tokenizer, line feeds separate pieces as well.
    Where a byte-level text has other white space next to a space, the whole
    text goes to the tokenizer instead. No begin, end or padding
    tokens are added; special strings inside a text count as the tokenizer
    has them by default.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 400_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec["pre_tokenizer"] or {}
        self.spaced = before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        dropped = [s.get("behavior") for s in before.get("pretokenizers", [])][:1] == ["Removed"]
        if not (self.spaced and not spec["normalizer"]) and not (dropped and "Lowercase" in steps):
            raise ValueError(f"{tokenizer_file}: not a byte-level or lower-casing word-level BPE")
        self.counts = _Remembered(lambda piece: self._count(piece), max_pieces)
        self.ids = _Remembered(lambda piece: self._bytes(piece), max_pieces)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _tokens(self, piece: str, lead: str) -> list[int]:
        plain = _PLAIN(piece)
        if plain is None:
            return self._whole(lead + piece) if piece else []
        letters, marks = plain.groups()
        if not self.spaced:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        if lead:
            letters = chr(_BYTE_CHARACTERS[0x20]) + letters
        ids = [t.id for t in self.model.tokenize(letters)]
        return ids + [t.id for t in self.model.tokenize(marks)] if marks else ids

    def _pieces(self, text: str) -> list[str]:
        return (text if self.spaced else text.replace("\n", " ")).split(" ")

    def _joins_spaces(self, piece: str) -> bool:
        return self.spaced and (not piece or piece[0].isspace() or piece[-1].isspace())

    def _count(self, piece: str) -> float:
        return float("nan") if self._joins_spaces(piece) else len(self._tokens(piece, " " if self.spaced else ""))

    def _bytes(self, piece: str) -> bytes | None:
        return None if self._joins_spaces(piece) else array("I", self._tokens(piece, " " if self.spaced else "")).tobytes()

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        if not text:
            return 0
        first, *rest = self._pieces(text)
        if self._joins_spaces(first):
            return len(self._whole(text))
        total = sum(map(self.counts.__getitem__, rest))
        return len(self._tokens(first, "")) + total if total == total else len(self._whole(text))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as unsigned 32-bit integers in the machine's byte order."""
        if not text:
            return b""
        first, *rest = self._pieces(text)
        parts = [] if self._joins_spaces(first) else list(map(self.ids.__getitem__, rest))
        if None in parts or self._joins_spaces(first):
            return array("I", self._whole(text)).tobytes()
        return array("I", self._tokens(first, "")).tobytes() + b"".join(parts)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this process for a tokenizer file; later batches find its pieces remembered."""
    return PieceEncoder(tokenizer_file)
