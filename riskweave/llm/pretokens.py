"""Text pieces that a BPE vocabulary encodes one by one, and a bounded cache of their ids.

Unicode classes are spelled out for the standard ``re`` module, which is faster
than engines that know ``\\p{L}`` and ``\\p{N}``. The rare texts with numerals
that are no decimal digits take a second, slower form of each pattern.
"""

from __future__ import annotations

import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterable

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Numerals that are no decimal digits, such as fractions and Roman numerals.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1))
                   if unicodedata.category(c) in ("No", "Nl"))
OTHER = rf"(?:[^\w{SPACE}]|_)"
CONTRACTION = r"'(?:[stmd]|re|ve|ll)"

#: Numerals of up to four hex digits, and anything beyond: two quick searches instead of a slow one.
_MAYBE_NUMERAL = (re.compile("[" + "".join(c for c in NUMERALS if c <= "\uffff") + "]"),
                  re.compile("[\U00010000-\U0010ffff]"))


def piece_patterns(template: str) -> tuple[re.Pattern, re.Pattern]:
    """A pattern with ``LETTER`` and ``NUMBER`` filled in: for usual texts, and with all numerals."""
    return tuple(re.compile(template.replace("LETTER", rf"[^\W\d_{more}]").replace("NUMBER", rf"[\d{more}]"))
                 for more in ("", NUMERALS))


#: How many distinct pieces a worker remembers before it starts afresh.
CACHE_PIECES = 400_000
#: Longer texts are cut piece by piece instead of listing all pieces at once.
LISTED_CHARS = 1_000_000


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


_LETTERS = dict(enumerate(byte_letters()))


def letters_of(text: str) -> str:
    """A text's UTF-8 bytes, each written as its letter."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", _LETTERS[32])
    return text.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS)


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit numbers, computed on first use."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = CACHE_PIECES):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[piece] = self._encode(piece)
        return ids


def pieces(patterns: tuple[re.Pattern, re.Pattern], text: str) -> Iterable[str]:
    """The matches of a piece pattern, listed for usual texts, streamed for very long ones."""
    usual = text.isascii() or not any(p.search(text) for p in _MAYBE_NUMERAL)
    pattern = patterns[0 if usual else 1]
    if len(text) <= LISTED_CHARS:
        return pattern.findall(text)
    return (m.group() for m in pattern.finditer(text))


def added_tokens(tokenizer) -> tuple[re.Pattern | None, dict[str, int]]:
    """A pattern that splits a text at the tokenizer's added tokens, and their ids."""
    ids = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    if not ids:
        return None, ids
    longest_first = sorted(ids, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")"), ids
