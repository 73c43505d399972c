"""Byte-level BPE encoding and decoding with a stored vocabulary.

A piece of text is encoded by dynamic programming over its prefixes. The BPE
encoding of a prefix ends in exactly one token, and that token is the only
vocabulary entry that ends the prefix and is compatible with the last token of
what precedes it. So one pass over the matches of an automaton fills in the last
token of every prefix, and following them back from the end gives the ids, in
time proportional to the piece's length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces within which tokens are merged.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words, pieces and token pairs whose results a worker remembers. It keeps them while idle, so they count against its memory.
CACHED = 1 << 17
#: Longer words and pieces, in characters, are encoded anew each time, so that the remembered ones stay small.
LONG = 64
BLANK_RUN = regex.compile(r"\p{White_Space} ")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes texts by a tokenizer file's vocabulary, merges and added tokens."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        alphabet = byte_alphabet()
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        size = 1 + max([*vocab.values(), *(t["id"] for t in file["added_tokens"])])
        self.bytes_of = [b""] * size
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(alphabet[c] for c in token)
            self.matches.add_word(self.bytes_of[i].decode("latin-1"), (len(token), i))
        self.matches.make_automaton()
        #: The rank of each mergeable pair, and for each merged token its rank and two parts.
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[tuple[int, int, int]] = [(-1, -1, -1)] * size
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[a], vocab[b]] = rank
            self.made[vocab[a + b]] = rank, vocab[a], vocab[b]
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        # Bounded caches: words repeat, but a corpus never runs out of new ones.
        self.compatible = lru_cache(CACHED)(self._compatible)
        self.piece = lru_cache(CACHED)(self._piece)
        self.word = lru_cache(CACHED)(self._word)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens as they are when their bytes follow each other.

        Undoes the merges on both sides of the boundary, latest first. The pair
        must never face each other in a form that would have merged earlier
        than the merge just undone; of equal merges, the leftmost comes first.
        """
        before = len(self.ranks)
        while True:
            if self.ranks.get((left, right), before) < before:
                return False
            (made_left, _, inner_left), (made_right, inner_right, _) = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, inner_left
            else:
                before, right = made_right + 1, inner_right

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece, as packed little-endian 32-bit integers."""
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        #: For every prefix, the last token of its encoding.
        last = [-1] * (len(text) + 1)
        compatible = self.compatible
        for end, (length, token) in self.matches.iter(text):
            end += 1
            if last[end] < 0 and (length == end or compatible(last[end - length], token)):
                last[end] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            ids.append(self.packed[token])
            at -= len(self.bytes_of[token])
        ids.reverse()
        return b"".join(ids)

    def _word(self, word: str) -> bytes:
        """The ids of a space and what follows it."""
        return self._pieces(" " + word)

    def _all(self, parts: list[str], short: Callable[[str], bytes], long: Callable[[str], bytes]) -> bytes:
        """The ids of all parts; ``short`` remembers what it encodes, ``long`` doesn't."""
        if max(map(len, parts), default=0) <= LONG:
            return b"".join(map(short, parts))
        return b"".join(short(part) if len(part) <= LONG else long(part) for part in parts)

    def _pieces(self, text: str) -> bytes:
        return self._all(PIECES.findall(text), self.piece, self._piece)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens. No piece continues from other text into white space, so a text
        can be cut before each space, unless white space comes before that space too."""
        if BLANK_RUN.search(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        return self._pieces(first) + self._all(words, self.word, self._word)

    def encode(self, text: str) -> bytes:
        """A text's ids, packed. Added tokens stand for their own strings, which also end the text before them."""
        if not any(token in text for token in self.added):
            return self._plain(text)
        return b"".join(self.packed[self.added[part]] if part in self.added else self._plain(part)
                        for part in self.special.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers, packed), ``n_tokens`` and ``decoded``.

    ``tokenizer_path`` is a byte-level BPE tokenizer in JSON, of bounded size; it is read once here and sent to
    the executors. ``decoded`` is the text read back from the ids, for comparison with
    the source. A missing text is encoded as an empty one: no ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    coded = docs.withColumn("__coded", _round_trip(spec)(F.col(text_col)))
    return coded.withColumns({
        "token_ids": F.col("__coded.ids"), "n_tokens": (F.octet_length("__coded.ids") / 4).cast("long"),
        "decoded": F.col("__coded.decoded")}).drop("__coded")


def _round_trip(spec: Broadcast):
    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(spec.value)
        for batch in batches:
            for start in range(0, len(batch), 256):  # ids and texts of a few documents at a time
                ids = [codec.encode(text.as_py() or "") for text in batch.slice(start, 256)]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["ids", "decoded"])
    return coded
