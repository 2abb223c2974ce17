"""Byte-pair encoding and decoding with a byte-level tokenizer file.

A text is cut at special tokens, then into pieces by the tokenizer's pattern. Within a piece, the
pairs that can merge wait in a priority queue by merge rank, over a doubly linked list of symbols;
an entry whose symbols have changed meanwhile is stale and skipped. Pieces repeat, so a task keeps
the codes of those it has seen, up to a bound. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.texts import join_ranges, kept_for_stage, read_documents, text_parts

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_STRINGS = 600_000  # a task keeps the codes of so many words, and of as many pieces


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary string.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class CodeStore:
    """Codes of the strings seen so far, each under the number that ``numbers`` gives it."""

    def __init__(self, encode):
        self.encode = encode
        self.numbers: dict[str, int] = {}
        self.flat = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 18, np.int64)
        self.open_sides = np.zeros(1 << 18, np.uint8)

    def find(self, strings: list[str]) -> np.ndarray:
        """The number of each string, after encoding those that are new."""
        for string in set(strings).difference(self.numbers):
            self._add(string)
        return np.fromiter(map(self.numbers.__getitem__, strings), np.int64, len(strings))

    def _add(self, string: str) -> None:
        number = len(self.numbers)
        self.numbers[string] = number
        codes = self.encode(string)
        start = self.ends[number]
        end = start + len(codes)
        while end > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        if number + 2 > len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
            self.open_sides = np.concatenate((self.open_sides, np.zeros_like(self.open_sides)))
        self.flat[start:end] = codes
        self.ends[number + 1] = end
        # Bit 0: white space or nothing after the leading space; bit 1: white space at the end.
        self.open_sides[number] = (not string[1:2].strip()) + 2 * (not string[-1:].strip())

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """The codes of the numbered strings, one after the other."""
        starts = self.ends[numbers]
        return self.flat[join_ranges(starts, self.ends[numbers + 1] - starts)]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a byte-level ``tokenizer.json``."""

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        vocabulary, letters = settings["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        strings = {k: bytes(letters[c] for c in text) for text, k in vocabulary.items()}
        strings |= {k: text.encode() for text, k in self.special.items()}
        ordered = [strings.get(k, b"") for k in range(max(strings) + 1)]
        self.string_sizes = np.array([len(x) for x in ordered])
        self.string_starts = np.cumsum(self.string_sizes) - self.string_sizes
        self.string_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.byte_codes = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(
                m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]
            )
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cuts = regex.compile("|".join(map(regex.escape, longest_first))) if self.special else None
        self.words = CodeStore(self._encode_pieces)
        self.pieces: dict[str, tuple[int, ...]] = {}

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the piece's bytes, always the pair of lowest rank, leftmost first."""
        codes: list[int | None] = [self.byte_codes[b] for b in piece]
        end = len(codes)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [
            (*found, k)
            for k in range(end - 1)
            if (found := self.merges.get((codes[k], codes[k + 1])))
        ]
        heapify(queue)
        while queue:
            rank, merged, left = heappop(queue)
            right = after[left]
            if right == end or self.merges.get((codes[left], codes[right])) != (rank, merged):
                continue
            codes[left], codes[right] = merged, None
            after[left] = after[right]
            if after[right] < end:
                before[after[right]] = left
                if found := self.merges.get((merged, codes[after[right]])):
                    heappush(queue, (*found, left))
            if before[left] >= 0 and (found := self.merges.get((codes[before[left]], merged))):
                heappush(queue, (*found, before[left]))
        return [code for code in codes if code is not None]

    def encode(self, text: str) -> np.ndarray:
        """The codes of a whole text; special tokens written in it keep their own codes."""
        if len(self.words.numbers) > MAX_STRINGS:
            self.words = CodeStore(self._encode_pieces)
        codes, at = [], 0
        for cut in self.cuts.finditer(text) if self.cuts else ():
            codes += [self._encode_plain(text[at : cut.start()]), [self.special[cut[0]]]]
            at = cut.end()
        codes.append(self._encode_plain(text[at:]))
        return np.concatenate(codes).astype(np.int32) if len(codes) > 1 else codes[0]

    def _encode_plain(self, text: str) -> np.ndarray:
        """Codes of a text without special tokens, word by word.

        A piece never goes on past white space, so a text can be cut before each space and the
        words, with their space, looked up whole. Only where white space stands on both sides of
        a space does a piece span the cut; such a text is cut into pieces as one.
        """
        first, *words = text.split(" ")
        numbers = self.words.find([" " + word for word in words])
        sides = self.words.open_sides[numbers]
        before = np.concatenate(([not first[-1:].strip()], sides[:-1] & 2))[: len(sides)]
        if (before.astype(bool) & (sides & 1).astype(bool)).any():
            return np.array(self._encode_pieces(text), np.int32)
        return np.concatenate((np.array(self._encode_pieces(first), np.int32), self.words.codes(numbers)))

    def _encode_pieces(self, text: str) -> list[int]:
        codes = []
        for piece in PIECES.findall(text):
            if (found := self.pieces.get(piece)) is None:
                if len(self.pieces) > MAX_STRINGS:
                    self.pieces.clear()
                found = self.pieces[piece] = tuple(self.encode_piece(piece.encode()))
            codes += found
        return codes

    def decode(self, codes: np.ndarray) -> str:
        """The text of the codes; bytes that are no valid UTF-8 become U+FFFD."""
        places = join_ranges(self.string_starts[codes], self.string_sizes[codes])
        return self.string_bytes[places].tobytes().decode("utf-8", "replace")


def codec_for(tokenizer: str) -> BytePairCodec:
    """The codec of a tokenizer, kept for the stage's next task in the same worker."""
    kept, key = kept_for_stage(), ("codec", hash(tokenizer))
    if key not in kept:
        kept[key] = BytePairCodec(tokenizer)
    return kept[key]


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The contents of a tokenizer file; ``path`` defaults to ``name`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(texts: DataFrame, tokenizer: str, keep: str = "doc_id") -> DataFrame:
    """The codes of every whole text as ``codes``, and ``decoded``, the text made from them again.

    ``tokenizer`` is the content of the file, so executors need not have it. A null text counts
    as empty and has no codes. Only the kept column and ``text`` are read.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for part, data, offsets in text_parts(batches):
            whole = data.tobytes()
            bounds = zip(offsets[:-1], offsets[1:], strict=True)
            codes = [codec.encode(whole[a:b].decode()) for a, b in bounds]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in codes]))).astype(np.int32)
            flat = np.concatenate(codes).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(keep),
                    pa.ListArray.from_arrays(ends, pa.array(flat)),
                    pa.array(map(codec.decode, codes), pa.string()),
                ],
                [keep, "codes", "decoded"],
            )

    rows = texts.select(keep, "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{keep}` {kind}, codes array<int>, decoded string")


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of codes of every document, with digests of the codes and of the decoded text."""
    encoded = encode_texts(read_documents(spark, folder), tokenizer_file(tokenizer_path))
    return encoded.select(
        "doc_id",
        F.size("codes").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("codes").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
