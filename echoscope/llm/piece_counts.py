"""How many word pieces a text has, without building the pieces.

Pieces are taken greedily: always the longest vocabulary string that fits. A piece that begins a
word starts with a space in the vocabulary, all others continue one. The automaton reads each
byte of a word once. Its states are the prefixes of vocabulary strings; where no string goes on,
a failure link leads to the state after the pieces that are then certain, and how many these are
was counted when the automaton was built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from echoscope.llm.bpe import BytePairCodec, tokenizer_file
from echoscope.llm.texts import read_documents, text_parts

MAX_WORDS = 500_000


class PieceCounter(dict):
    """Number of pieces of each word seen so far; an unknown word is counted when asked for.

    A word with a byte that no vocabulary string covers is one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self.step: dict[int, int] = {}
        ends, n_states = {0}, 1
        for string in vocabulary:
            state = 0
            for byte in string:
                state = self.step.setdefault(state << 8 | byte, n_states)
                n_states = max(n_states, state + 1)
            ends.add(state)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, state))
        self.fail, self.popped = [-1] * n_states, [0] * n_states
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in children.get(parent, ()):
                queue.append(state)
                if state in ends:
                    self.fail[state], self.popped[state] = 0, 1
                    continue
                behind, popped = self.fail[parent], self.popped[parent]
                while behind >= 0 and behind << 8 | byte not in self.step:
                    behind, popped = self.fail[behind], popped + self.popped[behind]
                if behind >= 0:
                    self.fail[state], self.popped[state] = self.step[behind << 8 | byte], popped
        self.start = self.step.get(32, 0)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found = self.count(word)
        return found

    def count(self, word: bytes) -> int:
        """Pieces of one word, in time linear in its length."""
        state, found = self.start, 0
        for byte in word:
            while (follow := self.step.get(state << 8 | byte)) is None:
                found += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return 1
            state = follow
        while state:
            found += self.popped[state]
            state = self.fail[state]
            if state < 0:
                return 1
        return found


_counters: dict[int, PieceCounter] = {}


def _counter_for(tokenizer: str) -> PieceCounter:
    key = hash(tokenizer)
    if key not in _counters:
        codec = BytePairCodec(tokenizer)
        raw, ends = codec.string_bytes.tobytes(), codec.string_starts + codec.string_sizes
        skipped = set(codec.special.values())
        strings = enumerate(zip(codec.string_starts, ends, strict=True))
        _counters.clear()
        _counters[key] = PieceCounter(raw[a:b] for k, (a, b) in strings if k not in skipped)
    return _counters[key]


def count_text_pieces(texts: DataFrame, tokenizer: str, keep: str = "doc_id") -> DataFrame:
    """``n_words`` and ``n_pieces`` of every whole text; both are 0 for null and empty texts.

    ``tokenizer`` is the content of a byte-level tokenizer file, of which only the vocabulary
    strings are used. Words are split at white space and keep their case and punctuation.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter_for(shared.value)
        for part, data, offsets in text_parts(batches):
            whole = data.tobytes()
            words = [whole[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            pieces = [sum(map(counter.__getitem__, own)) for own in words]
            yield pa.RecordBatch.from_arrays(
                [part.column(keep), np.array([len(x) for x in words]), np.array(pieces, np.int64)],
                [keep, "n_words", "n_pieces"],
            )

    rows = texts.select(keep, "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{keep}` {kind}, n_words long, n_pieces long")


def count_document_pieces(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Words and word pieces of every document, for budgeting training runs."""
    return count_text_pieces(read_documents(spark, folder), tokenizer_file(tokenizer_path))
