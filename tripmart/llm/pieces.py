"""Encode text into SentencePiece vocabulary numbers, and decode it again.

All pieces form one Aho-Corasick automaton.  A single pass over a word follows
its output links: each piece that ends at a letter may improve the best score
there, and the best way back from the end is the encoding.  Letters without a
piece are written as bytes, so that every text can be restored exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Bytes are used only where no piece fits.
BYTE_SCORE, NEVER = -1e4, -math.inf
# Words whose encoding a task remembers, and their greatest length, to bound its memory.
REMEMBERED, LONGEST = 200_000, 64
# Texts that a task holds as numbers at once: a text has hundreds, and a batch thousands of texts.
AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with number and score, and the number of each byte."""

    pieces: list[tuple[str, int, float]]
    bytes: list[int]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces.

    Merge-based models score a piece by its rank only.  Word frequencies fall
    about as 1 / rank, and that gives the log-probabilities used here.
    """
    model = SentencePieceProcessor(model_file=model_file)
    numbers = range(model.get_piece_size())
    usual = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(usual, key=lambda i: -model.get_score(i))
    pieces = [(model.id_to_piece(i), i, -math.log(rank + 2)) for rank, i in enumerate(ranked)]
    in_bytes = {model.id_to_piece(i): i for i in numbers if model.is_byte(i)}
    if len(in_bytes) != 256:
        raise ValueError(f"{model_file} has no pieces for single bytes")
    return Vocabulary(pieces, [in_bytes[f"<0x{b:02X}>"] for b in range(256)])


class Encoder:
    """Finds the best pieces of a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes
        self.automaton = ahocorasick.Automaton()
        for piece, number, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        # Where no piece goes on after a word's end, words can be encoded one by one.
        crossing = any(SPACE in p.lstrip(SPACE) for p, _, _ in vocabulary.pieces)
        self.units = re.compile(r"(?s).+" if crossing else r" +[^ ]*")

    def encode(self, text: str, known: dict[str, list[int]]) -> list[int]:
        """The piece numbers of a text; known keeps those of its words."""
        out: list[int] = []
        for unit in self.units.findall(" " + text):
            found = known.get(unit)
            if found is None:
                found = self._best(unit)
                if len(known) < REMEMBERED and len(unit) <= LONGEST:
                    known[unit] = found
            out += found
        return out

    def _best(self, unit: str) -> list[int]:
        # A literal mark for a space must not read as one; no piece holds the stand-in.
        marked = unit.replace(SPACE, "\0").replace(" ", SPACE)
        size = len(unit)
        best, start, piece = [0.0] + [NEVER] * size, [0] * (size + 1), [-1] * (size + 1)

        def spell(upto: int) -> None:
            """Write letters that no piece has reached as bytes."""
            for at in range(upto):
                if best[at + 1] == NEVER:
                    best[at + 1], start[at + 1] = best[at] + BYTE_SCORE, at

        for last, (length, number, score) in self.automaton.iter(marked):
            first = last + 1 - length
            if best[first] == NEVER:
                spell(first)
            total = best[first] + score
            if total > best[last + 1]:
                best[last + 1], start[last + 1], piece[last + 1] = total, first, number
        if best[size] == NEVER:
            spell(size)
        out, at = [], size
        while at:
            number, at_first = piece[at], start[at]
            if number >= 0:
                out.append(number)
            else:
                out += [self.bytes[b] for b in reversed(unit[at_first].encode())]
            at = at_first
        out.reverse()
        return out


class Decoder:
    """Restores texts from piece numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.parts = {number: piece.replace(SPACE, " ").encode() for piece, number, _ in vocabulary.pieces}
        self.parts |= {number: bytes([b]) for b, number in enumerate(vocabulary.bytes)}

    def decode(self, numbers: np.ndarray) -> str:
        """The text without the space put before it; numbers that are no pieces are skipped."""
        parts = self.parts
        return b"".join([parts.get(n, b"") for n in numbers.tolist()]).decode(errors="replace")[1:]


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in smaller arrays."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def encode(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """The piece numbers of each text: array<int>, empty for an empty text, null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        known: dict[str, list[int]] = {}
        for part in _parts(texts):
            if len(known) >= REMEMBERED:
                known.clear()
            found = [None if t is None else encoder.encode(t, known) if t else [] for t in part.to_pylist()]
            yield pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, numbers: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece numbers; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(shared.value)
        for part in _parts(arrays):
            flat, sizes = part.flatten().fill_null(-1).to_numpy(), part.value_lengths().to_pylist()
            stops = np.cumsum([n or 0 for n in sizes]).tolist()
            texts = [None if n is None else decoder.decode(flat[end - n : end]) for n, end in zip(sizes, stops)]
            yield pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(numbers)
