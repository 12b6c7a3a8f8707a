"""Align the tokens of two tokenizers, and score documents by how usual their alignments are.

A byte-level and a piece vocabulary cut the same bytes.  Wherever both end a
token, the two tokens are linked.  Each pair of tokens has an inverted list of
the documents that link it, kept as compressed bitmaps: 64 documents to a
word, and words without a document left out.  How often a document links the
pair is spread over planes, one bitmap for each binary digit.  Documents are
counted by merging the planes with OR, links by weighing each plane, and the
same lists carry the corpus-wide counts back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmart.llm.storage import written

SPACE = "▁"
# Letters of one block of documents and of the texts encoded at once, and words that a task remembers.
BLOCK_LETTERS, AT_ONCE, REMEMBERED = 1 << 22, 1 << 19, 300_000
# A word with the white space before it.  Between a letter and a space both tokenizers always cut.
# A single space that ends a text stays with the last word, as the piece vocabulary can't encode it alone.
UNIT = re.compile(r" \s*\S*(?:[^\S ]\s*\S*| \Z)*")


def _byte_of_letter() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B), both given as file contents.

    Words are aligned once and remembered; each has a place in the arrays below.
    """

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        letters, names = _byte_of_letter(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.a_bytes[number] = bytes([letters[c] for c in name])
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        by_word = json.loads(byte_vocabulary)["pre_tokenizer"] or {}
        self.whole = by_word.get("type") != "ByteLevel" or any(SPACE in p.lstrip(SPACE) for p in pieces)
        # Each number as it stands inside a group, and at the end of its side.
        numbers = [np.array([f"{i}{mark}" for i in range(n)], object) for n in (len(names), len(pieces)) for mark in ",|;"]
        self.written = numbers[0], numbers[1], numbers[3], numbers[5]
        self.forget(np.empty(0, np.int64))

    def forget(self, kept: np.ndarray) -> None:
        """Forget all words but those at these places."""
        if not len(kept):
            self.known: dict[str, int] = {}
            self.groups: list[str] = []
            # For each word: tokens in A and B, links, uses, and whether both vocabularies restore it.
            self.facts, self.links = np.empty((5, 0), np.int64), np.empty(0, np.int64)
            return
        names = list(self.known)
        self.known = {names[i]: at for at, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.links, self.facts = self.links_of(kept), self.facts[:, kept]
        self.facts[3] = 0

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """The links of these words, one after the other."""
        n = self.facts[2]
        start, count = (np.cumsum(n) - n)[words], n[words]
        return self.links[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]

    def restores(self, words: list[str], *encoded: list[list[int]]) -> bool:
        """Whether the tokens of each word join to its bytes, in A and in B."""
        raw = "".join(words).encode()
        stops = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        for parts, lengths, numbers in zip((self.a_bytes, self.b_bytes), (self.a_lengths, self.b_lengths), encoded):
            flat, counts = [*chain.from_iterable(numbers)], np.fromiter(map(len, numbers), np.int64, len(words))
            ends = np.append(0, np.cumsum(lengths[flat]))[np.cumsum(counts)]
            if not np.array_equal(ends, stops) or b"".join([parts[i] for i in flat]) != raw:
                return False
        return True

    def learn(self, words: list[str]) -> None:
        a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        exact = np.ones(len(words), np.int64)
        if not self.restores(words, a, b):
            for i, word in enumerate(words):
                if not self.restores([word], [a[i]], [b[i]]):
                    a[i], b[i], exact[i] = [], [], 0
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(words)) for x in (a, b))
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        a_end, b_end = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.zeros((2, a_end[-1] + 1 if len(a) else 1), bool)
        ends[0, a_end] = ends[1, b_end] = True
        a_last, b_last = ends[1, a_end], ends[0, b_end]
        # The tokens of a group stand together, those of A first.
        a_stop, b_stop = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
        inner_a, final_a, inner_b, final_b = self.written
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + b_stop[np.cumsum(a_last) - a_last]] = np.where(a_last, final_a[a], inner_a[a])
        text[np.arange(len(b)) + a_stop[np.cumsum(b_last) - b_last + 1]] = np.where(b_last, final_b[b], inner_b[b])
        stops, parts = np.cumsum(n_a + n_b).tolist(), text.tolist()
        self.groups += ["".join(parts[i:j]) for i, j in zip([0, *stops], stops)]
        n_links = np.diff(np.append(0, np.cumsum(a_last))[np.append(0, np.cumsum(n_a))])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.facts = np.hstack([self.facts, [n_a, n_b, n_links, 0 * n_a, exact]])
        self.links = np.append(self.links, a[a_last] << 32 | b[b_last])

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Tokens in A, in B and links of each text; all links as a << 32 | b; the groups of each text, written out."""
        if len(self.known) > REMEMBERED:
            self.forget(np.flatnonzero(self.facts[3] > 1))
        if len(self.known) > REMEMBERED // 2:
            self.forget(np.empty(0, np.int64))
        # Between a letter and a space both tokenizers start anew.
        words = [([" " + t] if self.whole else UNIT.findall(" " + t)) if t else [] for t in texts]
        new = [*{w for of_text in words for w in of_text if w not in self.known}]
        if new:
            self.learn(new)
        of = np.repeat(np.arange(len(texts)), [*map(len, words)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, len(of))
        np.add.at(self.facts[3], at, 1)
        exact = np.bincount(of, self.facts[4][at] == 0, len(texts)) == 0
        of, at = of[exact[of]], at[exact[of]]
        sizes = np.stack([np.bincount(of, self.facts[i][at], len(texts)) for i in range(3)]).astype(np.int64)
        stops, strings = np.cumsum(np.bincount(of, minlength=len(texts))).tolist(), [self.groups[i] for i in at.tolist()]
        return sizes, self.links_of(at), ["".join(strings[i:j])[:-1] for i, j in zip([0, *stops], stops)]


class _Block:
    """The documents of a block while their lists are built."""

    def __init__(self) -> None:
        self.columns: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.letters = 0

    def add(self, keys: list[str | None], texts: list[str], aligner: Aligner) -> None:
        sizes, links, groups = aligner.align(texts)
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        self.columns.append((keys, *sizes, digests))
        self.links.append(links)
        self.letters += sum(map(len, texts))

    def lists(self) -> dict[str, np.ndarray]:
        """The documents of the block, and the inverted lists of its pairs.

        For each pair: the number of documents and links, and how many words
        its bitmaps have.  For each word: its place (plane, then number) and bits.
        """
        keys, n_a, n_b, n_links, groups = map(np.concatenate, zip(*self.columns))
        n = len(keys)
        of, pairs = pd.factorize(np.concatenate(self.links), sort=True)
        doc = np.repeat(np.arange(n), n_links)
        posting, times = np.unique(of * n + doc, return_counts=True)
        of, doc = np.divmod(posting, n)
        width, planes = n // 64 + 1, int(times.max(initial=0)).bit_length()
        held = [np.flatnonzero(times >> p & 1) for p in range(planes)]
        row, plane = np.concatenate([*held, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(planes), [len(x) for x in held])
        words, at = np.unique((of[row] * planes + plane) * width + doc[row] // 64, return_inverse=True)
        bits = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(bits, at, np.uint64(1) << (doc[row] % 64).astype(np.uint64))
        pair, at = np.divmod(words, max(1, planes * width))
        # Planes merged with OR give the documents; weighed planes give the links.
        merged, first = np.unique(pair * width + at % width, return_inverse=True)
        any_plane = np.zeros(len(merged), np.uint64)
        np.bitwise_or.at(any_plane, first, bits)
        docs, links = np.zeros((2, len(pairs)), np.int64)
        np.add.at(docs, merged // width, np.bitwise_count(any_plane))
        np.add.at(links, pair, np.bitwise_count(bits).astype(np.int64) << (at // width))
        sizes = np.bincount(pair, minlength=len(pairs))
        documents = {"key": keys, "n_a": n_a, "n_b": n_b, "n_links": n_links, "groups": groups}
        return documents | {"pair": pairs, "docs": docs, "links": links, "size": sizes, "place": at, "bits": bits.view(np.int64)}


def index_links(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes, key: str, text: str) -> DataFrame:
    """Inverted lists of all links, in blocks of documents: a row each, with arrays for documents, pairs and bitmaps."""
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))
    lists = "pair array<long>, docs array<long>, links array<long>, size array<int>, place array<int>, bits array<long>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block, number = Aligner(*files.value), _Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch["key"], batch["text"].fillna("")
            parts = np.cumsum(texts.map(len)) // AT_ONCE
            for at in parts.groupby(parts).groups.values():
                block.add(keys[at].to_list(), texts[at].to_list(), aligner)
                if block.letters >= BLOCK_LETTERS:
                    yield pd.DataFrame([{"block": number} | block.lists()])
                    block, number = _Block(), number + 1
        if block.columns:
            yield pd.DataFrame([{"block": number} | block.lists()])

    # Keys travel as text: beside a null, pandas would turn large numbers into rounded ones.
    documents = "key array<string>, n_a array<long>, n_b array<long>, n_links array<long>, groups array<string>"
    rows = docs.select(F.col(key).cast("long").cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"block long, {documents}, {lists}")


def pair_counts(index: DataFrame) -> DataFrame:
    """How many documents and links hold each pair corpus-wide, and whether no other pair of its b has more links."""
    in_blocks = index.select(F.explode(F.arrays_zip("pair", "docs", "links")).alias("x")).select("x.*")
    counts = in_blocks.groupBy("pair").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("links").alias("most"))
    named = counts.withColumns({"a": F.shiftright("pair", 32), "b": b})
    return named.join(most, "b").select("pair", "a", "b", "docs", "links", (F.col("links") == F.col("most")).alias("best"))


def _scores(index: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Follow the lists of one block back to its documents."""
    block = index.iloc[0]
    n = len(block["key"])
    width, total, best = n // 64 + 1, np.zeros(n + 64, np.int64), np.zeros(n + 64, np.int64)
    counts = counts.sort_values("pair")
    of = np.repeat(np.arange(len(counts)), block["size"])
    links, is_best = counts["links"].to_numpy()[of], counts["best"].to_numpy()[of]
    plane, word = np.divmod(block["place"], width)
    for i in range(0, len(of), AT_ONCE):
        part = slice(i, i + AT_ONCE)
        as_bytes = block["bits"][part].astype("<i8").view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            for bit in range(8):
                hit = np.flatnonzero(as_bytes[:, byte] >> bit & 1) + i
                doc, times = word[hit] * 64 + byte * 8 + bit, np.int64(1) << plane[hit]
                np.add.at(total, doc, times * links[hit])
                np.add.at(best, doc, times * is_best[hit])
    columns = {c: block[c] for c in ("key", "n_a", "n_b", "n_links", "groups")}
    return pd.DataFrame(columns | {"n_best": best[:n], "count_sum": total[:n]})


def link_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align every text in two vocabularies: (documents, pairs).

    documents has a row for each row of docs: key, n_a and n_b tokens, n_links
    places where both end one, groups_sha256, n_best links to a token's most
    usual partner, and count_sum, which adds up how often each link's pair
    occurs in the corpus.  groups_sha256 is a digest of the groups between
    those places, written as token numbers: `a1,a2|b1;a3|b2,b3`.  Texts that are null or
    empty, or that one of the vocabularies can't restore, count as having no
    tokens: zeros and an empty digest.  pairs has a, b, docs, links and best
    for each linked pair of tokens.
    """
    index = written(index_links(docs, byte_vocabulary, piece_vocabulary, key, text), "token-links")
    counts = written(pair_counts(index), "token-pairs")
    held = index.select(F.col("block").alias("of"), F.explode("pair").alias("pair")).join(counts.select("pair", "links", "best"), "pair")
    lists = index.select("block", "key", "n_a", "n_b", "n_links", "groups", "size", "place", "bits")
    schema = "key string, n_a long, n_b long, n_links long, groups string, n_best long, count_sum long"
    scored = lists.groupBy("block").cogroup(held.groupBy("of")).applyInPandas(_scores, schema)
    names = {"key": key, "groups": "groups_sha256"}
    return scored.withColumn("key", F.col("key").cast("long")).withColumnsRenamed(names), counts.drop("pair")
