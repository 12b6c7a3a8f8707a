"""Find near-duplicate documents with circulant MinHash.

A document is the set of its word shingles.  Two permutations make the whole
signature: the first spreads the shingles over a ring of places, the second is
shifted round that ring by one place for each coordinate.  Coordinates are
grouped into bands; documents that agree on a band are candidates, and a link
counts only if the full sets are similar enough.

Candidates of a band are not compared with each other but with a few centres,
drawn anew for those that are still apart, many more each time.  A large
group of copies falls into one component at the first centre, and a link
between different texts is found at the latest when one of them is a centre.

Most dissimilar pairs are told apart before their sets are read.  A parity
sketch has one bit for each of 1,024 shares of all shingles, set if a document
has an odd number of that share.  Two sketches never differ in more bits than
the sets differ in shingles, so no link is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.storage import shared_folder

RING = 1 << 20
BANDS = 32
MOST_ROWS = 16
MISSED = 1e-5
PARITY_BITS = 1024
# Shingles whose coordinates are computed at once, to bound memory for long texts.
AT_ONCE = 4096
# Document numbers that are sent to every executor rather than shuffled: 16 MB at most.
BROADCAST_ROWS = 1_000_000
# Shingles that are sent to every executor rather than shuffled with each pair: 64 MB at most.
BROADCAST_SHINGLES = 8_000_000
# By how much the number of centres of a band grows with each draw.
GROWTH = 16


@dataclass(frozen=True)
class Similarity:
    """Shingles of so many words, and the least Jaccard similarity in per cent that links two documents."""

    shingle_words: int = 5
    percent: int = 80

    def rows_per_band(self) -> int:
        """As many as leave a pair at the threshold unseen in less than MISSED of cases."""
        rows = 1
        while rows < MOST_ROWS and (1 - (self.percent / 100) ** (rows + 1)) ** BANDS < MISSED:
            rows += 1
        return rows


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, n: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle, one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(w))
    total = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + w[k : len(w) - n + 1 + k])
    return np.unique(total)


class _Sketcher:
    def __init__(self, rows: int):
        self.size = rows * BANDS
        ring = np.random.default_rng(7).permutation(RING).astype(np.int32)
        # Row s of this view holds the shifted permutation at place s for every coordinate.
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: self.size]]), self.size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (_mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(RING)).astype(np.int64)
        parts = [self.shifted[places[i : i + AT_ONCE]].min(axis=0) for i in range(0, len(places), AT_ONCE)]
        return np.min(parts, axis=0).astype(np.uint64)

    def bands(self, signature: np.ndarray) -> np.ndarray:
        key = np.arange(BANDS, dtype=np.uint64)
        for column in signature.reshape(BANDS, -1).T:
            key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
        return key.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of a set, in whole 64-bit numbers."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, how: Similarity) -> DataFrame:
    """(node, n, h1, h2, bands, bits) of each document: its number of shingles, a 128-bit digest of the set, its bands and parity sketch."""
    rows = how.rows_per_band()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketcher = _Sketcher(rows)
        for batch in batches:
            hashes, out = _WordHashes(), []
            for node, text in zip(batch["node"], batch["text"]):
                s = shingle_set(text, how.shingle_words, hashes)
                digest = xxhash.xxh3_128_digest(s.tobytes())
                halves = np.frombuffer(digest, np.int64)
                signature = sketcher.signature(s) if len(s) else None
                marks = ([], []) if signature is None else (sketcher.bands(signature), parity(s))
                out.append((node, len(s), int(halves[0]), int(halves[1]), *marks))
            yield pd.DataFrame(out, columns=["node", "n", "h1", "h2", "bands", "bits"])

    return docs.mapInPandas(sketch, "node long, n long, h1 long, h2 long, bands array<long>, bits array<long>")


def _sets(docs: DataFrame, how: Similarity) -> DataFrame:
    """(node, shingles) of each document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = _WordHashes()
            sets = [shingle_set(t, how.shingle_words, hashes).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "shingles": sets})

    return docs.mapInPandas(read, "node long, shingles array<long>")


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return shared * 100 >= (n + m - shared) * percent


def _can_be_similar(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles with the sketches bits and centre_bits can be similar enough."""
    words = range(PARITY_BITS // 64)
    differing = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("centre_bits", F.lit(i)))) for i in words), F.lit(0))
    return differing * (100 + percent) <= (n + m) * (100 - percent)


def _confirmed(met: DataFrame, docs: DataFrame, how: Similarity) -> DataFrame:
    """Of documents that met (node with n shingles, centre with m), the pairs (a, b) that are similar enough."""
    even = met.where(F.least("n", "m") * 100 >= F.greatest("n", "m") * how.percent)
    ends = F.struct("node", "n"), F.struct(F.col("centre").alias("node"), F.col("m").alias("n"))
    pairs = even.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct().checkpoint()
    needed = pairs.select("a.*").union(pairs.select("b.*")).distinct().checkpoint()
    size = needed.agg(F.count("*").alias("rows"), F.sum("n").alias("shingles")).first()
    nodes = needed.select("node")
    sets = _sets(docs.join(F.broadcast(nodes) if size.rows <= BROADCAST_ROWS else nodes, "node", "left_semi"), how)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    if (size.shingles or 0) <= BROADCAST_SHINGLES:
        left, right = F.broadcast(left), F.broadcast(right)
    both = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(_similar(shared, F.size("x"), F.size("y"), how.percent)).select("a", "b")


def find_near_duplicates(
    docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that are linked by near-duplicate texts: (key, n_shingles, component_id, kept).

    component_id is the smallest key that can be reached over links, the
    document's own included; kept marks that document.  Documents without
    words have no links.  key holds whole numbers.  Rows that share a key are
    one document with several texts: each row is returned, in one component.
    A row without key is linked with nothing, has no component and is kept.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    sketches = _sketches(rows, how).checkpoint()
    keyed = sketches.where("node is not null and n > 0")

    # Equal sets are one class; its smallest document stands for it.
    first = keyed.groupBy("h1", "h2").agg(F.min("node").alias("first"))
    classes = keyed.join(first, ["h1", "h2"])
    same = classes.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    alone = classes.where("node = first")
    banded = alone.select("node", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.count("*").alias("size"), F.min("node").alias("centre"), F.min_by("n", "node").alias("m")
    )
    waiting = banded.join(shared.where("size > 1"), "band").checkpoint()

    # Everyone meets the smallest member first, and that settles bands of two.
    sketched = alone.select("node", "bits")
    of_centre = sketched.select(F.col("node").alias("centre"), F.col("bits").alias("centre_bits"))
    alike = _can_be_similar(F.col("n"), F.col("m"), how.percent)
    met = waiting.where("node != centre").select("node", "n", "centre", "m").distinct()
    met = met.join(sketched, "node").join(of_centre, "centre").where(alike)
    links = same.union(_confirmed(met, rows, how)).checkpoint()
    found = connected_components(links)
    waiting = _apart(waiting.drop("centre", "m").join(sketched, "node"), found, 2)
    drawn = 0
    while not waiting.isEmpty():
        # Then centres are drawn, many more each time: a hash says when a member's turn comes.
        # It is the same in all bands, so that bands with the same members share their centres.
        turn = F.shiftrightunsigned(F.xxhash64("node"), 12) / F.lit(float(1 << 52)) * F.col("size")
        due = waiting.where((turn >= drawn) & (turn < drawn * GROWTH + GROWTH))
        names = {"band": "band", "node": "centre", "n": "m", "component": "of", "bits": "centre_bits"}
        centres = due.select(*(F.col(old).alias(new) for old, new in names.items()))
        new = _confirmed(waiting.join(centres, "band").where("component != of").where(alike), rows, how).checkpoint()
        drawn = drawn * GROWTH + GROWTH
        if not new.isEmpty():
            links = links.union(new)
            found = connected_components(links)
        waiting = _apart(waiting.drop("component"), found, drawn)
    joined = sketches.join(found, "node", "left")
    component = F.coalesce("component", "node")
    return joined.select(
        F.col("node").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("node") == component, F.lit(True)).alias("kept"),
    )


def _apart(waiting: DataFrame, found: DataFrame, settled: int) -> DataFrame:
    """Members of bands that hold more than one component, of bands larger than those that are settled."""
    known = waiting.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_bands = known.groupBy("band").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p != q")
    return known.where(F.col("size") > settled).join(open_bands.select("band"), "band", "left_semi").checkpoint()
