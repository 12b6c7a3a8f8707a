"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are turned by rotations fitted to a sample, and the signs of the
turned coordinates make a binary code.  Codes are cut into bytes, with an
index for each.  Two codes within a radius must be close in at least one byte
(the pigeonhole principle), so looking up the near values of every byte finds
all codes within the radius.  Those are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block of the index and of the queries; a task holds one of each.
INDEX_BLOCK = 20_000
QUERY_BLOCK = 2_000
# Queries that are compared with all vectors, to learn how far to look.
PROBES = 64
# For each byte, all others by the number of differing bits.
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class Codes:
    """A centre and rotations side by side: the signs of (x - centre) @ turns are the bits of x."""

    centre: np.ndarray
    turns: np.ndarray

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.centre) @ self.turns > 0, axis=1)


def _rotation(x: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation that brings the rows of x near to the corners of a cube."""
    turn = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
        turn = u @ v
    return turn


def usable(vector: Column | str) -> Column:
    """Whether a vector can be searched: not null or zero, and every component finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def fit_codes(vectors: DataFrame, vector: str, bits: int = 256, sample_rows: int = 10_000) -> Codes | None:
    """Learn the codes from a sample of about sample_rows vectors at most; None without vectors.

    The length of the first vector by value counts as the right one.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(vector).cast("array<double>").alias("v"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < share * 1_000_000).toPandas()["v"]
    if sample.empty:
        sample = rows.limit(1).toPandas()["v"]
    if sample.empty:
        return None
    size = int(sample.map(len).mode()[0])
    x = np.stack(sample[sample.map(len) == size].to_list())
    centre, rng = x.mean(axis=0), np.random.default_rng(5)
    turns = [_rotation(x - centre, rng) for _ in range(-(-bits // size))]
    return Codes(centre, np.hstack(turns)[:, :bits])


class _Index:
    """The codes of one block, with a table of rows for each value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        n, self.parts = codes.shape
        self.order = np.argsort(codes, axis=0, kind="stable").T.astype(np.int32).ravel()
        counts = np.stack([np.bincount(codes[:, j], minlength=256) for j in range(self.parts)])
        self.counts = counts.ravel()
        self.starts = (np.cumsum(counts, axis=1) - counts + n * np.arange(self.parts)[:, None]).ravel()

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs in radius bits at most.

        With m parts and radius = m * t + a, one of the first a + 1 parts
        differs in t bits at most, or one of the others in t - 1.
        """
        t, a = divmod(radius, self.parts)
        reach = np.where(np.arange(self.parts) <= a, t, t - 1)
        tables = np.flatnonzero((_BITS[code] <= reach[:, None]).ravel())
        counts = self.counts[tables]
        into = np.repeat(self.starts[tables] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        met = np.zeros(len(self.codes), bool)
        met[self.order[into]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int32) <= radius]


def _nearest(queries: pd.DataFrame, index: pd.DataFrame, codes: Codes, k: int, radius: int) -> pd.DataFrame:
    q, x = (np.stack(f["v"].to_list()).astype(float) for f in (queries, index))
    ids, q_ids = index["id"].to_numpy(), queries["id"].to_numpy()
    table, out = _Index(codes.encode(x)), []
    for q_id, vector, code in zip(q_ids, q, codes.encode(q)):
        wide = radius
        while True:
            rows = table.within(code, wide)
            others = rows[ids[rows] != q_id]
            if len(others) >= k or wide >= 8 * table.parts:
                break
            wide += table.parts
        scores = np.einsum("ij,j->i", x[others], vector)
        best = np.lexsort((ids[others], -scores))[:k]
        out.append(pd.DataFrame({"query_id": q_id, "id": ids[others][best], "score": scores[best]}))
    return pd.concat(out)


def _reach(queries: DataFrame, vectors: DataFrame, codes: Codes, k: int, recall: float) -> int:
    """The radius within which a few queries have this share of their true neighbours, compared with all vectors."""
    probes = queries.orderBy(F.xxhash64("id"), "id").limit(PROBES).select("id", "v").toPandas()
    if probes.empty:
        return 0
    q = np.stack(probes["v"].to_list()).astype(float)
    shared = vectors.sparkSession.sparkContext.broadcast((codes, probes["id"].to_numpy(), q))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, ids, q = shared.value
        of_query, best = codes.encode(q), [np.empty((0, 2)) for _ in ids]
        for batch in batches:
            x = np.stack(batch["v"].to_list()).astype(float)
            scores, coded = x @ q.T, codes.encode(x)
            scores[batch["id"].to_numpy()[:, None] == ids] = -np.inf
            for i, column in enumerate(scores.T):
                top = np.argsort(-column)[:k]
                apart = np.bitwise_count(coded[top] ^ of_query[i]).sum(axis=1)
                found = np.vstack([best[i], np.column_stack([column[top], apart])])
                best[i] = found[np.argsort(-found[:, 0])[:k]]
        yield pd.concat([pd.DataFrame({"probe": i, "score": b[:, 0], "apart": b[:, 1]}) for i, b in enumerate(best)])

    compared = vectors.select("id", "v").mapInPandas(compare, "probe long, score double, apart double")
    nearest = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score")))
    apart = compared.where("score > double('-infinity')").withColumn("rank", nearest).where(F.col("rank") <= k).toPandas()["apart"]
    return 0 if apart.empty else int(np.quantile(apart, recall, method="higher"))


def search(
    queries: DataFrame, vectors: DataFrame, codes: Codes | None, id: str, vector: str, k: int, recall: float = 0.97
) -> DataFrame:
    """The k nearest vectors found for each query, by inner product: (query_id, rank, id, score).

    A query itself is no candidate: rows with its id are left out.  Every block
    of the index is searched within the radius that gave PROBES of the queries
    this recall, and farther where that finds fewer than k.  Ties go to the smaller id.  Vectors
    that are not usable, or of another length than the codes, take no part;
    equal rows count each.  Without codes the result is empty.
    """
    spark = vectors.sparkSession
    if codes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id} long, score double")
    shared, size = spark.sparkContext.broadcast(codes), len(codes.centre)

    def blocks(rows: DataFrame, length: int) -> tuple[DataFrame, int]:
        fit = rows.where(usable(F.col(vector)) & (F.size(vector) == size) & F.col(id).isNotNull())
        chosen = fit.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("v"))
        n = max(1, -(-chosen.count() // length))
        return chosen.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(n))), n

    (q, q_blocks), (x, x_blocks) = blocks(queries, QUERY_BLOCK), blocks(vectors, INDEX_BLOCK)
    radius = _reach(q, x, codes, k, recall)

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    q = q.withColumnRenamed("block", "q_block").withColumn("x_block", all_of(x_blocks))
    x = x.withColumnRenamed("block", "x_block").withColumn("q_block", all_of(q_blocks))

    def nearest(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return _nearest(a, b, shared.value, k, radius)

    pairs = q.groupBy("q_block", "x_block").cogroup(x.groupBy("q_block", "x_block"))
    found = pairs.applyInPandas(nearest, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
