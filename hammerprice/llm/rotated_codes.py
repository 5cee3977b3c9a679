"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are centred, rotated at random, and kept as the signs of their components with two
correction scalars: the length, and how well the signs point along the vector. Inner products with a
query are estimated from the signs. The rotation bounds the error of the estimate, so only
vectors whose lower bound reaches the nearest ones found are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.llm.common import bounded_sample

CODES = "vec_id long, embedding array<float>, code binary, length double, fit double"
_CELLS = 1 << 21  # of one block of estimates


@dataclass
class Rotation:
    centre: np.ndarray
    matrix: np.ndarray

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.matrix


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero, or hold a null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.select("vec_id", "embedding").filter(finite & F.exists("embedding", lambda x: x != 0))


def fit(vectors: DataFrame, most_rows: int = 10_000, seed: int = 0) -> Rotation | None:
    """A random rotation about the mean of a sample of about ``most_rows`` vectors; None if there are none."""
    rows = bounded_sample(vectors, F.col("vec_id"), most_rows).toPandas()["embedding"]
    if not len(rows):
        return None
    width = rows.map(len).mode()[0]
    centre = np.stack([v for v in rows if len(v) == width]).mean(0, dtype=np.float64)
    return Rotation(centre, np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0])


def encode(vectors: DataFrame, rotation: Rotation) -> DataFrame:
    """The index: every vector with its packed signs, its length from the centre, and the fit of the signs.

    Vectors of another width than the centre's take no part.
    """
    width = len(rotation.centre)

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                turned = rotation.turn(np.stack(batch["embedding"]).astype(np.float64))
                length = np.linalg.norm(turned, axis=1)
                fit = np.abs(turned).sum(1) / (np.maximum(length, 1e-300) * np.sqrt(width))
                yield batch.assign(code=[row.tobytes() for row in np.packbits(turned > 0, axis=1)], length=length,
                                   fit=np.where(length > 0, fit, 1.0))

    return vectors.filter(F.size("embedding") == width).select("vec_id", "embedding").mapInPandas(codes, CODES)


def nearest(index: DataFrame, queries: DataFrame, rotation: Rotation, k: int = 10, spread: float = 3.0,
            queries_per_pass: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each query but itself, by distance.

    Ties go to the smaller vec_id. ``spread`` is the width of the error bounds; at 3 a bound fails
    about once in a thousand. Queries are sent to the index in blocks of about
    ``queries_per_pass``, which bounds what is broadcast.
    """
    width = len(rotation.centre)
    queries = queries.filter(F.size("embedding") == width).dropDuplicates(["vec_id"])
    n_blocks = max(1, ceil(queries.count() / queries_per_pass))
    found = None
    for i in range(n_blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).toPandas()
        part = _search(index, block, rotation, k, spread)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(index: DataFrame, block: pd.DataFrame, rotation: Rotation, k: int, spread: float) -> DataFrame:
    """The ``k`` nearest of each query in the block among the vectors of each task."""
    ids = block["vec_id"].to_numpy(np.int64)
    width = len(rotation.centre)
    exact = np.stack(block["embedding"]).astype(np.float64) if len(block) else np.zeros((0, width))
    shared = index.sparkSession.sparkContext.broadcast((ids, exact))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, exact = shared.value
        turned = rotation.turn(exact)
        lengths = np.linalg.norm(turned, axis=1)
        best = pd.DataFrame({"q": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        reach = np.full(len(ids), np.inf)  # squared distance of the k-th nearest so far
        rows = max(k, _CELLS // max(1, len(ids)))
        for whole in batches:
            for at in range(0, len(whole) if len(ids) else 0, rows):
                part = whole.iloc[at:at + rows]
                own = part["vec_id"].to_numpy(np.int64)
                signs = np.unpackbits(np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1), axis=1, count=width)
                length, fit = part["length"].to_numpy()[:, None], part["fit"].to_numpy()[:, None]
                inner = (2.0 * signs - 1) @ turned.T / (np.sqrt(width) * fit)
                squared = length ** 2 + lengths ** 2 - 2 * length * inner
                error = 2 * length * lengths * spread * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(width - 1, 1)) / fit
                upper = np.where(own[:, None] == ids, np.inf, squared + error)
                if len(part) >= k:
                    reach = np.minimum(reach, np.partition(upper, k - 1, axis=0)[k - 1])
                row, q = np.nonzero((squared - error <= reach * (1 + 1e-9)) & (own[:, None] != ids))
                vectors = np.stack(part["embedding"]).astype(np.float64)
                score = np.concatenate([np.sqrt(((vectors[row[i:i + 50_000]] - exact[q[i:i + 50_000]]) ** 2).sum(1))
                                        for i in range(0, len(row), 50_000)] or [np.zeros(0)])
                best = pd.concat([best, pd.DataFrame({"q": q, "vec_id": own[row], "score": score})]).sort_values(["q", "score", "vec_id"])
                best = best[best.groupby("q").cumcount() < k]
                full = best[best.groupby("q").cumcount() == k - 1]
                reach[full["q"]] = np.minimum(reach[full["q"]], full["score"] ** 2)
        yield pd.DataFrame({"query_id": ids[best["q"]], "vec_id": best["vec_id"], "score": best["score"]})

    return index.mapInPandas(search, "query_id long, vec_id long, score double")
