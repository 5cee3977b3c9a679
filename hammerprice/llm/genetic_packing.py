"""Best-fit packing of token sequences, improved by a grouping genetic algorithm on islands.

The pieces of all documents are dealt to blocks of bounded size. Several islands pack each block,
from different beginnings. An individual is a whole packing, and its genes are the bins. Crossover puts the
best filled bins of one parent into the other, removes the bins that hold any of their pieces a second time,
and best-fits the pieces this displaces. After each epoch the best packing of every island migrates to the next one. A
block is done when it needs no more bins than its lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import scratch_name
from hammerprice.llm.packing import shared_tokenizer
from hammerprice.session import ensure_checkpoint_dir

_FLUSH_BYTES = 16 << 20


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, longest: int = 2048) -> DataFrame:
    """The token ids of every document: doc_id, piece, start, length, ids.

    ``end_id`` closes every document, so null and empty texts have one token. Only documents of more than ``longest`` tokens
    are cut. ``ids`` holds little-endian unsigned 32-bit numbers. Repeated rows are kept, and other columns ignored.
    ``tokenizer_path`` must be readable on every executor.
    """
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for i, a in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[a:a + 4 * longest]
                    rows.append((doc_id, i, a // 4, len(part) // 4, part))
                held += len(ids)
                if held > _FLUSH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class Bins:
    """Packings of one block of pieces, whose ``sizes`` are given from the largest to the smallest."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes.astype(np.int64), capacity
        # No two pieces of more than half a bin share one, and none of them takes a piece that is larger than its room.
        bounds = [-(-int(self.sizes.sum()) // capacity)]
        for least in np.unique(self.sizes[self.sizes <= capacity // 2]):
            alone = self.sizes > capacity - least
            large = (self.sizes > capacity // 2) & ~alone
            small = (self.sizes >= least) & (self.sizes <= capacity // 2)
            over = int(self.sizes[small].sum()) - (int(large.sum()) * capacity - int(self.sizes[large].sum()))
            bounds.append(int(alone.sum()) + int(large.sum()) + max(0, -(-over // capacity)))
        self.fewest = max([*bounds, int((self.sizes > capacity // 2).sum())])

    def best_fit(self, bins: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Put the pieces of ``order`` one after the other into the bin that they fill best; the others keep their bins."""
        placed = np.ones(len(bins), bool)
        placed[order] = False
        numbers, packed = np.unique(bins[placed], return_inverse=True)
        bins = bins.copy()
        bins[placed] = packed
        room = (self.capacity - np.bincount(packed, self.sizes[placed], len(numbers))).astype(np.int64).tolist()
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        for i, free in enumerate(room):
            by_room[free].append(i)
        some = sum(1 << free for free, held in enumerate(by_room) if held)  # bit r is set if a bin has room for r more
        found = []
        for size in self.sizes[order].tolist():
            fitting = some >> size
            if fitting:
                free = size + (fitting & -fitting).bit_length() - 1
                own = by_room[free].pop()
                if not by_room[free]:
                    some ^= 1 << free
            else:
                free, own = self.capacity, len(room)
                room.append(free)
            found.append(own)
            free -= size
            by_room[free].append(own)
            some |= 1 << free
        bins[order] = found
        return bins

    def filled(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self.sizes)

    def fitness(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer bins are better, and of equally many those that are filled less evenly."""
        filled = self.filled(bins)
        return -len(filled), float(np.square(filled / self.capacity).sum())

    def crossover(self, giver: np.ndarray, taker: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """The taker's packing with some of the giver's best filled bins."""
        filled = self.filled(giver)
        chosen = (filled >= np.median(filled)) & (random.random(len(filled)) < random.uniform(0.05, 0.5))
        given = chosen[giver]
        broken = np.zeros(taker.max() + 1, bool)
        broken[taker[given]] = True
        # The worst filled bins and a few others are opened as well, so that displaced pieces find new company.
        own = self.filled(taker)
        broken[np.argsort(own)[:1 + len(own) // 50]] = True
        broken |= random.random(len(broken)) < random.uniform(0, 0.4)
        child = np.where(given, taker.max() + 1 + giver, taker)
        displaced = np.flatnonzero(broken[taker] & ~given)
        return self.best_fit(child, displaced[self.roughly_largest_first(displaced, random)])

    def roughly_largest_first(self, pieces: np.ndarray, random: np.random.Generator) -> np.ndarray:
        shrunk = 1 - random.uniform(0, random.uniform(0, 0.2), len(pieces))
        return np.argsort(-self.sizes[pieces] * shrunk, kind="stable")

    def evolve(self, elites: list[np.ndarray], seed: int, generations: int, population: int = 4) -> np.ndarray:
        """The best packing after some generations that begin with ``elites`` and random packings."""
        random = np.random.default_rng(seed)
        packings = list(elites)
        everything, nothing = np.arange(len(self.sizes)), np.zeros(len(self.sizes), np.int64)
        while len(packings) < population:
            order = self.roughly_largest_first(everything, random) if packings else everything
            packings.append(self.best_fit(nothing, order))
            if packings[-1].max() + 1 <= self.fewest:
                return packings[-1]
        packings.sort(key=self.fitness, reverse=True)
        for _ in range(generations):
            if packings[0].max() + 1 <= self.fewest:
                break
            giver, taker = random.choice(population, 2, replace=False)
            child = self.crossover(packings[giver], packings[taker], random)
            if self.fitness(child) not in map(self.fitness, packings):  # equals would soon fill the population
                packings.append(child)
                packings.sort(key=self.fitness, reverse=True)
                packings.pop()
        return packings[0]


def pack(pieces: DataFrame, capacity: int = 2048, block: int = 16_384, islands: int = 3, epochs: int = 3,
         generations: int = 12) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset, packed in few sequences of ``capacity`` tokens at most.

    ``length`` gives each piece's tokens, from 1 to ``capacity``; other columns are carried along. Pieces in a sequence follow
    each other without gaps from offset 0. Repeated rows are packed each on its own. About ``block`` pieces
    are packed together, by each of the ``islands``. Rows that are already called sequence_id or offset are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row = scratch_name(pieces, "row")
    pieces = pieces.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    open_pieces = pieces.filter(F.col("length") < capacity).select(F.col(row).alias("row"), F.col("length").cast("int").alias("size"))
    n_blocks = max(1, -(-open_pieces.count() // block))
    blocks = (open_pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("size", "row")), asc=False).alias("held"))
              .select("block", F.col("held.size").alias("sizes"), F.col("held.row").alias("rows")).checkpoint())

    def evolved(epoch: int) -> Column:
        @F.pandas_udf("bins array<int>, n int, done boolean")
        def of(sizes: pd.Series, island: pd.Series, own: pd.Series, guest: pd.Series, done: pd.Series) -> pd.DataFrame:
            found = []
            for held, number, *elites, finished in zip(sizes, island, own, guest, done):
                elites = [np.asarray(e, np.int64) for e in elites if e is not None]
                if finished:
                    best = elites[0]
                else:
                    bins = Bins(np.asarray(held), capacity)
                    best = bins.evolve(elites, 1_000 * epoch + number, generations)
                    finished = best.max() + 1 <= bins.fewest
                found.append((best, best.max() + 1, finished))
            return pd.DataFrame(found, columns=["bins", "n", "done"])

        return of("sizes", "island", "own", "guest", "done")

    places = blocks.select("block", "sizes", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    nobody = F.lit(None).cast("array<int>")
    state = places.withColumns({"own": nobody, "guest": nobody, "done": F.lit(False)})
    for epoch in range(epochs):
        best = (state.repartition("block", "island").select("block", "island", evolved(epoch).alias("found"))
                .select("block", "island", "found.*").checkpoint())
        if epoch == epochs - 1 or not best.filter(~F.col("done")).take(1):
            break
        solved = best.groupBy("block").agg(F.max("done").alias("solved"))
        travelling = best.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("bins").alias("guest"))
        state = (places.join(best.select("block", "island", F.col("bins").alias("own")), ["block", "island"])
                 .join(travelling, ["block", "island"]).join(solved, "block").withColumnRenamed("solved", "done"))

    offsets = F.pandas_udf(bin_offsets, "array<long>")
    winners = best.groupBy("block").agg(F.min_by("bins", F.struct("n", "island")).alias("bins"))
    placed = (blocks.join(winners, "block")
              .select("block", F.explode(F.arrays_zip("rows", "sizes", "bins", offsets("sizes", "bins").alias("offset"))).alias("p"))
              .select(F.col("p.rows").alias(row), (F.col("block") * (1 << 20) + F.col("p.bins")).alias("sequence_id"), "p.offset"))
    full = F.col("length") >= capacity
    return (pieces.filter(~full).join(placed, row).drop(row)
            .unionByName(pieces.filter(full).withColumns({"sequence_id": -1 - F.col(row), "offset": F.lit(0).cast("long")}).drop(row)))


def bin_offsets(sizes: pd.Series, bins: pd.Series) -> pd.Series:
    """Where each piece begins in its bin, if pieces follow each other in the given order."""
    found = []
    for held, own in zip(sizes, bins):
        held, own = np.asarray(held, np.int64), np.asarray(own)
        order = np.argsort(own, kind="stable")
        before = np.cumsum(held[order]) - held[order]
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        result = np.empty(len(held), np.int64)
        result[order] = before - np.repeat(before[first], np.diff(np.append(first, len(held))))
        found.append(result)
    return pd.Series(found)
