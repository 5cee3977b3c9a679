"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within a few bits of each other agree, up to fewer bits, in one of three
segments. Each fingerprint is therefore stored under its segments and looks up the small
Hamming balls around them; the whole distance is then verified. Where very many different
fingerprints share a segment, comparing them all would grow with the square of their number.
Those fingerprints meet at the points halfway between them instead: two are within
``2 r`` bits exactly if the balls of radius ``r`` around them share a point.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.components import connected_components
from hammerprice.session import ensure_checkpoint_dir

BITS = 64
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SEED = 42
_ROW = (np.arange(8) * 256).astype(np.uint16)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of the text's word shingles, as a signed 64-bit number; 0 without words.

    Words stand between ASCII white space and have A-Z in lower case. A text with fewer words
    than a shingle is one shingle. A bit is set if over half the shingle hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())])
    # Count how often each byte value stands in each of the 8 places, then the bits of these values.
    places = (np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _ROW).ravel()
    ones = np.bincount(places, minlength=8 * 256).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def ball(width: int, radius: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``radius`` of them set."""
    return [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(width), k)]


def segment_key(segment: int, value: Column) -> Column:
    """The value of one segment of a fingerprint, marked with the number of the segment."""
    start, width = SEGMENTS[segment]
    return F.shiftrightunsigned(value, start).bitwiseAND((1 << width) - 1).bitwiseOR(F.lit(segment << 60))


def ball_keys(segment: int, radius: int) -> Column:
    """The keys within ``radius`` bits of one segment of ``fp`` that the fingerprint looks up.

    Of two segments that differ, only the one with a 0 in the lowest differing bit does so.
    """
    key = segment_key(segment, F.col("fp"))
    masks = F.lit(np.array(ball(SEGMENTS[segment][1], radius), dtype=np.int64))
    looks = F.filter(masks, lambda m: key.bitwiseAND(m).bitwiseAND(-m) == 0)
    return F.transform(looks, lambda m: key.bitwiseXOR(m))


def links(prints: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """(a, b): links between different fingerprints of ``fp`` that connect all within ``max_bits`` bits.

    Segments shared by more than ``crowd`` fingerprints are handled by midpoints. Every link
    returned is within ``max_bits``, and fingerprints within it are linked, directly or through others.
    """
    # Radii that add up to the allowed distance: if every segment differed by more, the whole would.
    spare = max_bits + 1
    radii = [spare // len(SEGMENTS) + (i < spare % len(SEGMENTS)) - 1 for i in range(len(SEGMENTS))]
    used = [i for i, radius in enumerate(radii) if radius >= 0]
    table = prints.select("fp", F.explode(F.array(*[segment_key(i, F.col("fp")) for i in used])).alias("key"))
    probes = None
    for i in used:
        part = prints.select("fp", F.explode(ball_keys(i, radii[i])).alias("key"))
        probes = part if probes is None else probes.unionByName(part)
    crowded = table.groupBy("key").count().filter(F.col("count") > crowd).select("key")
    a, b = F.col("a"), F.col("b")
    close = F.bit_count(a.bitwiseXOR(b)) <= max_bits
    direct = (probes.withColumnRenamed("fp", "a")
              .join(table.join(crowded, "key", "left_anti").withColumnRenamed("fp", "b"), "key")
              .filter((a != b) & close).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))
    members = probes.unionByName(table).join(crowded, "key", "left_semi").select("fp").distinct()
    return direct.unionByName(midpoint_links(members, max_bits)).distinct()


def midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a point halfway, each to the smallest at that point.

    For an odd distance one of the two stands a bit nearer to the point than the other.
    """
    outer, inner = (max_bits + 1) // 2, max_bits // 2
    masks = F.lit(np.array(ball(BITS - 1, outer) + [m - (1 << 63) for m in ball(BITS - 1, outer - 1)]
                           if outer else [0], dtype=np.int64))
    points = (prints.select("fp", F.explode(masks).alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"), (F.bit_count("mask") <= inner).alias("near")))
    centres = (points.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("centre"), F.count("*").alias("n"))
               .filter("n > 1 and centre is not null"))
    return (points.join(centres, "point").filter("fp != centre")
            .select(F.least("fp", "centre").alias("a"), F.greatest("fp", "centre").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, crowd: int = 1_000) -> DataFrame:
    """(doc_id, row_key, fp, component_id, kept): the group of near copies that each document is in.

    Documents are in one group if a chain of fingerprints, each within ``max_bits`` bits of the
    next, joins them. ``component_id`` is the smallest doc_id of the group, and ``kept`` is true for
    the rows of the one document that stands for it. ``row_key`` tells rows with equal or null ids
    but different texts apart; repeated rows share it. Null and blank texts have fingerprint 0,
    which is linked like any other. Other columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", row_key().alias("row_key"), fingerprints(F.col("text"), shingle_words).alias("fp")).checkpoint()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id"), F.min(first).alias("first")).checkpoint()
    groups = connected_components(links(prints.select("fp"), max_bits, crowd))
    rooted = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    found = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    of_print = rooted.select("fp", "root").join(found, "root").select("fp", "component_id", "first")
    return (rows.join(of_print, "fp")
            .select("doc_id", "row_key", "fp", "component_id", (F.col("row_key") == F.col("first.row_key")).alias("kept")))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")
