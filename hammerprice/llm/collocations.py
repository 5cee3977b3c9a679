"""Phrases whose words stand together more often than their own frequencies explain.

Phrases are counted level by level, as Apriori does: a phrase can only be frequent if all its parts are.
Texts become arrays of word numbers. For each length, positions whose shorter phrases are frequent
are dealt to hash buckets, and a phrase is a candidate only if its whole bucket is frequent. So
the many rare phrases are never listed. The tasks count the candidates of their own texts, and the counts meet in
slices of neighbouring buckets. So no task ever holds all candidates. Tasks only look up which pairs are frequent:
in a double-array trie of bounded size or, if there are more pairs, in a bitmap of their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.operators.windows import top_k_per_group
from hammerprice.session import ensure_checkpoint_dir

UNKNOWN_LANGUAGE = "und"
_SPACE, _BREAK = 32, 10
#: Lower-cases A-Z, makes tabs spaces, and makes every character that ends a piece a line feed.
_PLAIN = bytes(_BREAK if b in b".,;:!?\n\x0b\x0c\r" else _SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK_BYTES = 16 << 20
_BLOCK_IDS = 1 << 21
_SLICES = 1 << 10
_MIX = np.uint64(0x9E3779B97F4A7C15)


# Number arrays as bytes

def squeezed(numbers: np.ndarray) -> bytes:
    """Little-endian 32-bit numbers, compressed with all lowest bytes first."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueezed(data: pa.Scalar) -> np.ndarray:
    data = data.as_buffer()
    n = int.from_bytes(data[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1)


# Texts as arrays of words

def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and whether each one is the first of its piece."""
    data = np.frombuffer(b"\n".join(texts).translate(_PLAIN), np.uint8)
    inside = (data != _SPACE) & (data != _BREAK)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    breaks = np.searchsorted(np.flatnonzero(data == _BREAK), starts)
    return words, np.diff(breaks, prepend=-1) > 0


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, texts) with a bounded number of bytes, unless a single text is longer."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            held.setdefault(lang.as_py(), []).append(data)
            size += len(data) + 1
            if size > _BLOCK_BYTES:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) of every different word of ``texts`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in text_blocks(batches):
            found = split_words(block)[0].value_counts()
            words = found.field(0).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(words)), words.cast(pa.string()),
                                              found.field(1)], ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with the numbers from 1 without gaps as column ``name``."""
    ensure_checkpoint_dir(df.sparkSession)
    row = F.monotonically_increasing_id()
    df = df.withColumn("_row", row).checkpoint()
    part, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = df.groupBy(part.alias("_part")).count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return (df.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + place + 1).drop("_row", "_part", "_before"))


def encoded(texts: DataFrame, vocabulary: list[Broadcast]) -> DataFrame:
    """Word numbers of all texts, squeezed; 0 for unlisted words and between pieces."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in text_blocks(batches):
            words, first = split_words(block)
            known = words.dictionary_encode()
            numbers = np.zeros(len(known.dictionary) + 1, np.int32)
            for part in vocabulary:
                if lang in part.value:
                    listed, ids = part.value[lang]
                    at = pc.index_in(listed, known.dictionary)  # the block has fewer words to hash than the vocabulary
                    numbers[at.drop_null().to_numpy()] = ids[at.is_valid().to_numpy(zero_copy_only=False)]
            own = numbers[known.indices.to_numpy()] if len(words) else numbers[:0]
            ids = np.insert(own, np.flatnonzero(first), 0)
            ids = ids[(ids > 0) | (np.append(ids[1:], 0) > 0)]  # one 0 between two known runs is enough
            yield pa.RecordBatch.from_arrays([pa.array([squeezed(ids)], pa.binary())], ["ids"])

    return texts.mapInArrow(encode, "ids binary")


def vocabulary_parts(spark: SparkSession, words: DataFrame, n_words: int, most: int) -> list[Broadcast]:
    """The numbered words by language, in broadcasts of about ``most`` words each."""
    def part(rows: DataFrame) -> Broadcast:
        table = rows.select("lang", "word", "id").toArrow()
        langs = table["lang"].to_numpy()
        found = {}
        for lang in set(langs):
            own = table.filter(pa.array(langs == lang))
            found[lang] = own["word"].combine_chunks().cast(pa.binary()).cast(pa.large_binary()), own["id"].to_numpy().astype(np.int32)
        return spark.sparkContext.broadcast(found)

    return [part(words.filter(F.col("id").between(a + 1, a + most))) for a in range(0, n_words, most)]


# Double-array tries

class PhraseTrie:
    """A double-array trie of phrases of equal length, written as rows of positive word numbers.

    A word number is read as two digits, so no state has more than ``radix`` followers. From state ``s`` the digit ``d`` leads to
    the state ``t = base[s] + d``, if ``check[t]`` is ``s``. Reading starts in state 0.
    """

    def __init__(self, phrases: np.ndarray):
        phrases = np.unique(phrases, axis=0)
        self.length = phrases.shape[1]
        self.radix = int(np.sqrt(phrases.max(initial=0))) + 1
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        states = np.zeros(len(phrases), np.int64)
        for word in phrases.T.astype(np.int64):
            for digits in divmod(word, self.radix):
                states = self._add(states, digits)

    def _grow(self, room: int) -> int:
        start = len(self.check)
        self.check = np.concatenate([self.check, np.full(room, -1, np.int32)])
        self.base = np.concatenate([self.base, np.zeros(room, np.int32)])
        return start

    def _add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Add the edges (parent, digit), given in order of the phrases, and return the state that each leads to.

        Every parent needs a base that leads to free places only. Bases are drawn at random, for all parents with about as
        many followers at once, those with the most first. Parents that find no room move behind the array's end.
        """
        edges, of_row = np.unique(parents * self.radix + digits, return_inverse=True)
        parents, digits = np.divmod(edges, self.radix)
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(begins, len(parents)))
        room = 2 * len(parents) + self.radix
        start = self._grow(room)
        random = np.random.default_rng(1)
        for size in range(int(sizes.max(initial=0)).bit_length(), 0, -1):
            waiting = np.flatnonzero(sizes >> size - 1 == 1)
            draws = 0
            while len(waiting):
                n = sizes[waiting]
                owner = np.repeat(np.arange(len(waiting)), n)
                edge = np.arange(n.sum()) + np.repeat(begins[waiting] - np.cumsum(n) + n, n)
                lowest = digits[begins[waiting]]
                span = digits[begins[waiting] + n - 1] - lowest + 1
                if size > 2 and draws == 16:
                    base = self._grow(int(span.sum())) + np.cumsum(span) - span - lowest
                else:
                    base = start + (random.random(len(waiting)) * (room - span + 1)).astype(np.int64) - lowest
                draws += 1
                places = base[owner] + digits[edge]
                taken = self.check[places] >= 0
                order = np.argsort(places, kind="stable")
                taken[order[1:]] |= np.diff(places[order]) == 0
                placed = np.ones(len(waiting), bool)
                placed[owner[taken]] = False
                good = placed[owner]
                self.check[places[good]] = parents[edge[good]]
                self.base[parents[begins[waiting[placed]]]] = base[placed]
                waiting = waiting[~placed]
        return (self.base[parents] + digits)[of_row]

    def accepting(self, ids: np.ndarray) -> np.ndarray:
        """For each position the state that the phrase starting there leads to, or -1."""
        n = max(0, len(ids) - self.length + 1)
        at = np.flatnonzero(ids[:n])
        states = np.zeros(len(at), np.int32)
        for step in range(self.length):
            for digit in (np.floor_divide, np.remainder):
                after = self.base[states] + digit(ids[at + step], self.radix)
                after[(after < 0) | (after >= len(self.check))] = 0
                known = self.check[after] == states
                at, states = at[known], after[known]
        found = np.full(n, -1, np.int32)
        found[at] = states
        return found

    def phrases(self, states: np.ndarray) -> np.ndarray:
        """The word numbers that lead to the given accepting states."""
        words = []
        for _ in range(self.length):
            before = self.check[states]
            low, states = states - self.base[before], before
            before = self.check[states]
            high, states = states - self.base[before], before
            words.append(high * self.radix + low)
        return np.stack(words[::-1], axis=1)


# Counting

def id_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word numbers of a task in large blocks."""
    held, size = [], 0
    for batch in batches:
        for ids in batch.column(0):
            held.append(unsqueezed(ids))
            size += len(held[-1])
            if size > _BLOCK_IDS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def promising(ids: np.ndarray, length: int, shorter: Broadcast | None) -> np.ndarray:
    """Starts of the phrases of ``length`` words whose parts may be frequent; ``shorter`` knows those one word shorter."""
    if length == 2:
        frequent = ids > 0
    elif isinstance(shorter.value, PhraseTrie):
        frequent = shorter.value.accepting(ids) >= 0
    else:
        at = promising(ids, 2, None)
        frequent = np.zeros(max(0, len(ids) - 1), bool)
        frequent[at] = marked(shorter.value, buckets_of(ids, at, 2, (8 * len(shorter.value)).bit_length() - 1))
    return np.flatnonzero(frequent[:-1] & frequent[1:])


def marked(bitmap: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return bitmap[buckets >> 3] >> (7 - (buckets & 7)) & 1 > 0


def buckets_of(ids: np.ndarray, at: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The hash bucket of each phrase of ``length`` words starting ``at``."""
    mixed = np.zeros(len(at), np.uint64)
    for step in range(length):
        mixed = (mixed ^ ids[at + step].astype(np.uint64)) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def sliced_counts(places: np.ndarray, counts: np.ndarray, width: int) -> pa.RecordBatch:
    """Counts at rising places as one row for each slice of ``width`` places, squeezed."""
    slices, starts = np.unique(places // width, return_index=True)
    ends = [*starts[1:], len(places)]
    return pa.RecordBatch.from_arrays(
        [pa.array(slices, pa.int64()), pa.array([squeezed(np.diff(places[a:b] % width, prepend=0)) for a, b in zip(starts, ends)], pa.binary()),
         pa.array([squeezed(counts[a:b]) for a, b in zip(starts, ends)], pa.binary())], ["slice", "steps", "counts"])


def slice_sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(slice, count at each of its places), summed over rows of :func:`sliced_counts` that come in order of their slice."""
    current, total = None, np.zeros(width, np.int64)
    for batch in batches:
        for key, steps, counts in zip(*(batch.column(i) for i in range(3))):
            if key.as_py() != current:
                if current is not None:
                    yield current, total
                current = key.as_py()
                total[:] = 0
            total[np.cumsum(unsqueezed(steps))] += unsqueezed(counts)
    if current is not None:
        yield current, total


def full_buckets(rows: DataFrame, count: Callable, least: int, bits: int) -> Broadcast:
    """One bit for each hash bucket: whether the rows of :func:`sliced_counts` that ``count`` makes add up to ``least`` there."""
    width = (1 << bits) // _SLICES

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, total in slice_sums(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())],
                                             ["slice", "full"])

    found = (rows.mapInArrow(count, "slice long, steps binary, counts binary").repartition("slice").sortWithinPartitions("slice")
             .mapInArrow(finish, "slice long, full binary").toArrow())
    bitmap = np.zeros((_SLICES, width // 8), np.uint8)
    for key, full in zip(found["slice"], found["full"]):
        bitmap[key.as_py()] = np.frombuffer(full.as_buffer(), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def frequent_buckets(ids: DataFrame, length: int, shorter: Broadcast | None, least: int, bits: int) -> Broadcast:
    """One bit for each hash bucket: whether its phrases occur ``least`` times or more, taken together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in id_arrays(batches):
            found, n = np.unique(buckets_of(words, promising(words, length, shorter), length, bits), return_counts=True)
            yield sliced_counts(found, np.minimum(n, least), (1 << bits) // _SLICES)

    return full_buckets(ids, count, least, bits)


def known_pairs(pairs: DataFrame, bits: int, most_in_trie: int) -> Broadcast:
    """What :func:`promising` needs to find the ``pairs`` (w1, w2): a trie of up to ``most_in_trie``, or else their hash buckets."""
    if pairs.count() <= most_in_trie:
        columns = pairs.select("w1", "w2").toArrow().columns
        return pairs.sparkSession.sparkContext.broadcast(PhraseTrie(np.stack([c.to_numpy() for c in columns], axis=1)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.stack([c.to_numpy() for c in batch.columns], axis=1).reshape(-1)
            found = np.unique(buckets_of(words, np.arange(0, len(words), 2), 2, bits))
            yield sliced_counts(found, np.ones(len(found), np.int32), (1 << bits) // _SLICES)

    return full_buckets(pairs.select("w1", "w2"), mark, 1, bits)


def summed_phrases(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``phrases``, in order, and the sum of each one's ``counts``."""
    order = np.lexsort(phrases[::-1])
    phrases = phrases[:, order]
    starts = np.flatnonzero(np.append(True, (np.diff(phrases) != 0).any(axis=0))[:len(order)])
    return phrases[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def frequent_phrases(ids: DataFrame, length: int, shorter: Broadcast | None, least: int, bits: int) -> DataFrame:
    """(w1, w2, ..., f) of all phrases of ``length`` words that occur ``least`` times or more.

    Only phrases in frequent buckets are counted. Their counts travel squeezed, in slices of neighbouring buckets.
    """
    columns = [f"w{i}" for i in range(1, length + 1)]
    buckets = frequent_buckets(ids, length, shorter, least, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in id_arrays(batches):
            at = promising(words, length, shorter)
            own = buckets_of(words, at, length, bits)
            kept = marked(buckets.value, own)
            at, part = at[kept], (own[kept] // ((1 << bits) // _SLICES)).astype(np.int32)
            found, n = summed_phrases(np.stack([part, *(words[at + step] for step in range(length))]), np.ones(len(at), np.int64))
            slices, starts = np.unique(found[0], return_index=True)
            spans = list(zip(starts, [*starts[1:], len(n)]))
            phrases = [squeezed(np.concatenate([np.diff(found[1, a:b], prepend=0), found[2:, a:b].reshape(-1)])) for a, b in spans]
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array(phrases, pa.binary()),
                                              pa.array([squeezed(n[a:b]) for a, b in spans], pa.binary())], ["slice", "phrases", "counts"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, waiting = None, [], 0

        def total() -> tuple[np.ndarray, np.ndarray]:
            return summed_phrases(np.concatenate([p for p, _ in held], axis=1), np.concatenate([n for _, n in held]))

        def rows() -> pa.RecordBatch:
            phrases, n = total()
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in phrases[:, n >= least]), pa.array(n[n >= least])],
                                              [*columns, "f"])

        for batch in batches:
            for key, data, counts in zip(*(batch.column(i) for i in range(3))):
                if key.as_py() != current:
                    if held:
                        yield rows()
                    current, held, waiting = key.as_py(), [], 0
                phrases = unsqueezed(data).reshape(length, -1)
                phrases = np.concatenate([np.cumsum(phrases[:1], axis=1, dtype=np.int32), phrases[1:]])
                held.append((phrases, unsqueezed(counts).astype(np.int64)))
                waiting += phrases.shape[1]
                if waiting > max(_BLOCK_IDS, held[0][0].shape[1]):
                    held, waiting = [total()], 0
        if held:
            yield rows()

    return (ids.mapInArrow(count, "slice long, phrases binary, counts binary").repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(unite, ", ".join(f"{c} int" for c in columns) + ", f long").checkpoint())


def score(a: Column, l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exact for counts below 10^13."""
    a, l, r = (c.cast("decimal(13,0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, most: int = 2_000, hash_bits: int | None = None,
                 most_in_trie: int = 1 << 21, most_in_vocabulary: int = 1 << 21) -> DataFrame:
    """The ``most`` best phrases of two or three words of every language, best first.

    Returns lang, rank, phrase, a (occurrences), l and r (those of its two parts), n (words of the language) and score.
    Phrases occur ``least`` times or more, and never reach over a sign that ends a piece. A phrase
    goes if a longer one that holds it occurs ``covered_percent`` as often or more.

    Null languages count as ``und``, and null texts as empty ones. Repeated rows count each time. Other columns are ignored,
    and a table without words gives no rows. ``hash_bits`` sets the number of hash buckets, by default
    one or two for each word, with an upper bound of 2^30; fewer only mean more candidates to count.
    Up to ``most_in_trie`` frequent pairs are looked up in a trie, more of them by their hash bucket.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary"))
    ensure_checkpoint_dir(spark)
    counts = word_counts(texts).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = numbered(counts.filter(F.col("n") >= least), "id").checkpoint()
    n_words, all_words = words.count(), counts.agg(F.sum("n")).first()[0] or 0
    bits = hash_bits or min(30, max(20, int(all_words).bit_length()))
    ids = encoded(texts, vocabulary_parts(spark, words, n_words, most_in_vocabulary)).checkpoint()

    pairs = frequent_phrases(ids, 2, None, least, bits)
    triples = frequent_phrases(ids, 3, known_pairs(pairs, bits, most_in_trie), least, bits)

    def word(i: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"f{i}"),
                            *(["lang"] if i == 1 else []))

    covering = (triples.select("w1", "w2", "f").union(triples.select("w2", "w3", "f")).toDF("w1", "w2", "longer")
                .groupBy("w1", "w2").agg(F.max("longer").alias("longer")))
    two = (pairs.join(covering, ["w1", "w2"], "left")
           .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("f"), F.lit(True)))
           .join(word(1), "w1").join(word(2), "w2")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("f").alias("a"), F.col("f1").alias("l"),
                   F.col("f2").alias("r"), score(F.col("f"), F.col("f1"), F.col("f2")).alias("score")))
    cuts = (triples.join(pairs.select("w1", "w2", F.col("f").alias("f12")), ["w1", "w2"])
            .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23")), ["w2", "w3"])
            .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
            .withColumns({"after1": score(F.col("f"), F.col("f1"), F.col("f23")), "after2": score(F.col("f"), F.col("f12"), F.col("f3"))}))
    early = F.col("after1") <= F.col("after2")
    three = cuts.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("f").alias("a"),
                        F.when(early, F.col("f1")).otherwise(F.col("f12")).alias("l"),
                        F.when(early, F.col("f23")).otherwise(F.col("f3")).alias("r"), F.least("after1", "after2").alias("score"))
    best = top_k_per_group(two.union(three), ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], F.lit(most), salt_col="phrase")
    return (best.join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
