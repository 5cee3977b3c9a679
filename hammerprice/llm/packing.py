"""Packing of token sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: as many of the longest as
fit, then one for each binary digit of the rest. A piece is a sequence of its own. So no
sequence crosses documents and none needs padding, and training batches are drawn from a
bucket of equal lengths.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
_FLUSH_BYTES = 16 << 20
_WHITE_SPACE_TO_PYTHON_ALONE = "\x1c\x1d\x1e\x1f"


#: The tokenizer's own split of a word.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Below this character lower-casing is the same everywhere and texts are already normalised.
AFTER_LATIN = "\u0250"
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Byte-level tokenizers write each visible byte as its character, and the others as those from 256 on.
BYTE_LETTERS = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


class WordTokenizer:
    """Token ids of whole texts from the lower-casing word tokenizer, whose tokens never span white space.

    Texts repeat their words, so each word between white space is tokenized once and kept. Of Latin
    words the parts between signs are kept as well, since they come with many signs and
    in both cases. The caches are emptied when full, which costs time but changes nothing.
    """

    def __init__(self, path: str, cached_words: int = 500_000):
        self.path, self.cached_words = path, cached_words
        self.ids: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.tokenizer: Tokenizer | None = None

    def latin_word(self, word: str) -> bytes:
        found = []
        for part in PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.path)
        if any(c in text for c in _WHITE_SPACE_TO_PYTHON_ALONE):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words, ids = text.split(), self.ids
        if len(ids) > self.cached_words:
            ids.clear()
            self.parts.clear()
        new = []
        for word in set(words):
            if word not in ids:
                if max(word) < AFTER_LATIN and "<|" not in word:
                    ids[word] = self.latin_word(word)
                else:
                    new.append(word)
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(ids.__getitem__, words))


@lru_cache(maxsize=4)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and process, so that later tasks find its words known."""
    return WordTokenizer(path)


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first; ``longest`` is a power of two."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start, length = n - n % longest, longest >> 1
    while length:
        if n & length:
            pieces.append((start, length))
            start += length
        length >>= 1
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``end_id`` closes every document, so null
    and empty texts are one piece of one token. Repeated rows are packed each on its own, and
    other columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                n = len(ids) // 4
                key = doc_id.as_py()
                rows += [(key, a, length, ids[4 * a:4 * (a + length)], n) for a, length in binary_pieces(n, longest)]
                held += len(ids)
                if held > _FLUSH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the pieces with one folder for each length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)
