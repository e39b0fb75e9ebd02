"""Byte-level BPE encoding and decoding by tree reduction.

Token lists over one match of the split pattern form a monoid. Two neighbours are joined by
encoding a window of bytes around their boundary anew and widening it until its outermost tokens
and the tokens next to them encode, as a pair, to themselves: a token list in which every two
neighbours do so is the encoding of its text, so nothing outside the window can change. A long
match is halved down to short runs and joined back up; decoding concatenates in the same way.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.spaced_words import WordEncoder
from tidewell.llm.storage import documents

#: The split pattern of the vocabularies.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Runs of up to this many bytes are merged directly.
LEAF = 48
_ROWS = 256


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file's contents."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encodes and decodes with one vocabulary; keeps the words it has seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._matches = regex.compile(PATTERN).findall
        # Most words are one match, so matches need little memory of their own.
        self._words = WordEncoder(lambda words: [self._id_bytes(w) for w in words], remembered=400_000)
        self._stays = functools.lru_cache(50_000)(self._stays)
        self._match_ids = functools.lru_cache(20_000)(self._match_ids)

    def _merge(self, run: bytes) -> list[int]:
        """Join the neighbouring pair of lowest rank, leftmost first, until none is a token."""
        if len(run) > 4 * LEAF:
            return self._merge_long(run)
        ranks, none = self.ranks, 1 << 31
        parts = [run[i : i + 1] for i in range(len(run))]
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) != none:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, run: bytes) -> list[int]:
        """The same rule with a heap of pairs, for wide windows in runs that repeat themselves."""
        ranks, size = self.ranks, len(run)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i) for i in range(size - 1) if (r := ranks.get(run[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            middle = end[at]
            if not at < middle < size or ranks.get(run[at : end[middle]]) != rank:
                continue  # a part of this pair has been joined to another
            end[at], end[middle] = end[middle], 0
            if end[at] < size:
                before[end[at]] = at
            for i in (before[at], at):
                if i >= 0 and end[i] < size:
                    if (r := ranks.get(run[i : end[end[i]]])) is not None:
                        heapq.heappush(heap, (r, i))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[run[at : end[at]]])
            at = end[at]
        return ids

    def _stays(self, a: int, b: int) -> bool:
        return self._merge(self.tokens[a] + self.tokens[b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        back = ahead = 1
        while True:
            back, ahead = min(back, len(left)), min(ahead, len(right))
            window = left[len(left) - back :] + right[:ahead]
            middle = self._merge(b"".join(map(self.tokens.__getitem__, window)))
            left_holds = back == len(left) or self._stays(left[-back - 1], middle[0])
            right_holds = ahead == len(right) or self._stays(middle[-1], right[ahead])
            if left_holds and right_holds:
                return left[: len(left) - back] + middle + right[ahead:]
            back += 0 if left_holds else back
            ahead += 0 if right_holds else ahead

    def encode_match(self, run: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if run in self.ranks:
            return [self.ranks[run]]
        return self._reduce(run)

    def _reduce(self, run: bytes) -> list[int]:
        if len(run) <= LEAF:
            return self._merge(run)
        half = len(run) // 2
        return self._join(self._reduce(run[:half]), self._reduce(run[half:]))

    def _match_ids(self, match: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.encode_match(match.encode()))

    def _id_bytes(self, text: str) -> bytes:
        return b"".join(map(self._match_ids, self._matches(text)))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null counts as empty."""
        return self._words.texts(texts)

    def decode(self, ids: memoryview) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        if len(ids) <= 1 << 20:
            return b"".join(map(self.tokens.__getitem__, ids.cast("I")))
        half = len(ids) // 8 * 4
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(2)
def _codec(data: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(data))


def vocabulary(path: str | None = None) -> bytes:
    """The contents of a rank file; by default the 50k one in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """Encode every ``text``, giving ``doc_id, ids``; with ``decode`` also ``decoded``, the ids' bytes.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text has no ids, an
    empty table gives no rows, repeated rows are encoded each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                ids = list(codec.encode(part.column("text").to_pylist()))
                columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([codec.decode(memoryview(x)) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    schema = "doc_id long, ids binary" + ", decoded binary" * decode
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode ``ids`` as made by :func:`encode_texts`, giving ``doc_id, ids, decoded`` (bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part.column("ids")
                decoded = [codec.decode(memoryview(x.as_buffer() or b"")) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(decoded, pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids binary, decoded binary"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents: token counts and digests of the ids and decoded bytes."""
    return encode_texts(documents(spark, sf_dir), vocabulary(), decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
