"""Token ids in files of fixed-width bit-packed blocks.

A file holds the ids of many documents as one sequence, each id in the fewest bits that the
vocabulary needs. The sequence is cut into blocks of ``BLOCK`` ids, each padded to whole bytes.

    blocks | document ids int64[D] | ends int64[D] | block offsets int64[B] | footer

``ends`` are running id counts, so a document's ids lie between two of them, and the block
offsets lead to them without reading what comes before. The footer is ``bits, D, B`` as int64
and an 8-byte mark. All numbers are little-endian.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewell.llm.spaced_words import WordEncoder
from tidewell.llm.storage import documents, stored
from tidewell.session import job_folder

BLOCK = 1 << 16
MARK = b"BITPACK1"
_ROWS = 256


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned 32-bit ids into ``bits`` bits each, the last byte padded with zeros."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    planes = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits :]
    return np.packbits(planes).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype(np.uint32)
    planes = np.zeros((count, 32), dtype=np.uint8)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits)
    planes[:, 32 - bits :] = flat.reshape(count, bits)
    return np.packbits(planes).view(">u4").astype(np.uint32)


class PackedWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, file: pa.NativeFile, vocabulary_size: int) -> None:
        self._file, self.bits = file, max(1, (vocabulary_size - 1).bit_length())
        self._open = np.empty(0, dtype=np.uint32)
        self.docs: list[int] = []
        self.ends: list[int] = []
        self._offsets: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids))
        self._open = np.concatenate([self._open, ids])
        while len(self._open) >= BLOCK:
            self._write(self._open[:BLOCK])
            self._open = self._open[BLOCK:]

    def _write(self, ids: np.ndarray) -> None:
        self._offsets.append(self._file.tell())
        self._file.write(pack(ids, self.bits))

    def finish(self) -> None:
        if len(self._open):
            self._write(self._open)
        for numbers in (self.docs, self.ends, self._offsets):
            self._file.write(np.array(numbers, "<i8").tobytes())
        footer = np.array([self.bits, len(self.docs), len(self._offsets)], "<i8")
        self._file.write(footer.tobytes() + MARK)


class PackedReader:
    """Random access to the documents of one file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, size = file, file.size()
        footer = file.read_at(32, size - 32)
        if footer[24:] != MARK:
            raise ValueError("not a file of packed token ids")
        self.bits, docs, blocks = np.frombuffer(footer, "<i8", 3).tolist()
        index = np.frombuffer(file.read_at(8 * (2 * docs + blocks), size - 32 - 8 * (2 * docs + blocks)), "<i8")
        self.docs, self.ends = index[:docs], index[docs : 2 * docs]
        self._offsets = index[2 * docs :]
        self._block = functools.lru_cache(2)(self._block)

    def _block(self, number: int) -> np.ndarray:
        last = int(self.ends[-1])
        count = min(BLOCK, last - number * BLOCK)
        return unpack(
            self._file.read_at((count * self.bits + 7) // 8, int(self._offsets[number])),
            count, self.bits,
        )

    def ids(self, place: int) -> Iterator[np.ndarray]:
        """The ids of the document at ``place``, one part for each block that holds some."""
        at, end = int(self.ends[place - 1]) if place else 0, int(self.ends[place])
        while at < end:
            number = at // BLOCK
            upto = min(end, (number + 1) * BLOCK)
            yield self._block(number)[at - number * BLOCK : upto - number * BLOCK]
            at = upto


class _Vocabulary:
    """A tokenizer that encodes words, each with the space before it, in one call."""

    def __init__(self, data: str) -> None:
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.size = self.tokenizer.get_vocab_size()
        begins = np.zeros(self.size, dtype=bool)
        begins[[i for t, i in self.tokenizer.get_vocab().items() if t[:1] == "Ġ"]] = True
        self._begins = begins
        self.encoder = WordEncoder(self._encode, remembered=1_200_000)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Words that hold one space, the first character, are joined: each one's first token alone
        begins with a space. Other white space does not matter unless it touches that space."""
        out: list[bytes] = [b""] * len(words)
        plain = [i for i, w in enumerate(words) if w[:1] == " " != w and w.count(" ") == 1 and not w[1].isspace()]
        for at in range(0, len(plain), 10_000):
            some = plain[at : at + 10_000]
            text = "".join(words[i] for i in some)
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            cuts = np.append(np.flatnonzero(self._begins[ids]), len(ids)) * 4
            flat = ids.tobytes()
            for i, a, b in zip(some, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                out[i] = flat[a:b]
        others = sorted(set(range(len(words))) - set(plain))
        found = self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, found):
            out[i] = np.array(encoding.ids, "<u4").tobytes()
        return out


@functools.lru_cache(1)
def _vocabulary(data: str) -> _Vocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
    return _Vocabulary(data)


def tokenizer_json(path: str | None = None) -> str:
    """The contents of a tokenizer file; by default the 50k one in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_packed(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``text`` and write packed files under ``folder`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id only. Other columns
    are ignored. Returns one row per file: ``path, first_doc, n_docs, n_tokens`` and ``start``,
    the number of ids in the files before it. A task that runs again writes a new file, and only
    the files of finished tasks are listed. An empty table gives no files. ``folder`` must be
    reachable from every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, writer, file = _vocabulary(shared.value), None, None
        end = np.array([end_id], "<u4").tobytes()
        store, base = pa.fs.FileSystem.from_uri(folder)
        name = f"ids-{uuid.uuid4().hex}.bin"
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                if writer is None:
                    store.create_dir(base)
                    file = store.open_output_stream(f"{base}/{name}")
                    writer = PackedWriter(file, vocabulary.size)
                encoded = vocabulary.encoder.texts(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer is not None:
            writer.finish()
            file.close()
            yield pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{name}", "first_doc": writer.docs[0],
                "n_docs": len(writer.docs), "n_tokens": writer.ends[-1],
            }])

    files = stored(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "path string, first_doc long, n_docs long, n_tokens long"),
        folder, "files",
    )
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_packed(files: DataFrame) -> DataFrame:
    """Read files listed by :func:`write_packed`: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before this one; the checksum covers the ids as
    little-endian unsigned 32-bit integers. One file is read by one task, block by block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = pa.fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                reader = PackedReader(file)
                starts = np.append(0, reader.ends[:-1])
                sums = []
                for place in range(len(reader.docs)):
                    crc = 0
                    for ids in reader.ids(place):
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(reader.docs), pa.array(starts + row["start"]),
                        pa.array(reader.ends - starts), pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return (
        files.select("path", "start").repartition(max(1, files.count()), "path")
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed ids, each ended by id 2, and check them by reading back."""
    folder = job_folder(spark, "packed-ids")
    return read_packed(write_packed(documents(spark, sf_dir), tokenizer_json(), folder, end_id=2))
