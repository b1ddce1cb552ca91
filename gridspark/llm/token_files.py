"""Token ids on disk as equal-length sequences in Arrow files.

A file's record batches hold fixed-size lists, so sequence ``k`` lies at a fixed place and
is read from mapped memory without a copy.  ``ids`` are the tokens, ``mask`` is true where
a token stands and false in the padding of a file's last sequence, and ``doc_id`` and
``doc_tokens`` name the documents that begin in the sequence.  Documents follow each other
in ascending order of id, within a file and from file to file.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.frames import id_slices, new_folder, partitions, slice_of, stored
from gridspark.llm.word_encoder import WordEncoder

SEQUENCE = 2048
#: Sequences in a record batch; a writer holds about two batches in memory.
BATCH = 256


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path within it of a folder that Spark names by path or address."""
    return pa.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


class SequenceWriter:
    """Cuts the tokens of one document after another into sequences and writes them."""

    def __init__(self, folder: str, wide: bool, length: int):
        self._files, root = open_folder(folder)
        self.path = f"{folder}/{uuid.uuid4().hex}.arrow"
        self._length, self._type = length, np.dtype("<u4" if wide else "<u2")
        kind = pa.uint32() if wide else pa.uint16()
        self._schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length),
                                  "doc_id": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64())})
        self._files.create_dir(root, recursive=True)
        self._out = self._files.open_output_stream(f"{root}/{self.path.rsplit('/', 1)[1]}")
        self._writer = pa.ipc.new_file(self._out, self._schema)
        self._kept: list[np.ndarray] = []
        self._docs: list[tuple[int, int | None, int]] = []
        self._held = self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append((self._held, doc_id, len(ids)))
        self._kept.append(ids.astype(self._type))
        self._held += len(ids)
        self.tokens += len(ids)
        if self._held >= BATCH * self._length:
            self._write(self._held // self._length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate([*self._kept, np.zeros(self._length, self._type)])
        taken = sequences * self._length
        here = [d for d in self._docs if d[0] < taken]
        starts = np.searchsorted([d[0] for d in here], np.arange(sequences + 1) * self._length).astype(np.int32)
        for first in range(0, sequences, BATCH):
            last = min(sequences, first + BATCH)
            part = slice(first * self._length, last * self._length)
            docs = here[starts[first]:starts[last]]
            offsets = pa.array(starts[first:last + 1] - starts[first])
            self._writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(ids[part]), self._length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(part.start, part.stop) < self._held), self._length),
                pa.ListArray.from_arrays(offsets, pa.array([d[1] for d in docs], pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array([d[2] for d in docs], pa.int64()))], schema=self._schema))
        self._held = max(0, self._held - taken)
        self._kept = [ids[taken:taken + self._held]]
        self._docs = [(at - taken, d, n) for at, d, n in self._docs[len(here):]]

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))
        self._writer.close()
        self._out.close()


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids, holding one document and one batch at a time."""
    files, inner = open_folder(path)
    with files.open_input_file(inner) as source:
        reader = pa.ipc.open_file(source)
        waiting: tuple[int | None, int] | None = None
        parts: list[np.ndarray] = []
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids, at = batch.column("ids").flatten().to_numpy(), 0
            docs = zip(batch.column("doc_id").flatten().to_pylist(), batch.column("doc_tokens").flatten().to_pylist())
            while at < len(ids):
                if waiting is None:
                    waiting = next(docs, None)
                    if waiting is None:
                        break
                missing = waiting[1] - sum(map(len, parts))
                parts.append(ids[at:at + missing])
                at += missing
                if at <= len(ids):
                    yield waiting[0], np.concatenate(parts)
                    waiting, parts = None, []


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE,
                      folder: str | None = None) -> DataFrame:
    """Encode whole texts of (doc_id, text), end each with ``end_id`` and write them to ``folder``.

    Returns one row per file: path, documents and tokens in it, and how many tokens all files
    before it hold.  Null texts have the end id only.  Documents of equal or null id follow each
    other in order of their text.  A task that fails leaves a file that no row names.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "token-files")
    rows = documents.select("doc_id", "text")
    cuts = id_slices(rows, "doc_id", partitions(spark))
    count = len(cuts) + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part, docs = WordEncoder(tokenizer), None, None, 0
        wide = encoder.size > 1 << 16 or end_id >= 1 << 16

        def done() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [writer.path],
                                               "documents": [docs], "tokens": [writer.tokens]})

        for batch in batches:
            ids, starts = encoder.encode(batch.column("text"))
            for i, (key, own) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist())):
                if own != part:
                    if writer:
                        yield done()
                    writer, part, docs = SequenceWriter(folder, wide, length), own, 0
                writer.add(key, np.append(ids[starts[i]:starts[i + 1]], np.uint32(end_id)))
                docs += 1
        if writer:
            yield done()

    sliced = rows.withColumn("part", slice_of(F.col("doc_id"), cuts).cast("int"))
    written = stored(sliced.repartitionById(count, F.col("part")).sortWithinPartitions("part", "doc_id", "text")
                     .mapInArrow(encode, "part int, path string, documents long, tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (tokens of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("tokens_before").to_pylist()):
                rows = []
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("part", "path", "tokens_before").repartition(4 * count, "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
