"""Best-fit packing of token documents into sequences, certified by lower bounds.

Every partition packs its pieces by best-fit decreasing.  Dual-feasible functions give a
lower bound of the sequences that those pieces need; a partition that uses more hands on the
documents of its emptiest sequences, which are packed again, together with those of other
partitions, in the next round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import partitions, stored, text_slices
from gridspark.llm.word_encoder import WordEncoder

CAPACITY = 1024
#: Pieces that one task packs together in the rounds after the first.
TOGETHER = 200_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Sequences that the pieces need at least, as a fraction, by the best of two families of
    dual-feasible functions: one rounds long pieces up and drops short ones, one rounds all."""
    if not len(lengths):
        return 0.0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = float((count * size).sum()) / capacity
    for least in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, float((count * value).sum()) / capacity)
    for k in range(1, 21):
        whole = (k + 1) * size % capacity == 0
        value = np.where(whole, size / capacity, (k + 1) * size // capacity / k)
        best = max(best, float((count * value).sum()))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each piece its sequence and its place there; the room left in each sequence."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set where a sequence has room r
    sequence, place, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_rooms >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            own = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            r, own = capacity, len(room)
            room.append(capacity)
        sequence[i], place[i], room[own] = own, capacity - r, r - n
        if r > n:
            by_room[r - n].append(own)
            open_rooms |= 1 << (r - n)
    return sequence, place, np.array(room, dtype=np.int64)


def pieces(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every whole text of (doc_id, text) with its end id: the first holds what is left
    when the rest is cut into full ones.  A null text has the end id only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch.column("text"))
            rows = []
            for i, key in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[starts[i]:starts[i + 1]], np.uint32(end_id)).astype("<u4")
                at = 0
                for k, stop in enumerate(range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)):
                    rows.append((key, k, at, stop - at, zlib.crc32(own[at:stop].tobytes())))
                    at = stop
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(zip(*rows))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECE)


def _round(cut: DataFrame, capacity: int, number: int, tasks: int) -> DataFrame:
    """One round of packing; ``open`` marks pieces that the next round shall pack again."""
    last = tasks == 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lengths = table.column("length").to_numpy()
        sequence, place, room = best_fit(lengths, capacity)
        again = np.zeros(len(room), dtype=bool)
        gap = len(room) - lower_bound(lengths, capacity)
        if not last and gap > 1e-9:
            emptiest = np.argsort(-room, kind="stable")
            handed = np.searchsorted(np.cumsum(room[emptiest]), gap * capacity) + 1
            again[emptiest[:handed]] = True
            again &= room > 0
        first = (number << 56) + (TaskContext.get().partitionId() << 32)
        for name, column in (("sequence_id", first + sequence), ("offset", place), ("open", again[sequence])):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches(max_chunksize=50_000)

    spread = cut.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32", F.rand(number)))
    return stored(spread.mapInArrow(pack, _PIECE + ", sequence_id long, offset long, open boolean"), "packed")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with the sequence they go to and their offset in it; sequences have no gaps between pieces.

    Pieces as long as a sequence have one to themselves.  The rounds end when no partition hands
    on pieces or when one task has packed all that were left.
    """
    whole = cut.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, done, number = cut.where(F.col("length") < capacity), [whole], 0
    tasks = partitions(cut.sparkSession)
    while True:
        packed = _round(left, capacity, number, tasks)
        done.append(packed.where(~F.col("open")).drop("open"))
        left = packed.where("open").drop("open", "sequence_id", "offset")
        waiting = left.count() if tasks > 1 else 0
        if not waiting:
            break
        tasks, number = min(tasks - 1, -(-waiting // TOGETHER)), number + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(stored(pieces(documents, tokenizer, end_id, capacity), "pieces"), capacity)
