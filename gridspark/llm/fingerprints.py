"""Document fingerprints by content-defined chunking.

A gear hash of the last 32 bytes marks where a text may be cut, so an edit moves only the
cuts near it.  Cuts are rarer below the normal chunk length and more frequent above it.  The
fingerprint is the set of chunk digests with the bytes each stands for; how much of one text
lies in another is the share of its bytes whose chunks both have.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import id_slices, partitions, slice_of

#: Least, normal and greatest bytes of a chunk.
LEAST, NORMAL, MOST = 16, 48, 192
_SELDOM, _OFTEN = np.uint32(0x7F << 25), np.uint32(0x0F << 28)
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
_ENTRY = np.dtype([("digest", "<u8"), ("bytes", "<u4")])
_FIRST = -(1 << 63)


def gear_hashes(data: bytes) -> np.ndarray:
    """Gear hash at each byte: the sum of the last 32 bytes' numbers, each shifted by its distance."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8, 16):
        earlier = h[:-reach] << np.uint32(reach)
        h = h.copy()
        h[reach:] += earlier
    return h


def chunks(data: bytes) -> Iterator[bytes]:
    h = gear_hashes(data)
    seldom, often = ((np.flatnonzero(h & mask == 0) + 1).tolist() for mask in (_SELDOM, _OFTEN))
    start = 0
    while start < len(data):
        stop = min(len(data), start + MOST)
        at = bisect_left(seldom, start + LEAST)
        if at < len(seldom) and seldom[at] < start + NORMAL:
            stop = min(stop, seldom[at])
        else:
            at = bisect_left(often, start + NORMAL)
            if at < len(often):
                stop = min(stop, often[at])
        yield data[start:stop]
        start = stop


def fingerprint(text: str | None) -> np.ndarray:
    """Digests in ascending order with the bytes of all chunks that have them."""
    total: dict[int, int] = {}
    for chunk in chunks((text or "").encode("utf-8", "surrogatepass")):
        digest = xxhash.xxh64_intdigest(chunk)
        total[digest] = total.get(digest, 0) + len(chunk)
    return np.array(sorted(total.items()), dtype=_ENTRY)


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """Share of the first text's bytes in chunks that the other has too; an empty text lies in empty ones only."""
    if not len(own):
        return float(not len(other))
    _, a, b = np.intersect1d(own["digest"], other["digest"], assume_unique=True, return_indices=True)
    return float(np.minimum(own["bytes"][a], other["bytes"][b]).sum() / own["bytes"].sum())


def written(print_: np.ndarray) -> str:
    return base64.b64encode(print_.tobytes()).decode()


def with_next(documents: DataFrame) -> tuple[DataFrame, int]:
    """Rows of (doc_id, text) in runs of ascending id, each run followed by the first row after it.

    Only the first id of every run comes to the driver.  After the last run follows the first row.
    """
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST)).alias("key"))
    cuts = id_slices(documents, "doc_id", partitions(documents.sparkSession))
    own = slice_of(F.col("key"), cuts).cast("int")
    firsts = [tuple(r) for r in rows.groupBy(own.alias("run")).agg(F.min("key")).orderBy("run").collect()]
    if not firsts:
        return rows.select("doc_id", "text", "key", own.alias("run"), F.lit(False).alias("ahead")), 1
    follows = [x for k, (_, key) in enumerate(firsts) for x in (F.lit(key), F.lit(firsts[k - 1][0]))]
    also = F.element_at(F.create_map(*follows), F.col("key"))
    places = F.array_compact(F.array(F.struct(own.alias("run"), F.lit(False).alias("ahead")),
                                     F.when(also.isNotNull(), F.struct(also.alias("run"), F.lit(True).alias("ahead")))))
    return rows.select("doc_id", "text", "key", F.inline(places)), len(cuts) + 1


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text of (doc_id, text) and an edited one, whose last quarter is
    the beginning of the next document by id, and measure how much of the text lies in the edited
    text and in the next document.  Null texts count as empty; rows of one id follow in order of text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        last = None  # row that waits for the one after it
        for batch in batches:
            rows = []
            for doc_id, text, run, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "run", "ahead"))):
                text = text or ""
                own = fingerprint(text)
                if last is not None and last[0] == run:
                    before, kept, print_ = last[1:]
                    cut = len(kept) // 4
                    edited = kept[:len(kept) - cut] + text[:cut]
                    changed = fingerprint(edited)
                    rows.append((before, len(kept), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 written(print_), written(changed), containment(print_, changed), containment(print_, own)))
                last = None if ahead else (run, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows, runs = with_next(documents)
    return rows.repartitionById(runs, F.col("run")).sortWithinPartitions("run", "ahead", "key", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
