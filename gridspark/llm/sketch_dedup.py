"""Near-duplicate documents by MinHash, odd sketches and an exact check of word shingles.

Texts with the same shingles are one node.  Nodes that agree on a band of MinHash values share a
bucket.  There their odd sketches are compared: bitmaps that hold for each bit whether an odd number
of a text's MinHash samples fell on it, so the bits in which two differ count the samples in which the
texts do.  That estimate is sharp for high similarities, and a pair is passed over only when a pair that
is similar enough would differ as much less than once in a million.  Nodes that remain connected are
brought together, and links are confirmed on their full sets of shingles.

Only the classes that links form are asked for, so a text that has joined a class is not compared with
the others in it: a large group of copies costs about one comparison a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import components
from gridspark.llm.frames import partitions, runs, stored, text_slices

#: Words of a shingle, and the similarity of a link in percent.
WORDS, LEAST = 3, 85
#: 24 bands of 6 values miss a pair of similarity 0.85 once in 80,000, and more similar pairs far less.
BANDS, ROWS = 24, 6
BITS, TOLERANCE = 256, 1e-6
#: Nodes of a bucket, and shingles of a group of candidates, that are compared at a time; larger ones are cut
#: into blocks, and every two blocks are compared.
BUCKET, SHINGLES = 8192, 1 << 20
_SPACE = " \t\n\v\f\r"
_WEIGHT = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([xxhash.xxh64_intdigest(f"sample {k}") | 1 for k in range(BANDS * ROWS)], dtype=np.uint64)


def shingles(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles, with A to Z in lower case and ASCII white space
    between words; a text of fewer words is one shingle, and one without words has none."""
    words = pc.ascii_split_whitespace(pc.ascii_trim(pc.fill_null(texts.cast(pa.large_string()), ""), _SPACE))
    known = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w.encode().lower()) for w in known.dictionary.to_pylist()], dtype=np.uint64)
    own = hashes[known.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(own) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * _WEIGHT + own[k:k + len(rolled)]
    rolled ^= rolled >> np.uint64(32)
    bounds = words.offsets.to_numpy()
    found = []
    for a, b, first in zip(bounds[:-1].tolist(), bounds[1:].tolist(), pc.list_element(words, 0).to_pylist() if len(words) else ()):
        if not first:
            found.append(np.zeros(0, np.uint64))
        elif b - a < n:
            found.append(np.array([xxhash.xxh64_intdigest(own[a:b].tobytes(), seed=b - a)], dtype=np.uint64))
        else:
            found.append(np.unique(rolled[a:b - n + 1]))
    return found


def samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, a row each."""
    out = np.zeros((len(sets), len(_FACTORS)), np.uint64)
    first = 0
    while first < len(sets):  # some 100,000 shingles at a time stay in the processor's cache
        last, held = first + 1, len(sets[first])
        while last < len(sets) and held + len(sets[last]) <= 100_000:
            held, last = held + len(sets[last]), last + 1
        joined, starts = np.concatenate(sets[first:last]), np.cumsum([0, *map(len, sets[first:last - 1])])
        for k, factor in enumerate(_FACTORS):
            out[first:last, k] = np.minimum.reduceat(joined * factor >> np.uint64(32), starts)
        first = last
    return out


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """A row of ``BITS`` bits for each row of MinHash values, packed into 64-bit words."""
    salted = (values + (np.arange(values.shape[1], dtype=np.uint64) << np.uint64(32))) * _WEIGHT
    at = (salted ^ salted >> np.uint64(29)) * _WEIGHT >> np.uint64(64 - BITS.bit_length() + 1)
    rows = np.arange(len(values))[:, None] * BITS
    odd = np.bincount((rows + at.astype(np.int64)).ravel(), minlength=len(values) * BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, BITS), axis=1).view(np.uint64)


def most_different_bits(least: float) -> int:
    """Bits in which the sketches of a pair of similarity ``least`` differ at most, but for one pair in a million."""
    count = len(_FACTORS)
    different = np.zeros(count + 1)  # probability of so many differing samples
    different[0] = 1.0
    for _ in range(count):
        different[1:] = different[1:] * least + different[:-1] * (1 - least)
        different[0] *= least
    odd = np.zeros(BITS + 1)  # probability of so many odd bits, while samples fall on random bits
    odd[0] = 1.0
    bits, total = np.arange(BITS + 1), different[0] * odd
    for k in range(1, count + 1):
        for _ in range(2):  # each text has its own value for the sample
            odd = np.r_[0, (odd * (1 - bits / BITS))[:-1]] + np.r_[(odd * bits / BITS)[1:], 0]
        total = total + different[k] * odd
    return int(np.flatnonzero(np.cumsum(total[::-1])[::-1] >= TOLERANCE)[-1])


def reach(sketches: np.ndarray, most: int, confirm: Callable[[int, np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Rows in classes of those that links connect: the first row of each class with the others.

    Rows whose sketches differ in at most ``most`` bits are linked if ``confirm`` (row, candidates) keeps them.
    """
    waiting = np.arange(len(sketches))
    while len(waiting):
        first, waiting = int(waiting[0]), waiting[1:]
        front, members = [first], []
        while front and len(waiting):
            row = front.pop()
            near = waiting[np.bitwise_count(sketches[waiting] ^ sketches[row]).sum(1) <= most]
            if confirm is not None and len(near):
                near = confirm(row, near)
            if len(near):
                waiting = np.setdiff1d(waiting, near, assume_unique=True)
                members.append(near)
                front.extend(near.tolist())
        if members:
            yield first, np.concatenate(members)


def confirmed(sets: list[np.ndarray], least: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Check on full sets: which candidates have at least ``least`` percent of all shingles in common with a row."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(codes), bool)

    def check(row: int, candidates: np.ndarray) -> np.ndarray:
        marked[own[row]] = True
        starts = np.cumsum(np.r_[0, sizes[candidates][:-1]])
        common = np.add.reduceat(marked[np.concatenate([own[c] for c in candidates])], starts, dtype=np.int64)
        marked[own[row]] = False
        return candidates[100 * common >= least * (sizes[row] + sizes[candidates] - common)]

    return check


def _signed(documents: DataFrame) -> DataFrame:
    shifts = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingles(batch.column("text"))
            full = [s for s in sets if len(s)]
            values = samples(full)
            bands = np.zeros((len(full), BANDS), np.uint64) + shifts
            for k in range(ROWS):
                bands = (bands ^ bands >> np.uint64(31)) * _WEIGHT + values[:, k::ROWS]
            places = np.cumsum([len(s) > 0 for s in sets]) - 1
            place = lambda items, kind: pa.array([items[p] if len(s) else None for s, p in zip(sets, places)], kind)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "text_hash": batch.column("text_hash"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": place([xxhash.xxh3_128_digest(s.tobytes()) for s in full], pa.binary()),
                "sketch": place([s.tobytes() for s in odd_sketches(values)], pa.binary()),
                "bands": place(bands.view(np.int64).tolist(), pa.list_(pa.int64()))})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, node binary, sketch binary, bands array<long>")


def _paired(rows: DataFrame, keys: list[str], blocks: str) -> DataFrame:
    """Rows dealt to tasks so that any two with equal ``keys`` meet: groups of several blocks meet by two blocks at a time."""
    dealt = rows.withColumn("blocks", F.expr(blocks).cast("int")).withColumn("block", F.expr("pmod(hash(node), blocks)"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("other", F.explode(others)).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    keys = [*keys, "low", "high"]
    return dealt.repartition(partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys).drop("blocks", "block", "other")


def _sketches(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)


def _edges(nodes: list[bytes], classes: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    pairs = [(nodes[m], nodes[first]) for first, members in classes for m in members.tolist()]
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], names=["a", "b"])


def _candidates(nodes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect the nodes of each bucket whose sketches are alike."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content")).where("n > 1")
    shared = shared.groupBy("n", "content").agg(F.min("band").alias("band"))  # buckets of the same nodes are compared once

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["band", "low", "high"]):
            yield _edges(rows.column("node").to_pylist(), reach(_sketches(rows), most))

    rows = banded.join(shared.select("band", "n"), "band").join(nodes.select("node", "sketch"), "node")
    return _paired(rows, ["band"], f"ceil(n / {BUCKET})").mapInArrow(compare, "a binary, b binary")


def _links(members: DataFrame, documents: DataFrame, least: int, most: int) -> DataFrame:
    """Links (a, b) that connect the nodes of each group whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["root", "low", "high"]):
            nodes = rows.column("node").to_pylist()
            kept = sorted({node: k for k, node in enumerate(nodes)}.values())  # rows that repeat id and text
            rows = rows.take(kept)
            sets = shingles(rows.column("text").combine_chunks())
            yield _edges([nodes[k] for k in kept], reach(_sketches(rows), most, confirmed(sets, least)))

    texts = documents.select("text", F.xxhash64("text").alias("hash"), F.col("doc_id").alias("id"))
    same = (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id"))
    rows = texts.join(members, same).select("text", "node", "sketch", "root", "weight")
    return _paired(rows, ["root"], f"ceil(weight / {SHINGLES})").mapInArrow(compare, "a binary, b binary")


def near_duplicates(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Class of every row of ``documents`` (doc_id, text).

    Two texts are linked if at least ``least`` percent of the shingles in either are in both.  ``n_shingles``
    is the size of the row's set, ``component_id`` the smallest doc_id among the rows that links connect with
    it, and ``kept`` tells whether that is its own.  Null and empty texts and those without words have no
    shingles and no links.  Rows that repeat an id are told apart by their texts; null ids are passed over as
    ``component_id`` unless the whole class has none.  Other columns are ignored.
    """
    most = most_different_bits(least / 100)
    rows = stored(_signed(documents), "signatures")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("text_of"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands"), F.count("*").alias("copies")), "nodes")
    loose = components(_candidates(nodes, most))
    grouped = stored(loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct()).join(nodes.drop("bands"), "node"), "candidates")
    weights = grouped.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    members = grouped.join(weights, "root").select("node", "sketch", "root", "weight", "text_of.doc_id", "text_of.text_hash")
    classes = components(_links(members, documents, least, most))
    linked = classes.unionByName(classes.select(F.col("root").alias("node"), "root").distinct()).join(nodes.select("node", "first_id"), "node")
    linked = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "component_id")
    copies = nodes.where("copies > 1").join(linked, "node", "left_anti").select("node", F.col("first_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "node").join(stored(linked.unionByName(copies), "classes"), "node", "left")
    own = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))
