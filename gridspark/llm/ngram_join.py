"""Near-duplicate documents: a self join on the Jaccard similarity of word n-grams.

Texts with the same n-grams are one node.  Nodes that agree on a band of MinHash values are
candidates, whose values are compared step by step: a pair is dropped once it is improbable, given
the matches so far, that its similarity reaches the threshold.  Only the texts that pairs left
connect are read again, and verified on their n-grams in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.components import components
from gridspark.llm.frames import free_name, partitions, runs, stored, text_slices

WORDS, LEAST = 5, 0.8
#: 28 bands of 5 values miss a pair of similarity 0.8 once in 70,000, and more similar pairs far less.
BANDS, ROWS = 28, 5
#: Values compared between two looks at the posterior, and the probability below which a pair is dropped.
STEP, TOLERANCE = 20, 1e-6
#: Texts of a block, and nodes of a block of one band's candidates; two blocks are held at a time.
BLOCK, BUCKET = 1024, 4096
_FACTORS = np.array([xxhash.xxh64_intdigest(f"minhash {k}") | 1 for k in range(BANDS * ROWS)], dtype=np.uint64)
_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, in lower case; a shorter text is one n-gram
    and a text without words has none."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    bounds = words.offsets.to_numpy()
    known = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in known.dictionary.to_pylist()] or [0], dtype=np.uint64)
    codes = known.indices.to_numpy()
    h = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * _WEIGHT + h[k:k + len(rolled)]
    rolled ^= rolled >> np.uint64(32)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = h[a:b][h[a:b] != 0]
        if len(own) == b - a >= n:
            found.append(np.unique(rolled[a:b - n + 1]))
        elif len(own) < n:
            found.append(np.array([xxhash.xxh64_intdigest(own.tobytes())] if len(own) else [], dtype=np.uint64))
        else:  # an empty word stands at an end of the text
            part = np.zeros(len(own) - n + 1, np.uint64)
            for k in range(n):
                part = part * _WEIGHT + own[k:k + len(part)]
            found.append(np.unique(part ^ part >> np.uint64(32)))
    return found


def _node(own: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(own.tobytes())


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 32-bit values per non-empty set."""
    out = np.zeros((len(sets), len(_FACTORS)), np.uint32)
    first = 0
    while first < len(sets):  # some 100,000 n-grams at a time stay in the processor's cache
        last, held = first, 0
        while last < len(sets) and (held == 0 or held + len(sets[last]) < 100_000):
            held, last = held + len(sets[last]), last + 1
        joined = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for k, factor in enumerate(_FACTORS):
            out[first:last, k] = np.minimum.reduceat(joined * factor >> np.uint64(32), starts)
        first = last
    return out


@lru_cache(maxsize=8)
def _least_matches(least: float) -> tuple[int, ...]:
    """Matches a pair needs after each step so as not to be dropped.

    Before any comparison every similarity is as likely; single bytes also match by chance.
    """
    s = np.linspace(0, 1, 2001)
    p = np.clip(s + (1 - s) / 256, 1e-12, 1 - 1e-12)
    needed = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        for m in range(n + 1):
            weight = np.exp((m * np.log(p) + (n - m) * np.log1p(-p)) - (m * np.log(max(m, 1e-9) / n) + (n - m) * np.log(max(n - m, 1e-9) / n)))
            if weight[s >= least].sum() >= TOLERANCE * weight.sum():
                needed.append(m)
                break
    return tuple(needed)


def _probable(own: np.ndarray, values: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """Those of the places ``at`` in ``values`` whose pair with ``own`` is not dropped."""
    matches = np.zeros(len(at), np.int64)
    for step, needed in enumerate(_least_matches(least)):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[at, part] == own[part]).sum(1)
        keep = matches >= needed
        at, matches = at[keep], matches[keep]
        if not len(at):
            break
    return at


def probable_classes(values: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Rows that pairs left connect: the first row of each class, with others of it at a time."""
    waiting = np.arange(len(values))
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        front = [first]
        while front and len(waiting):
            near = _probable(values[front.pop()], values, waiting, least)
            if len(near):
                yield first, near
                waiting = np.setdiff1d(waiting, near, assume_unique=True)
                front.extend(near.tolist())


def similar_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the places of those in ``others`` (or after it, without others) that are similar enough."""
    own = minhashes(sets).astype(np.uint8)
    theirs = own if others is None else minhashes(others).astype(np.uint8)
    targets = sets if others is None else others
    sizes = np.array([len(s) for s in targets])
    for i, mine in enumerate(sets):
        alive = _probable(own[i], theirs, np.arange(i + 1 if others is None else 0, len(targets)), least)
        if len(alive):
            joined = np.concatenate([targets[j] for j in alive])
            at = np.minimum(np.searchsorted(mine, joined), len(mine) - 1)
            ends = np.cumsum(sizes[alive])
            common = np.diff(np.r_[0, np.cumsum(mine[at] == joined)[ends - 1]])
            alive = alive[common >= least * (len(mine) + sizes[alive] - common) - 1e-9]
        if len(alive):
            yield i, alive


def signed(documents: DataFrame) -> DataFrame:
    """Each row's node and a byte of each of its MinHash values; without words there are no values."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngrams(batch.column("text"))
            full = [s for s in sets if len(s)]
            values = iter(minhashes(full).astype(np.uint8) if full else ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "node": pa.array(map(_node, sets), pa.binary()),
                                              "values": pa.array([next(values).tobytes() if len(s) else b"" for s in sets], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, node binary, values binary")


def banded(nodes: DataFrame) -> DataFrame:
    """A row for each band of each node with words: the node's hash and the band's."""
    bands = [F.xxhash64(F.lit(k), F.substring("values", k * ROWS + 1, ROWS)) for k in range(BANDS)]
    return nodes.where(F.length("values") > 0).select(F.xxhash64("node").alias("key"), F.explode(F.array(*bands)).alias("band"))


def probable_links(nodes: DataFrame, least: float = LEAST) -> DataFrame:
    """Links (a, b) that connect the nodes which share a band and whose values leave ``least`` probable.

    Bands shared by the same nodes are compared once, and those of many nodes by two blocks at a time.
    """
    rows = banded(nodes)
    shared = stored(rows.join(rows.groupBy("band").count().where("count > 1").select("band"), "band"), "shared-bands")
    content = F.sum(F.xxhash64("key").cast("decimal(38,0)"))
    distinct = shared.groupBy("band").agg(F.count("*").alias("n"), content.alias("content")).groupBy("n", "content").agg(F.min("band").alias("band"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["band", "low", "high"]):
            own = rows.column("node").to_pylist()
            values = np.frombuffer(b"".join(rows.column("values").to_pylist()), np.uint8).reshape(len(own), -1)
            pairs = [(own[i], own[first]) for first, others in probable_classes(values, least) for i in others.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], names=["a", "b"])

    values = nodes.select(F.xxhash64("node").alias("key"), "node", "values")
    placed = shared.join(distinct.select("band", "n"), "band").join(values, "key").withColumn(
        "blocks", F.ceil(F.col("n") / BUCKET).cast("int")).withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    rows = placed.withColumn("other", F.explode(others)).select(
        "node", "values", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return rows.repartition(partitions(nodes.sparkSession), "band", "low", "high").sortWithinPartitions("band", "low", "high").mapInArrow(
        compare, "a binary, b binary")


def _compared(members: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """Verified links of each node within its blocks: how many, and a node that stands for those it reaches there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["group", "low", "high"]):
            low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
            sides: dict[int, dict[bytes, np.ndarray]] = {low: {}, high: {}}
            sets = ngrams(rows.column("text").combine_chunks())
            for own, node, block in zip(sets, rows.column("node").to_pylist(), rows.column("block").to_pylist()):
                if _node(own) == node:  # rows of the same id may have other texts
                    sides[block][node] = own
            mine, others = list(sides[low]), list(sides[high])
            if not mine or not others:
                continue
            nodes = mine if low == high else mine + others
            shift = 0 if low == high else len(mine)
            links, root = np.zeros(len(nodes), np.int64), list(range(len(nodes)))

            def find(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for i, js in similar_pairs(list(sides[low].values()), None if low == high else list(sides[high].values()), least):
                links[i] += len(js)
                links[js + shift] += 1
                for j in (js + shift).tolist():
                    a, b = find(i), find(j)
                    root[max(a, b)] = min(a, b)
            linked = np.flatnonzero(links).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in linked], pa.binary()), pa.array(links[linked]),
                                              pa.array([nodes[find(i)] for i in linked], pa.binary())], names=["node", "links", "root"])

    texts = documents.select("doc_id", "text")
    found = texts.join(members.withColumnRenamed("doc_id", "member"), texts["doc_id"].eqNullSafe(F.col("member")))
    placed = found.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.hash("node"), F.col("blocks")))
    rows = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "text", "node", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    count = partitions(documents.sparkSession)
    return rows.repartition(count, "group", "low", "high").sortWithinPartitions("group", "low", "high").mapInArrow(
        compare, "node binary, links long, root binary")


@contextmanager
def _filtered_scans(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a candidate before it shuffles their texts, whatever the tables' sizes."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    own = {prefix + "applicationSideScanSizeThreshold": "0", prefix + "creationSideThreshold": "1g"}
    before = {k: spark.conf.get(k) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def near_duplicates(documents: DataFrame, least: float = LEAST) -> DataFrame:
    """Class and links of every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest doc_id among the documents that similar pairs connect, copies
    included; ``n_links`` counts the different texts (by their n-grams) whose similarity to this one
    is at least ``least``; ``n_copies`` counts the rows with the same n-grams, this one included.
    Texts without words are copies of each other and linked to nothing.
    """
    rows = stored(signed(documents), "signatures")
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"),
                                            F.first("values").alias("values")), "nodes")
    loose = components(probable_links(nodes, least))
    grouped = loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct())
    sizes = grouped.groupBy("root").agg(F.count("*").alias("size"))
    members = stored(grouped.join(sizes, "root").join(nodes.select("node", "doc_id"), "node").select(
        "doc_id", "node", F.col("root").alias("group"), "size"), "candidates")
    with _filtered_scans(documents.sparkSession):
        links = stored(_compared(members.where("size > 1"), documents, least), "verified-links")
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.drop("values").join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left").join(classes, "node", "left").select(
        "node", "doc_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root"))
    known = stored(known, "classes")
    first = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.select("doc_id", "node").join(known.drop("doc_id").join(first, "root"), "node").select(
        "doc_id", "class_id", "n_links", "n_copies")


def keep_first(documents: DataFrame, least: float = LEAST) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with all columns unchanged.

    Rows of one id stay or go together, but of rows that repeat both id and text one stays.
    """
    found = near_duplicates(documents, least)
    ids = found.groupBy("doc_id").agg(F.max(F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("stays"), F.count("*").alias("n"))
    name = free_name(documents, "other_id")
    ids = stored(ids.select(F.col("doc_id").alias(name), "stays", "n").where("not stays or n > 1"), "changed-ids")
    without = lambda rows: documents.join(rows.select(name), documents["doc_id"].eqNullSafe(F.col(name)), "left_anti")
    if ids.where("n > 1").isEmpty():
        return without(ids)
    again = documents.join(ids.where("stays").select(name), documents["doc_id"].eqNullSafe(F.col(name))).drop(name)
    return without(ids).unionByName(again.dropDuplicates(["doc_id", "text"]))
