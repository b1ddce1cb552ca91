"""A manifest of digests that proves what each row of a dataset held.

Every row is a leaf; the leaves of a group, in order, are joined by threes into a root, and the
groups' roots likewise into the root of the dataset.  A row with its siblings' digests then proves
itself against that one root.

Trees of any size are stored as aligned subtrees of bounded height, one table row each: the subtrees
over the leaves first, then those over their roots, until one root is left.  Within a subtree the
nodes lie in van Emde Boas order, that is the upper half of the levels first, then each subtree of
the lower half, all ordered the same way.  A path from leaf to root so crosses few stretches of
memory, whatever the size of a cache line.  Construction and look-ups find nodes by arithmetic on
level and place (``addresses``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import partitions, stored

#: Children of a node, and levels of a stored subtree above its leaves (2,187 leaves).
FAN, HEIGHT = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"
_PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_SUBTREE = "tree string, place long, size long, digest string, height int, count int, nodes binary"
_ADDRESSES: dict[int, list[list[int]]] = {}  # one entry per height


def _nodes(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def _address(levels: int, depth: int, place: np.ndarray) -> np.ndarray:
    if levels == 1:
        return place
    upper = levels // 2
    if depth < upper:
        return _address(upper, depth, place)
    lower, width = levels - upper, FAN ** (depth - upper)
    return _nodes(upper) + place // width * _nodes(lower) + _address(lower, depth - upper, place % width)


def addresses(height: int) -> list[list[int]]:
    """For each level of a subtree, leaves first, where its nodes lie in van Emde Boas order."""
    if height not in _ADDRESSES:
        _ADDRESSES[height] = [_address(height + 1, height - level, np.arange(FAN ** (height - level))).tolist() for level in range(height + 1)]
    return _ADDRESSES[height]


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left, but no more than a stored subtree has."""
    height = 0
    while height < HEIGHT and FAN ** height < leaves:
        height += 1
    return height


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Subtree:
    """Digests of a subtree whose first ``count`` leaves are used."""

    def __init__(self, nodes: bytearray | bytes, height: int, count: int):
        self.nodes, self.height, self.count = nodes, height, count
        self._at = addresses(height)

    @classmethod
    def over(cls, leaves: list[str], height: int) -> Subtree:
        tree = cls(bytearray(32 * _nodes(height + 1)), height, len(leaves))
        for place, leaf in enumerate(leaves):
            tree._put(0, place, leaf)
        for level in range(1, height + 1):
            for place in range(tree.width(level)):
                tree._put(level, place, _digest("".join(tree.get(level - 1, child) for child in tree.run(level - 1, place * FAN))))
        return tree

    def _put(self, level: int, place: int, digest: str) -> None:
        at = 32 * self._at[level][place]
        self.nodes[at:at + 32] = bytes.fromhex(digest)

    def get(self, level: int, place: int) -> str:
        at = 32 * self._at[level][place]
        return self.nodes[at:at + 32].hex()

    def width(self, level: int) -> int:
        """Used nodes of a level."""
        return -(-self.count // FAN ** level)

    def run(self, level: int, place: int) -> range:
        """Places of the nodes that are joined with the one at ``place``, itself included."""
        first = place - place % FAN
        return range(first, min(first + FAN, self.width(level)))

    def siblings(self, level: int, place: int) -> tuple[str, str]:
        """Digests joined before and after the node's own."""
        run = self.run(level, place)
        return ("".join(self.get(level, p) for p in run if p < place), "".join(self.get(level, p) for p in run if p > place))

    def path(self, place: int) -> list[tuple[str, str]]:
        return [self.siblings(level, place // FAN ** level) for level in range(self.height)]


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """Root that a digest leads to, given its siblings from the leaves up."""
    for before, after in path:
        digest = _digest(before + digest + after)
    return digest


class _Prover:
    """Proofs of the leaves of one subtree; what they share above the lowest level is made once."""

    def __init__(self, tree: Subtree, above: list[tuple[str, str]]):
        self._tree = tree
        self._above = "".join(before + after for before, after in above)
        self._upper = above
        self._tails: dict[int, tuple[str, list[tuple[str, str]]]] = {}
        self._folded: dict[tuple[int, str], str] = {}

    def _tail(self, parent: int) -> tuple[str, list[tuple[str, str]]]:
        if parent not in self._tails:
            path = [self._tree.siblings(level, parent // FAN ** (level - 1)) for level in range(1, self._tree.height)]
            self._tails[parent] = "".join(b + a for b, a in path) + self._above, path + self._upper
        return self._tails[parent]

    def prove(self, place: int, claimed: str) -> tuple[str, str]:
        """Digest of the leaf's siblings up to the root, and the root that ``claimed`` leads to from there."""
        if not self._tree.height:
            return _digest(self._above), fold(claimed, self._upper)
        before, after = self._tree.siblings(0, place)
        parent = place // FAN
        text, path = self._tail(parent)
        joined = (parent, _digest(before + claimed + after))
        if joined not in self._folded:
            self._folded[joined] = fold(joined[1], path)
        return _digest(before + after + text), self._folded[joined]


def leaf(fields: dict[str, Column]) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike."""
    one = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[one(c) for c in fields.values()]).cast("binary"), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number within ``tree`` in ascending ``order`` (nulls first), and ``size``, the
    rows of the tree.  The whole table is sorted in parallel; a tree may reach over many tasks, and rows that are
    equal in ``order`` as well."""
    count = partitions(rows.sparkSession)
    keys = ["tree", *order, "salt"]
    rows = rows.withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
    at = F.monotonically_increasing_id()  # number of the task, then 33 bits for the row within it
    laid = stored(rows.repartitionByRange(count, *keys).sortWithinPartitions(*keys).drop("salt")
                  .withColumn("task", F.shiftright(at, 33)).withColumn("row", at.bitwiseAND(F.lit((1 << 33) - 1))), "leaves")
    runs = laid.groupBy(F.col("tree").alias("run_tree"), F.col("task").alias("run_task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    shifts = runs.selectExpr("run_tree", "run_task", "sum(n) over (partition by run_tree order by run_task) - n - first as shift",
                             "sum(n) over (partition by run_tree) as size")
    same = F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("task") == F.col("run_task"))
    return laid.join(shifts, same).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift", "run_tree", "run_task")


def _grown(nodes: DataFrame) -> DataFrame:
    """The stored subtrees over ``nodes`` (tree, place, size, digest), with the place and digest of their roots."""
    def grow(rows: pa.Table) -> pa.Table:
        size = rows.column("size")[0].as_py()
        order = np.argsort(rows.column("place").to_numpy())
        tree = Subtree.over(rows.column("digest").take(order).to_pylist(), height_of(size))
        return pa.table({"tree": rows.column("tree")[:1], "place": rows.column("block")[:1], "size": pa.array([-(-size // FAN ** HEIGHT)]),
                         "digest": [tree.get(tree.height, 0)], "height": pa.array([tree.height], pa.int32()),
                         "count": pa.array([tree.count], pa.int32()), "nodes": pa.array([bytes(tree.nodes)], pa.binary())})

    return stored(nodes.select("tree", "place", "size", "digest", _block().alias("block")).groupBy("tree", "block").applyInArrow(
        grow, _SUBTREE), "subtrees")


def _block() -> Column:
    return F.floor(F.col("place") / FAN ** HEIGHT)


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """Subtrees over ``nodes``, over their roots, and so on until every tree has one root."""
    floors = [_grown(nodes)]
    while not floors[-1].where("size > 1").isEmpty():
        floors.append(_grown(floors[-1].where("size > 1")))
    return floors


def _roots(floors: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.where("size = 1").select("tree", "digest") for f in floors])


def _joined(members: DataFrame, subtrees: DataFrame, make: Callable, columns: str) -> DataFrame:
    """``make(tree, subtree, path, rows, first)`` for the members of each stored subtree: its row, its nodes, the path
    from its root up, the members' rows and the place of its first leaf."""
    def call(rows: pa.Table, found: pa.Table) -> pa.Table:
        (tree,) = found.to_pylist()
        path = [(step["before"], step["after"]) for step in tree["path"]]
        return make(tree, Subtree(tree["nodes"], tree["height"], tree["count"]), path, rows, tree["place"] * FAN ** HEIGHT)

    own = members.withColumn("block", _block()).groupBy("tree", "block")
    return own.cogroup(subtrees.withColumn("block", F.col("place")).groupBy("tree", "block")).applyInArrow(call, columns)


def _paths(subtree: Subtree, path: list[tuple[str, str]], rows: pa.Table, first: int) -> pa.Array:
    found = [subtree.path(place - first) + path for place in rows.column("place").to_pylist()]
    return pa.array([[{"before": b, "after": a} for b, a in steps] for steps in found], _PATH_TYPE)


def _with_paths(floors: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest subtrees with ``path``, from their root to that of the dataset, and ``subroot``, the root of their tree;
    ``ends`` has both for each tree (``end``)."""
    def extend(tree: dict, subtree: Subtree, path: list, rows: pa.Table, first: int) -> pa.Table:
        known = rows.drop_columns(["block"]).append_column("path", _paths(subtree, path, rows, first))
        return known.append_column("subroot", pa.array([tree["subroot"]] * len(rows), pa.string()))

    known = None
    for floor in reversed(floors):
        last = floor.where("size = 1").join(ends, F.col("tree").eqNullSafe(F.col("end"))).drop("end").select(*floor.columns, "path", "subroot")
        if known is not None:
            last = last.unionByName(_joined(floor.where("size > 1"), known, extend, f"{_SUBTREE}, path {_PATH}, subroot string"))
        known = stored(last, "paths")
    return known


@dataclass
class Manifest:
    """``leaves``: the rows (tree, place, key, digest, claimed); ``subtrees``: the stored subtrees over them, with
    the root of their group and their path to the root of the dataset; ``root``: the latter, null without rows."""

    leaves: DataFrame
    subtrees: DataFrame
    root: str | None


def build(rows: DataFrame, group: str = "source", key: str = "doc_id", fields: tuple[str, ...] = FIELDS,
          claims: dict[str, Column] | None = None) -> Manifest:
    """Manifest over ``rows``, whose ``fields`` are proved.

    Leaves are ordered by ``key`` within their group, and groups by their name in bytes; nulls come first.
    Rows with equal keys follow in order of their digests, so the root depends on nothing but the rows' values.
    ``claims`` gives other values to some fields: the leaves they would make are kept as ``claimed``, to be checked
    against the manifest by ``prove``.
    """
    own = {f: F.col(f) for f in fields}
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), leaf(own).alias("digest"),
                         leaf(own | (claims or {})).alias("claimed"))
    placed = _placed(stored(leaves, "digests"), ["key", "digest"])
    floors = _floors(placed)
    above = _placed(_roots(floors).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    upper = _floors(above)
    top = rows.sparkSession.createDataFrame([("", [], None)], f"end string, path {_PATH}, subroot string")

    def extend(tree: dict, subtree: Subtree, path: list, members: pa.Table, first: int) -> pa.Table:
        return pa.table({"end": members.column("group"), "path": _paths(subtree, path, members, first), "subroot": members.column("digest")})

    groups = _joined(above.select("tree", "place", "group", "digest"), _with_paths(upper, top), extend, f"end string, path {_PATH}, subroot string")
    root = _roots(upper).first()
    return Manifest(placed, _with_paths(floors, groups), root and root.digest)


def prove(manifest: Manifest) -> DataFrame:
    """Proof and check of every leaf: ``key``, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof_sha256`` (digest of
    its siblings' digests up to the root), ``folded_root`` (where its claimed values lead) and ``verified``."""
    def check(tree: dict, subtree: Subtree, path: list, rows: pa.Table, first: int) -> pa.Table:
        prover = _Prover(subtree, path)
        found = [prover.prove(p - first, c) for p, c in zip(rows.column("place").to_pylist(), rows.column("claimed").to_pylist())]
        return pa.table({"key": rows.column("key"), "leaf": rows.column("digest"), "subroot": pa.array([tree["subroot"]] * len(rows), pa.string()),
                         "proof_sha256": pa.array([f[0] for f in found], pa.string()),
                         "folded_root": pa.array([f[1] for f in found], pa.string())})

    kind = manifest.leaves.schema["key"].dataType.simpleString()
    rows = _joined(manifest.leaves.select("tree", "place", "key", "digest", "claimed"), manifest.subtrees, check,
                   f"key {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return rows.select("key", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
