"""Manifests over made-up rows against trees built without Spark."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridspark.llm import merkle

H = lambda text: sha256(text.encode()).hexdigest()


def leaf(row):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of some digests, and for each the steps (siblings before, after) up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for k, place in enumerate(at):
            run = runs[place // 3]
            paths[k].append(("".join(run[:place % 3]), "".join(run[place % 3 + 1:])))
        nodes, at = [H("".join(r)) for r in runs], [p // 3 for p in at]
    return nodes[0], paths


def brute(rows, tampered):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = own, *climb([leaf(r) for r in own])
    root, upper = climb([trees[n][1] for n in names])
    for name, above in zip(names, upper):
        own, subroot, paths = trees[name]
        for row, path in zip(own, paths):
            folded = leaf(tampered(row))
            for before, after in path + above:
                folded = H(before + folded + after)
            yield (row[0], leaf(row), subroot, root, H("".join(b + a for b, a in path + above)), folded, folded == root)


def tampered(row):
    return (*row[:4], row[4].replace("\n", "")) if row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[0] is not None else row


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_plain_trees(spark, monkeypatch, height):
    """Low subtrees, so that trees of a few rows reach over several floors of them."""
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rows = [(i * 7 % 101, "hot", "en", i, f"line {i}\nnext" if i % 3 else f"line {i}") for i in range(101)]
    rows += [(200 + i, f"s{i % 4}", None, None, "é\n🙂" * (i % 3)) for i in range(18)]
    rows += [(300, None, "fr", 1, None), (301, None, "fr", 1, "a\n"), (302, "", "", 0, ""), (400, "Ñ", "de", 2, "lone\n"), (401, "~", "de", 2, "x")]
    rows += [(5, "hot", "en", 1, "same id, other text"), (None, "hot", None, None, "b\n"), (None, "hot", None, None, "a\n")] + [(6, "copy", "en", 1, "twice\n")] * 4
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, digest string")
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    claims = {"text": F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = merkle.prove(merkle.build(frame.repartition(6), claims=claims)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(brute(rows, tampered), key=repr)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark):
    kind = "doc_id long, source string, lang string, n_chars int, text string"
    (only,) = merkle.prove(merkle.build(spark.createDataFrame([(1, "a", "en", 2, "hi")], kind))).collect()
    assert only.root == only.leaf == only.subroot == leaf((1, "a", "en", 2, "hi")) and only.verified and only.proof_sha256 == H("")
    none = merkle.build(spark.createDataFrame([], kind))
    assert none.root is None and merkle.prove(none).count() == 0


def test_nodes_fill_each_subtree_without_gaps():
    for height in range(merkle.HEIGHT + 1):
        places = sorted(p for level in merkle.addresses(height) for p in level)
        assert places == list(range((3 ** (height + 1) - 1) // 2))
    top, left = merkle.addresses(3)[3][0], merkle.addresses(3)[1][:3]
    assert top == 0 and merkle.addresses(3)[2] == [1, 2, 3] and left == [4, 8, 12]  # two levels, then nine trees of two
