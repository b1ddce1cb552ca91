"""Near duplicates among made-up texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import sketch_dedup


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute(rows, least=85):
    sets, root = [shingle_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= least * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc)
    for i, (doc, _) in enumerate(rows):
        smallest = min((d for d in ids[find(i)] if d is not None), default=None)
        yield doc, len(sets[i]), smallest, smallest == doc


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two\fwords", "É x y", "é x y", "a a a a a a", "a a a", "nul\x00 b c", "x " * 30_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(3, 300))) for _ in range(40)]
    for size, most in ((400, 30), (60, 6), (120, 40)):  # copies with ever more changes, some just beyond a link
        base = rng.choices(words, k=size)
        for changes in range(most):
            copy = list(base)
            for at in rng.sample(range(size), changes // 2):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy).upper() if changes % 2 else "\n".join(copy))
    passage = " ".join(rng.choices(words, k=100))
    texts += [f"{passage} {' '.join(rng.choices(words, k=rng.randint(5, 60)))}" for _ in range(40)]  # long shared passages
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    return rows + [(None, texts[60]), (None, "no id"), (None, None), rows[70], rows[70], (rows[71][0], texts[90]), (rows[71][0], "other text of that id")]


@pytest.mark.parametrize("small", [False, True])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, rows, small):
    if small:  # so that buckets and groups of some texts are cut into blocks
        monkeypatch.setattr(sketch_dedup, "BUCKET", 4)
        monkeypatch.setattr(sketch_dedup, "SHINGLES", 900)
    frame = spark.createDataFrame([(i, t, b"x", 1) for i, t in rows], "doc_id long, text string, node binary, root int").repartition(7)
    found = sketch_dedup.near_duplicates(frame).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(brute(rows), key=repr)


def test_no_rows(spark):
    assert sketch_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_differing_bits_tell_similarities_apart():
    rng = np.random.default_rng(0)
    most = sketch_dedup.most_different_bits(0.85)

    def bits(similarity):
        found = []
        for _ in range(200):
            values = rng.choice(2 ** 62, 2000, replace=False).astype(np.uint64)
            common = round(1000 * 2 * similarity / (1 + similarity))
            sets = [np.sort(values[:1000]), np.sort(values[1000 - common:2000 - common])]
            a, b = sketch_dedup.odd_sketches(sketch_dedup.samples(sets))
            found.append(int(np.bitwise_count(a ^ b).sum()))
        return np.array(found)
    assert bits(0.85).max() <= most and (bits(0.5) <= most).mean() < 0.1 and (bits(0.2) <= most).mean() == 0


def test_shingles_ignore_only_the_case_of_ascii_letters():
    a, b, c, none = sketch_dedup.shingles(pa.array(["before the slice", "É X y", " É x\tY\n", "é x y", " "])[1:])
    assert a.tolist() == b.tolist() != c.tolist() and not len(none)
