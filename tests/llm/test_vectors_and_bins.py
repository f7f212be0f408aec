"""Whitening, hard negatives and bin packing against brute force, on made-up
rows with nulls, ties, repeated rows and further columns."""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import genetic_packing, negatives, packing, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, `key` string, x int, n long"


@pytest.fixture(scope="module")
def vectors():
    """Forty vectors of six entries, some of them equal, and rows that can't be used."""
    draw = np.random.default_rng(7)
    base = draw.normal(size=(40, 6)).astype(np.float32)
    base[10:14] = base[3]
    base[20:24] = base[21] / 2
    rows = [(k, x.tolist(), k % 3, "a", 1, 2) for k, x in enumerate(base)]
    unusable = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 5]
    return [*rows, rows[5], *((100 + k, x, 1, None, None, None) for k, x in enumerate(unusable)), (None, base[0].tolist(), None, "b", 1, 2)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, SCHEMA).repartition(3)


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_plain_covariance(table, vectors, count_copies):
    usable = [(i, np.floor(64 * np.array(v, float)).astype(int) + whitening.SHIFT) for i, v, *_ in vectors
              if v and None not in v and np.isfinite(v).all()]
    x = np.array([v for _, v in usable])
    fit = x if count_copies else np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    found = whitening.whiten(table, components=4, count_copies=count_copies).collect()
    assert len(found) == 4 * len(usable)
    assert {x.n for x in found} == {len(fit)} and max(x.identity_error for x in found) < 1e-9
    of_id = defaultdict(list)
    for row in found:
        of_id[row.vec_id, row.component].append(row)
    for component in range(1, 5):
        direction, variance = directions[:, -component], values[-component]
        sign = 0
        for i, v in usable:
            row = of_id[i, component][0]
            expected = (v - mean) @ direction / math.sqrt(variance)
            sign = sign or math.copysign(1, expected * row.whitened)
            assert row.whitened == pytest.approx(sign * expected, abs=1e-7)
            assert row.explained == pytest.approx(variance / values.sum(), rel=1e-9)
            assert int(row.deviation) == int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum())


def test_whitening_of_few_or_no_different_vectors(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], 1, "", 1, 1) for k in range(3)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    assert whitening.whiten(same.withColumn("embedding", F.lit(None).cast("array<float>"))).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k], 1, "", 1, 1) for k in range(5)], SCHEMA)
    assert {x.component for x in whitening.whiten(line).collect()} == {1}
    with pytest.raises(Exception, match="differ in length"):
        whitening.whiten(same.unionByName(spark.createDataFrame([(9, [1.0], 1, "", 1, 1)], SCHEMA)))


def expected_negatives(vectors, anchors, percent, k):
    rows = {i: (label, np.floor(negatives.STEPS * np.array(v, float)).astype(int)) for i, v, label, *_ in vectors
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    for anchor in filter(anchors, rows):
        label, x = rows[anchor]
        scores = sorted((-int(x @ y), i, other == label) for i, (other, y) in rows.items() if i != anchor)
        for high, positive, _ in [s for s in scores if s[2]][:k]:
            window = [s for s in scores if not s[2] and 100 * -s[0] <= 100 * -high and 100 * -s[0] >= percent * -high]
            yield from ((anchor, positive, rank, i, -high, -low) for rank, (low, i, _) in enumerate(window[:k], 1))


@pytest.mark.parametrize("percent", [80, 10])
def test_hard_negatives_equal_brute_force(table, vectors, percent, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 2 == 0, percent=percent).collect()
    expected = set(expected_negatives(vectors, lambda i: i % 2 == 0, percent, 5))
    assert len(expected) > 20
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)


def test_hard_negatives_without_rows(table):
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(table.where("label = 1"), F.lit(True)).count() == 0


def test_products_are_exact_for_large_numbers():
    left, right = np.array([[2**31 + 1, 3]]), np.array([[2**31 - 1, 5], [1, 1]])
    assert negatives.products(left, right).tolist() == [[(2**31 + 1) * (2**31 - 1) + 15, 2**31 + 4]]


def fewest(sizes, length):
    """Smallest number of bins, by trying every bin for every piece."""
    best = [len(sizes)]

    def place(k, free):
        if len(free) >= best[0]:
            return
        if k == len(sizes):
            best[0] = len(free)
            return
        for at in range(len(free)):
            if free[at] >= sizes[k]:
                place(k + 1, free[:at] + [free[at] - sizes[k]] + free[at + 1 :])
        place(k + 1, [*free, length - sizes[k]])

    place(0, [])
    return best[0]


def test_evolution_finds_fewer_bins_than_best_fit():
    draw, short, solved = np.random.default_rng(11), 0, 0
    for _ in range(150):
        sizes = np.sort(draw.integers(20, 60, 11))[::-1].astype(np.int32)
        first = genetic_packing.decreasing(sizes, 100)
        optimum = fewest(sizes.tolist(), 100)
        if first.max() + 1 > optimum:
            packings = [first, *(genetic_packing.decreasing(sizes, 100, draw) for _ in range(5))]
            for _ in range(4):
                packings = genetic_packing.evolve(sizes, packings, 100, optimum, draw)
            assert np.bincount(packings[0], sizes).max() <= 100
            assert packings[0].max() <= first.max()
            short += 1
            solved += packings[0].max() + 1 == optimum
    assert short > 5 and solved >= 0.8 * short, (short, solved)


def test_groups_islands_and_left_over_bins(spark, monkeypatch):
    draw = np.random.default_rng(2)
    pairs = draw.integers(26, 45, (60, 2))
    sizes = np.column_stack([pairs, 100 - pairs.sum(axis=1)]).ravel().tolist()
    items = spark.createDataFrame(list(enumerate(sizes)), "piece_id long, length long")
    rounds = []
    evolved = genetic_packing._evolved
    monkeypatch.setattr(genetic_packing, "_evolved", lambda *x: rounds.append(1) or evolved(*x))
    bins = defaultdict(list)
    for row in genetic_packing.fewest_bins(items, length=100, group=70).collect():
        bins[row.sequence_id].append((row.offset, sizes[row.piece_id]))
    assert rounds
    assert sorted(size for parts in bins.values() for _, size in parts) == sorted(sizes)
    for parts in bins.values():
        ends = list(itertools.accumulate(size for _, size in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert len(bins) <= 66


def test_packed_pieces_hold_every_token(spark):
    texts = [(1, "one two " * 40), (2, None), (3, ""), (3, ""), (None, "x"), (4, "word"), (5, "It's, 3.5. Yes! " * 9)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts], "doc_id long, text string, piece string")
    tokenizer = packing.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    expected = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, genetic_packing.END]) for i, t in texts)
    rows = genetic_packing.packed_pieces(docs, length=32, group=4).collect()
    held = defaultdict(int)
    for x in rows:
        held[x.sequence_id] += x.length
        assert x.start == 32 * x.piece and len(x.ids) == 4 * x.length
    assert max(held.values()) <= 32
    found = sorted((x.doc_id or 0, x.piece, np.frombuffer(x.ids, "<u4").tolist()) for x in rows)
    assert sorted((i, ids[s : s + 32]) for i, ids in expected for s in range(0, len(ids), 32)) == sorted((i, ids) for i, _, ids in found)
    assert genetic_packing.packed_pieces(docs.limit(0)).count() == 0
