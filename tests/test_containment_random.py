"""Row-key containment matching against a brute force on random made-up keys."""

from __future__ import annotations

import random

import pytest

from shelfrank.operators import joins


def random_case(seed: int):
    rng = random.Random(seed)
    alphabet = "0123_"
    ids = []
    for _ in range(40):
        pid = rng.choice([1, 2])
        ids.append((pid, "".join(rng.choice("0123") for _ in range(rng.randint(1, 4))), rng.randint(1, 500)))
    ids.append((2, "", 0))
    facts = [(rng.choice([1, 2, 3]), "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))), f"t{i}")
             for i in range(400)]
    facts.append((2, None, "tnull"))
    return ids, facts


def brute(ids, facts, first_only):
    best = {}
    for pid, product, ordinal in ids:
        if product:
            key = (pid, product)
            best[key] = min(ordinal, best.get(key, ordinal))
    out = []
    for pid, rowkey, t in facts:
        if rowkey is None:
            continue
        hits = [(o, p) for (q, p), o in best.items() if q == pid and p in rowkey]
        if not hits:
            continue
        if first_only:
            out.append((pid, rowkey, t, min(hits)[1]))
        else:
            out.extend((pid, rowkey, t, p) for _, p in hits)
    return sorted(out)


@pytest.mark.parametrize("seed", [3, 17])
@pytest.mark.parametrize("bound", [100, None])
@pytest.mark.parametrize("first_only", [True, False])
def test_matches_brute_force(spark, seed, bound, first_only):
    ids, facts = random_case(seed)
    id_df = spark.createDataFrame(ids, "platformID int, productID string, ordinal bigint")
    fact_df = spark.createDataFrame(facts, "platformID int, rowkey string, creationTime string")
    got = joins.rowkey_matches(fact_df, id_df, first_only, bound)
    rows = sorted((r.platformID, r.rowkey, r.creationTime, r.productID) for r in got.collect())
    assert rows == brute(ids, facts, first_only)
