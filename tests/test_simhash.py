"""SimHash queries against a plain-Python brute force of the definition."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from shelfrank.operators import skew
from tests.conftest import data_dir

MASK = (1 << 64) - 1


def py_token_hash(token: str) -> int:
    raw = token.encode("utf-16-be")
    units = [raw[i] * 256 + raw[i + 1] for i in range(0, len(raw), 2)]
    h = units[0] * 128
    for u in units:
        h = ((h * 1000003) ^ u) & MASK
    return h ^ len(units)


def py_fingerprint(text: str) -> tuple[int, str, int]:
    tokens = [t for t in re.split("[ \t\n\r\f]+", text) if t]
    votes = [0] * 64
    for t in tokens:
        h = py_token_hash(t)
        for i in range(64):
            votes[i] += 1 if (h >> i) & 1 else -1
    value = sum(1 << i for i in range(64) if votes[i] >= 0)
    bits = "".join("1" if v >= 0 else "0" for v in votes)
    return value, bits, len(tokens)


def signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def corpus(tables):
    return pq.read_table(f"{data_dir(tables)}/corpus_lines.parquet").to_pylist()


def brute_pairs(tables, d=3):
    docs = []
    for r in corpus(tables):
        value, _, n = py_fingerprint(r["text"])
        if n > 0:
            docs.append(((r["file_name"], r["line_no"]), value))
    docs.sort()
    out = set()
    for i in range(len(docs)):
        for j in range(i + 1, len(docs)):
            dist = bin(docs[i][1] ^ docs[j][1]).count("1")
            if dist <= d:
                out.add((docs[i][0][0], docs[i][0][1], docs[j][0][0], docs[j][0][1], dist))
    return out


def test_rows_of_a_heavy_key_are_dealt_out(spark):
    many = spark.range(1000).selectExpr("if(id < 900, 1L, id) AS k", "id AS v")
    few = spark.createDataFrame([(1, "a"), (950, "b"), (5000, "c")], "k long, w string")
    joined = skew.split_join(many, few, "k", [1])
    assert sorted(tuple(x) for x in joined.collect()) == sorted(tuple(x) for x in many.join(few, "k").collect())
    assert joined.columns == ["k", "v", "w"]


def test_copies_for_a_heavy_key_are_not_broadcast(spark, capsys):
    many, few = spark.range(1000).selectExpr("id % 10 AS k", "id AS v"), spark.range(10).selectExpr("id AS k")
    capsys.readouterr()
    skew.split_join(many, few, "k", [1]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def joins_on_index_keys(df, capsys):
    """The kinds of join by which the plan of ``df`` looks up fingerprints in the index."""
    capsys.readouterr()
    df.explain()
    return set(re.findall(r"(\w+Join) \[key_no", capsys.readouterr().out))
