"""The trained models against plain restatements on small made-up examples."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from shelfrank.llm import quality
from shelfrank.llm.main_text import Field


def random_field(draw):
    field = Field()
    field.weights = {name: draw.uniform(-2, 2) for name in "abcdef"}
    field.steps = [[draw.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
    blocks = [draw.sample("abcdef", draw.randint(1, 3)) for _ in range(draw.randint(1, 7))]
    return field, blocks


def path_score(field, blocks, labels):
    own = sum(label * sum(field.weights[x] for x in features) for features, label in zip(blocks, labels))
    return own + sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))


def test_decoding_equals_the_best_of_all_label_sequences():
    draw = random.Random(4)
    for _ in range(50):
        field, blocks = random_field(draw)
        paths = list(product((0, 1), repeat=len(blocks)))
        best = max(path_score(field, blocks, path) for path in paths)
        assert path_score(field, blocks, field.decode(blocks)) == pytest.approx(best)


def test_learning_follows_the_gradient_over_all_label_sequences():
    draw = random.Random(5)
    for _ in range(20):
        field, blocks = random_field(draw)
        blocks = [list(dict.fromkeys(features)) for features in blocks]
        labels = [draw.randint(0, 1) for _ in blocks]
        paths = list(product((0, 1), repeat=len(blocks)))
        odds = np.exp([path_score(field, blocks, path) for path in paths])
        odds /= odds.sum()
        expected = dict(field.weights)
        for k, features in enumerate(blocks):
            for x in features:
                expected[x] += 0.1 * (labels[k] - sum(p * path[k] for p, path in zip(odds, paths)))
        steps = [list(row) for row in field.steps]
        for a, b in product((0, 1), repeat=2):
            count = lambda path: sum(pair == (a, b) for pair in zip(path, path[1:]))
            steps[a][b] += 0.1 * (count(labels) - sum(p * count(path) for p, path in zip(odds, paths))) / len(blocks)
        field.learn(blocks, labels, 0.1, decay=0)
        assert field.weights == pytest.approx(expected)
        assert np.allclose(field.steps, steps)


def test_regularised_leader_equals_a_plain_loop():
    draw = np.random.default_rng(6)
    examples = []
    for _ in range(40):
        index = draw.choice(12, 4, replace=False).astype(np.uint32)
        examples.append((index, draw.uniform(0, 1, 4).astype(np.float32), int(index.min() < 3)))
    alpha, beta, l1, l2 = 0.5, 1.0, 0.05, 0.05
    z, n = dict.fromkeys(range(12), 0.0), dict.fromkeys(range(12), 0.0)

    def weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for epoch in range(3):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            index, values, label = examples[k]
            known = {int(i): weight(int(i)) for i in index}
            guess = 1 / (1 + math.exp(-sum(known[int(i)] * float(v) for i, v in zip(index, values))))
            for i, v in zip(map(int, index), map(float, values)):
                slope = (guess - label) * v
                z[i] += slope - (math.sqrt(n[i] + slope**2) - math.sqrt(n[i])) / alpha * known[i]
                n[i] += slope**2
    found = quality.train(examples, 3, alpha, beta, l1, l2)
    assert np.allclose(found[:12], [weight(i) for i in range(12)], atol=1e-5)
    assert not found[12:].any() and found[:12].any()
