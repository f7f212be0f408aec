"""Texts and pages that are hard on a parser, and lines that only look alike.
All of them are made up for these tests."""

from __future__ import annotations

import random
import time

import pytest

from shelfrank.llm import main_text, private_data, template_lines


def test_numbers_of_any_length():
    spans = private_data.find_private("0" * 5000 + ".1.2.3 and 1.2.3." + "9" * 5000)
    assert spans == [("ip", 0, 5006)]


@pytest.mark.parametrize("part", ["1://a.", "a@", "1.2.", "4 4-", "+1(", "token=", "x://b.c "])
def test_long_repeats_take_linear_time(part):
    started = time.process_time()
    private_data.find_private(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 30


def blocks(page):
    return [(text, sorted(above)) for _, above, text, _ in main_text.leaf_blocks(page)]


def test_line_break_at_the_start_of_a_block():
    page = '<div class="ad">Buy</div><article><p><br>Real text<br>goes on</article><div class="ad"><br>Buy now</div>'
    found = blocks(page)
    assert [text for text, _ in found] == ["Buy", "Real text goes on", "Buy now"]
    assert "<article>" in found[1][1] and "ad" not in found[1][1]
    assert "ad" in found[2][1] and "<article>" not in found[2][1]


@pytest.mark.parametrize("part", ["<a ", "<", "<!", "<p class='x", "</"])
def test_tags_without_an_end_take_linear_time(part):
    started = time.process_time()
    found = blocks("<p>Some text</p> " + part * (1_000_000 // len(part)))
    assert found[0][0] == "Some text"
    assert time.process_time() - started < 30


def test_comment_without_an_end_hides_the_rest():
    assert [text for text, _ in blocks("<p>Seen</p><!-- not <b>this</b> or that")] == ["Seen"]


@pytest.mark.parametrize("size", [12, 400])
def test_lines_that_only_start_alike_stay(spark, size):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(4))
    texts = [(k, f"He said that {word()} {word()}\nHe said that {word()}") for k in range(size)]
    found = template_lines.drop_template_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {x.n_dropped for x in found} == {0}
