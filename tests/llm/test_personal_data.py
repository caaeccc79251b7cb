"""Personal data against a plain reading of the patterns. All addresses, numbers and texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from soundreel.llm.personal_data import find_personal_data, may_hide, plain_spans, text_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _by_patterns(text: str) -> dict:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return {
        "email": [m.span() for m in EMAIL.finditer(text)],
        "ip": [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


@pytest.mark.parametrize("letters", ["ab.@-1234+ ()%é", "0123456789" * 3 + " -.+", "a@.", "1. "])
def test_plain_spans_match_the_patterns(letters):
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 50)))
        assert plain_spans(text) == _by_patterns(text), text


@pytest.mark.parametrize("text, found", [
    ("mail bob [at] example [dot] com now", "bob [at] example [dot] com"),
    ("jo.smith at mail dot example dot org please", "jo.smith at mail dot example dot org"),
    ("to ｂｏｂ＠ｅｘａｍｐｌｅ．ｃｏｍ!", "ｂｏｂ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("Cyrillic bоb@example.com", "bоb@example.com"),
    ("hidden bob@ex​ample.com here", "bob@ex​ample.com"),
    ("call plus four four two zero seven nine four six zero one two three", "plus four four two zero seven nine four six zero one two three"),
    ("from 192 dot 168 dot 1 dot 77.", "192 dot 168 dot 1 dot 77"),
    ("card ４１１１ １１１１ １１１１ １１１１", "４１１１ １１１１ １１１１ １１１１"),
    ("card 4111 1111 1111 one one one one", "4111 1111 1111 one one one one"),
])
def test_disguises_are_mapped_back(text, found):
    hidden = [text[s["start"] : s["end"]] for s in text_spans(text) if s["disguised"]]
    assert hidden == [found] and may_hide(pa.array([text])).to_pylist() == [True]


@pytest.mark.parametrize("text", ["look at the dot on the map", "visit us at example.com", "one two three go", "the dot com bubble", "at 5 dot matrix printers", "", "²ª"])
def test_ordinary_texts_hide_nothing(text):
    assert text_spans(text) == []


def test_long_texts_are_read_in_one_pass():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, " " * 300_000, "1." * 100_000, "[ " * 100_000, "one " * 80_000, "+1" * 100_000):
        text_spans(text)  # would take hours if any pattern started anew from each character


def test_rows_pass_through_whatever_their_columns(spark):
    rows = [(1, "a@b.co", "x"), (1, "a@b.co", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert sorted((str(r["row"]["doc_id"]), len(r["spans"]), str(r["row"]["spans"])) for r in found) == [("1", 1, "x"), ("1", 1, "x"), ("2", 0, "y"), ("None", 0, "None")]
    assert find_personal_data(docs.limit(0)).count() == 0
