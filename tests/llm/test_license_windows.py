"""The licence scan against every window of every text."""

from __future__ import annotations

import random

import pytest

from soundreel.llm import license_scan

# Made-up notices; the second one repeats some of its word pairs.
NOTICES = {
    "plain": "you may copy share and change this small program if its author is named in each copy",
    "repeating": "this work and this text and this work may be used and this text may be sold by all who name us",
}


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


def _best_dice(text: str, notice: str) -> float:
    pairs, known = _pairs(text.split()), set(_pairs(notice.split()))
    best = 0.0
    for first in range(len(pairs)):
        window = set()
        for pair in pairs[first:]:
            window.add(pair)
            best = max(best, 2 * len(window & known) / (len(window) + len(known)))
    return best


def _altered(notice: str, rng: random.Random) -> str:
    """The notice within other words, with some of its own left out, replaced, doubled or followed by others."""
    words = []
    for word in notice.split():
        change = rng.random() * 4
        words += [] if change < 0.1 else ["river"] if change < 0.2 else [word, word] if change < 0.3 else [word, "stone"] if change < 0.4 else [word]
    around = lambda: [rng.choice("old house by the river and this stone may be".split()) for _ in range(rng.randrange(12))]
    return " ".join(around() + words + around())


@pytest.mark.parametrize("name", sorted(NOTICES))
def test_best_window_of_each_text(spark, name):
    rng = random.Random(4)
    texts = [_altered(NOTICES[name], rng) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in license_scan.scan_licenses(docs, templates={name: NOTICES[name]}).collect():
        found[r["doc_id"]] = max(r["dice"], found.get(r["doc_id"], 0))
    best = {i: _best_dice(text, NOTICES[name]) for i, text in enumerate(texts)}
    wanted = {i: pytest.approx(dice) for i, dice in best.items() if dice >= license_scan.MIN_DICE}
    assert 50 < len(wanted) < 350
    if name == "plain":
        assert found == wanted
    else:  # repeats can shift the chosen window a little, but never to a better score than there is
        assert all(license_scan.MIN_DICE <= dice <= best[i] + 1e-9 for i, dice in found.items())
        assert sum(found.get(i) == dice for i, dice in wanted.items()) >= 0.99 * len(wanted)
