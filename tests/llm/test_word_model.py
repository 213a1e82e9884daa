"""The word model against a plain version in Python that holds the whole model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelmart.llm import word_model

UPPER = {c: c + 32 for c in range(65, 91)}
END = None


def tokens(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)), END]


class PlainModel:
    def __init__(self, texts: list[str | None]):
        self.words, self.after = Counter(), defaultdict(Counter)
        for t in map(tokens, texts):
            self.words.update(t)
            for a, b in zip(t[:-1], t[1:], strict=True):
                self.after[a][b] += 1
        self.total = self.words.total()
        self.word_slope = self.slope(self.words.values())
        self.pair_slope = self.slope([n for c in self.after.values() for n in c.values()])

    @staticmethod
    def slope(counts) -> float:
        points = [(math.log(r), math.log(n)) for r, n in Counter(counts).items() if r <= word_model.FITTED]
        slope = np.polyfit(*zip(*points, strict=True), 1)[0] if len(points) > 1 else 0
        return slope if slope < -1 else word_model.USUAL_SLOPE

    @cache
    def alone(self, word) -> float:
        def p(n: int) -> float:
            return (1 + 1 / n) ** (self.word_slope + 1) * n / self.total
        return p(self.words[word]) if word in self.words else 1 - sum(map(p, self.words.values())) if self.total else 1.0

    @cache
    def after_word(self, before, word) -> float:
        seen = self.after.get(before, Counter())

        def p(n: int) -> float:
            return (1 + 1 / n) ** (self.pair_slope + 1) * n / seen.total()
        if word in seen:
            return p(seen[word])
        left = 1 - sum(map(p, seen.values()))
        return left / (1 - sum(map(self.alone, seen))) * self.alone(word)

    def score(self, text: str | None) -> float:
        t = tokens(text)
        return math.log10(self.alone(t[0])) + sum(math.log10(self.after_word(a, b)) for a, b in zip(t[:-1], t[1:], strict=True))

    def base(self, text: str | None) -> float:
        return sum(math.log10((self.words[w] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))) for w in tokens(text))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "river", "ÉTÉ", "été", "stone,", "a\x1cb", "日本", *[f"w{int(rng.paretovariate(0.7))}" for _ in range(400)]]
    made = [(k, " \n\t"[k % 3].join(rng.choices(words[:7] if k % 2 else words, k=rng.randrange(40))), k % 5 != 1) for k in range(200)]
    # Odd rows: nulls, empty and very long texts, repeated ids and rows, a row that nobody says to learn.
    return [*made, (None, "no id", True), (300, None, True), (301, "", False), (302, "river " * 50_000, False), (303, "stone", None), made[4], made[4], (1, "another text", False)]


@pytest.mark.parametrize("parts", [50, word_model.PART])
def test_scores_agree_with_a_plain_model(spark, rows, monkeypatch, parts):
    monkeypatch.setattr(word_model, "PART", parts * 100)
    docs = spark.createDataFrame([(*r, 1.0, 2) for r in rows], "doc_id long, text string, learn boolean, score double, row int")
    model = PlainModel([t for _, t, learn in rows if learn])
    found = word_model.text_probabilities(docs, F.col("learn")).collect()
    assert {r.train_tokens for r in found} == {model.total}

    def key(r) -> tuple:
        return (r[0] is None, r[0] or 0, r[1], r[2], r[3])

    got = sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found), key=key)
    expected = sorted(((i, len(tokens(t)), sum(w in model.words for w in tokens(t)), round(model.base(t), 6), round(model.score(t), 6)) for i, t, _ in rows), key=key)
    assert len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-6, abs=1e-5)


def test_probabilities_after_each_word_come_to_one(rows):
    model = PlainModel([t for _, t, learn in rows if learn])
    for before in ["river", "the", "stone,"]:
        assert sum(model.after_word(before, w) for w in [*model.words, "never seen"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {(r.train_tokens, r.base_score, r.score) for r in word_model.text_probabilities(docs, F.lit(False)).collect()} == {(0, 0.0, 0.0)}
    assert word_model.text_probabilities(docs.where("false"), F.lit(True)).count() == 0
