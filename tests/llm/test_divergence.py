"""Differences between sources against a plain calculation in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from funnelmart.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plainly(rows: list[tuple], least: int, top: int) -> set[tuple]:
    rows = [tuple(x or "" for x in r) for r in rows]
    holding: dict = defaultdict(Counter)
    used: dict = defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        holding[lang].update(set(terms))
        used[lang, source].update(terms)
    out = set()
    for lang in {g[0] for g in used}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = [s for g, s in used if g == lang]
        whole = Counter()
        for s in sources:
            whole.update(used[lang, s])

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        of = {s: shares(used[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(x, sum(apart(of[s][t], of[x][t]) for t in kept)) for x in sources if x != s]
            terms = [(t, apart(of[s][t], q[t])) for t in kept if used[lang, s][t] and of[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most])}
    return out


def test_differences_are_exact(spark):
    rng = random.Random(5)
    words = ["the", "River", "HOUSE", "señal", "ÄRGER", "日本", "x", "a1b", "don't", "é", *[f"w{chr(97 + k)}" for k in range(26)]]
    rows = [(" ".join(rng.choices(words[k % 7:], k=rng.randrange(60))), f"l{k % 3}", f"s{k % 4}") for k in range(150)]
    # Odd rows: nulls, repeated rows, a language with one source, groups without terms, a very long text.
    rows += [(None, "l1", "s9"), ("river house", None, None), ("", "", "s1"), ("12 34", "l7", "s1"), ("x", "l7", "s2"), ("River " * 40_000, "l0", "s1"), *[rows[0]] * 12]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, rank int, term string")
    for least, top in ((10, 10), (2, 3), (1000, 10)):
        found = source_divergence(docs, least_docs=least, top=top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = found.collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plainly(rows, least, top)
    assert source_divergence(docs.where("false")).count() == 0
