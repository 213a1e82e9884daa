"""The whole pipeline on a small made-up corpus with odd rows, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from funnelmart.llm import simhash

WORDS = "water house river stone green walk under light paper cloud garden window summer winter".split()


def text(rng: random.Random, sentences: int) -> str:
    return "".join(" ".join(rng.choices(WORDS, k=9)) + f" {rng.randrange(10**9)}. " for _ in range(sentences))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(4)
    shared = text(rng, 7)
    rows = [(k, text(rng, rng.randrange(3, 12)), "en", f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, text(rng, 4) + "what a blorp. " + text(rng, 4), "en", "s0") for k in range(30)]  # "blorp" plays the insult
    rows += [(200, text(rng, 4) + shared + text(rng, 4), "en", "s1"), (201, text(rng, 4) + shared + text(rng, 4), "en", "s2")]
    rows += [(300 + k, rows[3][1], "en", "s0") for k in range(5)]
    rows += [(400, None, None, None), (401, "", "en", "s1"), (None, text(rng, 3), "en", "s1"), (402, "x", None, "s2"), rows[7], rows[7]]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Columns named like those that the operators add.
    (spark.createDataFrame([(*r, len(r[1] or ""), 0.5, "c", 3) for r in rows],
                           "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string, size int")
     .write.parquet(f"{path}/documents.parquet"))
    spark.createDataFrame([(k, 1, int(k >= 100)) for k in [*range(60), *range(100, 130)]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    clean = {*range(60), 200, 201}
    assert not ids["toxicity"] & set(range(100, 130)) and clean <= ids["toxicity"]
    passages = {r.doc_id: r.text for r in kept["line dedup"]}
    assert clean <= set(passages) and len(passages[201]) < len(passages[200])
    assert not set(range(300, 305)) & ids["near duplicates"] and clean <= ids["near duplicates"]
    assert all(r.length > 0 for r in kept["packing"])
    assert {r.doc_id for r in kept["source mix"]} == ids["packing"]


def test_unique_texts_stay_when_their_id_is_shared(spark):
    rng = random.Random(9)
    a, b = text(rng, 8), text(rng, 8)
    docs = spark.createDataFrame([(3, a, 1), (7, a, 2), (7, b, 3), (8, b, 4), (9, text(rng, 8), 5), (None, a, 6)], "doc_id long, text string, print int")
    stay = simhash.without_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert {r.print for r in stay.collect()} == {1, 3, 5, 6}
