"""Language identification by words, with character n-grams for unseen words.

Each known word adds its log frequency in every language. An unseen word is scored
by its longest character n-grams that training has seen, five characters down to
one. Training reads a bounded sample of labelled documents for each language; the
prediction sees nothing but the text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import expand, held_out, read_table, slices, split_words, written

LETTERS = re.compile(r"[^\W\d_]+")  # and signs such as ½ or ², which words_of() takes out
SAMPLE = 4_000       # labelled documents read for each language, about
LONGEST = 5
RAREST = 1e-6        # least share of a language's words or n-grams to be kept: at most a million each
STEADY_WORDS = 20    # words from which on more text makes the score no surer
UNKNOWN = "und"


def words_of(token: str) -> list[str]:
    """Runs of letters."""
    if token.isalpha():
        return [token]
    return [w for run in LETTERS.findall(token) for w in ("".join(c if c.isalpha() else " " for c in run).split() if not run.isalpha() else [run])]



@dataclass
class LogFrequencies:
    """Row of each item in ``values``, which has a column for each language."""

    values: np.ndarray
    rows: dict[str, int]


@dataclass
class LanguageModel:
    languages: list[str]
    words: LogFrequencies
    grams: LogFrequencies

    def word(self, word: str) -> np.ndarray:
        """Log likelihood of a word in each language."""
        if (row := self.words.rows.get(word)) is not None:
            return self.words.values[row]
        marked = f"^{word}$"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            seen = [r for i in range(len(marked) - n + 1) if (r := self.grams.rows.get(marked[i:i + n])) is not None]
            if seen:
                return self.grams.values[seen].mean(0)
        return np.zeros(len(self.languages))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and the model's share of belief in it."""
        rows, codes, words = split_words(pc.utf8_lower(texts))
        ids: dict[str, int] = {}
        parts = [[ids.setdefault(t, len(ids)) for t in words_of(w)] for w in words]
        rows, codes = expand(parts, rows, codes)
        n = np.bincount(rows, minlength=len(texts))
        if not self.languages or not ids:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        table = np.array([self.word(w) for w in ids])
        sums = np.stack([np.bincount(rows, weights=table[codes, k], minlength=len(texts)) for k in range(len(self.languages))], 1)
        evidence = sums * (np.minimum(n, STEADY_WORDS) / np.maximum(n, 1))[:, None]
        belief = np.exp(evidence - evidence.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        best = sums.argmax(1)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, n, strict=True)],
                np.where(n > 0, belief[np.arange(len(best)), best], 0.0))


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Learns from about ``sample`` documents of each language, chosen by a hash of
    the id. Rows with a null language are not used; with none left the model is
    empty and answers ``und``."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).where("lang IS NOT NULL")
    sizes = written(labelled.groupBy("lang").count(), "language-sizes")
    chosen = (labelled.join(sizes, "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * sample / F.col("count"))
              .select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            of = langs.indices.to_numpy(zero_copy_only=False)
            for at, part in slices(batch.column(1)):
                rows, codes, words = split_words(pc.utf8_lower(part))
                pairs, n = np.unique(of[at + rows].astype(np.int64) * max(len(words), 1) + codes, return_counts=True)
                found = [(k // len(words), t, c) for k, c in zip(pairs.tolist(), n.tolist(), strict=True) for t in words_of(words[k % len(words)])]
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array([k for k, _, _ in found], pa.int32())),
                     pa.array([t for _, t, _ in found], pa.string()), pa.array([c for _, _, c in found], pa.int64())], ["lang", "item", "n"])

    words = written(chosen.mapInArrow(count, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")), "word-counts")
    marked = F.concat(F.lit("^"), "item", F.lit("$"))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("item") + 3 - n, F.lit(1))), lambda i: F.substring(marked, i, n))))
    counts = written(words.select("lang", F.explode(grams).alias("item"), "n").groupBy("lang", "item").agg(F.sum("n").alias("n")), "ngram-counts")
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    return LanguageModel(languages, _frequencies(words, languages, 2), _frequencies(counts, languages, 1))


def _frequencies(counts: DataFrame, languages: list[str], fewest: int) -> LogFrequencies:
    """Log frequency of each item in each language. Only items with a share of at
    least ``RAREST`` in some language come to the driver."""
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.greatest(F.lit(fewest), F.col("total") * RAREST))  # a row for each language
    total = {r.lang: r.total for r in totals.collect()}
    at = {lang: k for k, lang in enumerate(languages)}
    rows: dict[str, int] = {}
    cells = [(rows.setdefault(r.item, len(rows)), at[r.lang], r.n) for r in frequent.select("item", "lang", "n").toLocalIterator()]
    values = np.full((len(rows), len(languages)), 0.1)
    if cells:
        row, column, n = np.array(cells).T
        values[row, column] = n
    return LogFrequencies(np.log(values / np.array([total.get(lang, 1) for lang in languages], float)), rows)


def identify(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) for each text; null and letterless texts: und, 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(part) for _, part in slices(texts)]
        langs = [x for part, _ in found for x in part]
        scores = np.concatenate([s for _, s in found]) if found else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
