"""Probability of texts under a word model with Katz backoff.

A word that followed the one before it in training gets its share of what followed there,
less a Good-Turing discount. What the discounts of a word's successors leave over goes to
all other words, in proportion to their own probability, scaled so that the whole comes to
exactly one. Words never seen share what the discounts of single words leave over.

The corpus is cut into blocks of documents. Each block sends every word and word pair that
it holds once to the tables of counts, which are partitioned by hash, and gets back the
totals. So neither a task nor the driver ever holds the model, and a pair that is common
everywhere is one entry for each block. Words are told apart by 64-bit hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import mix, read_table, slices, split_words, written

BLOCK = 1 << 23          # bytes of text
PART = 1_500_000         # tokens for each partition of the count tables
FITTED = 10              # lowest counts that the discounts are fitted to
USUAL_SLOPE = -2.0       # of the counts of counts, where there are too few to fit
WORDS, PAIRS = 1, 2      # the two count tables
MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Counted:
    """What is known of the training words before any text is scored."""

    tokens: int
    distinct: int
    word_slope: float
    pair_slope: float
    unseen: float  # probability of all words never seen together


def discount(count: np.ndarray, slope: float) -> np.ndarray:
    """Good-Turing's (r + 1) * n(r + 1) / (r * n(r)), with n on a line of this slope in log
    scale. Below one for every count, so that each word leaves something over."""
    return (1 + 1 / np.maximum(count, 1)) ** (slope + 1)


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows of about ``BLOCK`` bytes of text: ids, learned (trained on or not), n_tokens of
    each document; the hashes of distinct words; all tokens as places among these. The end
    of a text is a token, at place 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(2), BLOCK):
                rows, codes, words = split_words(pc.ascii_lower(part))
                n = np.bincount(rows, minlength=len(part)) + 1
                tokens = np.zeros(int(n.sum()), np.int32)
                tokens[np.arange(len(codes)) + rows] = codes + 1
                hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in ("", *words)), np.uint64, len(words) + 1)
                ends = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, batch.column(0).slice(at, len(part))), pa.ListArray.from_arrays(ends, batch.column(1).slice(at, len(part))),
                     pa.ListArray.from_arrays(ends, pa.array(n, pa.int64())), pa.array([hashes.tobytes()], pa.binary()), pa.array([tokens.tobytes()], pa.binary())],
                    ["ids", "learned", "n_tokens", "words", "tokens"])

    id_type = docs.schema[0].dataType.simpleString()
    return (docs.mapInArrow(cut, f"ids array<{id_type}>, learned array<boolean>, n_tokens array<long>, words binary, tokens binary")
            .withColumn("block", F.monotonically_increasing_id()))


@dataclass
class Block:
    """A block's tokens, its distinct words and pairs in order of their hashes, and where
    each token's word and pair stand there. First words of texts have no pair (-1)."""

    row: np.ndarray
    learned: np.ndarray
    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    before: np.ndarray

    @classmethod
    def read(cls, learned: pa.Array, n_tokens: pa.Array, words: bytes, tokens: bytes) -> Block:
        n = n_tokens.to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(n), dtype=np.int32), n)
        hashes, place = np.unique(np.frombuffer(words, np.uint64), return_inverse=True)
        word = place.astype(np.int32)[np.frombuffer(tokens, np.int32)]
        later = np.flatnonzero(np.diff(row, prepend=-1) == 0)
        pair = np.full(len(word), -1, np.int32)
        pairs, pair[later] = np.unique(mix(hashes[word[later - 1]] * MIXER + hashes[word[later]]), return_inverse=True)
        before = np.full(len(pairs), -1, np.int32)
        before[pair[later]] = word[later - 1]
        return cls(row, learned.to_numpy(zero_copy_only=False).astype(bool)[row], hashes, word, pairs, pair, before)

    def learned_counts(self, table: int) -> np.ndarray:
        if table == WORDS:
            return np.bincount(self.word[self.learned], minlength=len(self.words))
        return np.bincount(self.pair[self.learned & (self.pair >= 0)], minlength=len(self.pairs))


def _totals(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block, count table and part: the training totals of the block's words or
    pairs, in order of hash. One row of each part also has ``spread``: how many of its
    words or pairs have which total."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *columns in zip(*batch.columns, strict=True):
                held = Block.read(columns[0].values, columns[1].values, columns[2].as_py(), columns[3].as_py())
                for table, keys in ((WORDS, held.words), (PAIRS, held.pairs)):
                    n = held.learned_counts(table).astype(np.int32)
                    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                    ends = np.searchsorted(part, np.arange(parts + 1))
                    cuts = [(k, a, b) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.as_py()] * len(cuts), pa.int64()), pa.array([table] * len(cuts), pa.int32()), pa.array([k for k, _, _ in cuts], pa.int32()),
                         pa.array([keys[a:b].tobytes() for _, a, b in cuts], pa.binary()), pa.array([n[a:b].tobytes() for _, a, b in cuts], pa.binary())],
                        ["block", "table", "part", "keys", "n"])

    def count(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in asked["keys"]]
        n = np.concatenate([np.frombuffer(k.as_py(), np.int32) for k in asked["n"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, weights=n).astype(np.int64)
        counts, times = np.unique(total[total > 0], return_counts=True)
        spread = [[{"count": int(c), "times": int(t)} for c, t in zip(counts, times, strict=True)], *[None] * (len(keys) - 1)]
        answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": asked["block"], "table": asked["table"], "part": asked["part"], "totals": pa.array([a.tobytes() for a in answers], pa.binary()),
                         "spread": pa.array(spread, pa.list_(pa.struct({"count": pa.int64(), "times": pa.int64()})))})

    return (blocks.select("block", "learned", "n_tokens", "words", "tokens").mapInArrow(ask, "block long, table int, part int, keys binary, n binary")
            .groupBy("table", "part").applyInArrow(count, "block long, table int, part int, totals binary, spread array<struct<count: long, times: long>>"))


def _known(totals: DataFrame) -> Counted:
    """Fits the discounts to the counts of counts, and adds up what words leave over."""
    spread = totals.select("table", F.inline("spread")).groupBy("table", "count").agg(F.sum("times").alias("times"))
    lines = spread.where(F.col("count") <= FITTED).groupBy("table").agg(F.regr_slope(F.log("times"), F.log("count")).alias("slope"))
    slopes = {r.table: r.slope for r in lines.collect()}
    word_slope, pair_slope = (s if (s := slopes.get(t)) is not None and s < -1 and math.isfinite(s) else USUAL_SLOPE for t in (WORDS, PAIRS))
    left = F.col("count") * (1 - F.pow(1 + 1 / F.col("count"), F.lit(word_slope + 1)))
    r = spread.where(F.col("table") == WORDS).agg(F.sum(F.col("count") * F.col("times")), F.sum("times"), F.sum(left * F.col("times"))).first()
    return Counted(r[0] or 0, r[1] or 0, word_slope, pair_slope, r[2] / r[0] if r[0] else 1.0)


def _scored(blocks: DataFrame, totals: DataFrame, known: Counted) -> DataFrame:
    """Three kinds of rows. Documents (``history`` null): all but what backing off costs.
    Pairs never seen after a known word (``history``, ``times``). And, without a ``row``,
    what each history's successors in the block leave over (``left``) and take up of the
    words' own probability (``taken``)."""
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, answers, *columns in zip(*batch.columns, strict=True):
                held = Block.read(columns[0].values, columns[1].values, columns[2].as_py(), columns[3].as_py())
                found = {t: np.frombuffer(b"".join(a["totals"] for a in answers.as_py() if a["table"] == t), np.int64) for t in (WORDS, PAIRS)}
                yield from _score_block(block.as_py(), ids.values, held, found[WORDS], found[PAIRS], known)

    got = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("table", "part", "totals"))).alias("answers"))
    return (blocks.join(got, "block").select("block", "ids", "answers", "learned", "n_tokens", "words", "tokens")
            .mapInArrow(score, f"block long, row int, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, history long, times long, left double, taken double"))


def _score_block(block: int, ids: pa.Array, held: Block, words: np.ndarray, pairs: np.ndarray, known: Counted) -> Iterator[pa.RecordBatch]:
    n_docs, seen = len(ids), words > 0
    alone = np.where(seen, discount(words, known.word_slope) * words / max(known.tokens, 1), known.unseen)
    kept = discount(pairs, known.pair_slope)
    score = np.log10(alone)[held.word]
    paired = held.pair >= 0
    follows = np.flatnonzero(paired & (pairs[held.pair] > 0)) if len(pairs) else np.zeros(0, int)
    of = held.pair[follows]
    score[follows] = np.log10(kept[of] * pairs[of] / words[held.before[of]])
    backs = np.flatnonzero(paired & (pairs[held.pair] == 0)) if len(pairs) else np.zeros(0, int)
    history = held.before[held.pair[backs]]
    backs, history = backs[seen[history]], history[seen[history]]
    base = np.log10((words + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))[held.word]

    def by_doc(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(held.row, weights=values, minlength=n_docs)

    names = ["block", "row", "doc_id", "n_tokens", "n_known", "base_score", "score", "history", "times", "left", "taken"]
    whole, real = pa.int64(), pa.float64()
    types = [whole, pa.int32(), ids.type, whole, whole, real, real, whole, whole, real, real]

    def rows(n: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        columns["block"] = np.full(n, block)
        return pa.RecordBatch.from_arrays([pa.array(columns[c]).cast(t) if c in columns else pa.nulls(n, t) for c, t in zip(names, types, strict=True)], names)

    yield rows(n_docs, row=np.arange(n_docs), doc_id=ids, n_tokens=by_doc(None).astype(int), n_known=by_doc(seen[held.word]).astype(int), base_score=by_doc(base), score=by_doc(score))
    cells, times = np.unique(held.row[backs].astype(np.int64) * len(words) + history, return_counts=True)
    yield rows(len(cells), row=cells // len(words), history=held.words[cells % len(words)].view(np.int64), times=times)
    # A pair's total is spread over the blocks that hold it, so each pair counts once.
    here = held.learned_counts(PAIRS)
    learned = np.flatnonzero(here)
    word_of = np.zeros(len(pairs), np.int32)
    word_of[held.pair[paired]] = held.word[paired]
    before = held.before[learned]
    left = np.bincount(before, weights=here[learned] * (1 - kept[learned]), minlength=len(words))
    taken = np.bincount(before, weights=here[learned] / pairs[learned] * alone[word_of[learned]], minlength=len(words))
    some = np.unique(before)
    yield rows(len(some), history=held.words[some].view(np.int64), left=left[some] / words[some], taken=taken[some])


def text_probabilities(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row.

    ``learn`` says which rows are trained on; null means no. Both scores are log10: ``score``
    of the model, ``base_score`` of single words with half a count added. Null texts count
    as empty: they have one token, their end. Rows that repeat count, and are scored, each
    time. With nothing to learn from, every text scores 0."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = written(_blocks(rows), "text-blocks", compression="zstd")
    tokens = blocks.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    totals = written(_totals(blocks, tokens // PART + 1), "word-totals", compression="zstd")
    known = _known(totals)
    scored = written(_scored(blocks, totals, known), "scored-texts", compression="zstd")
    histories = scored.where("row IS NULL").groupBy("history").agg(F.log10(F.sum("left") / (1 - F.sum("taken"))).alias("weight"))
    unseen = scored.where("row IS NOT NULL AND history IS NOT NULL").select("block", "row", "history", "times")
    backoff = unseen.join(histories, "history").groupBy("block", "row").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    return (scored.where("row IS NOT NULL AND history IS NULL").drop("history", "times", "left", "taken").join(backoff, ["block", "row"], "left")
            .select("doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score",
                    (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score")))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is, learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = text_probabilities(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
