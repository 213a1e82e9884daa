"""Toxicity scores that see through disguised spelling.

Insults are often written with digits for letters (l0ser), spaced out (l o s e r)
or stretched (loooser). A character model of the whole corpus decodes each such
spelling: every written sign may stand for a few letters, and a Viterbi search
takes the most likely reading. The restored words are then scored by what labelled
documents have taught about them and about their beginnings, so that other forms
of a known insult count too."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import distinct_pairs, expand, held_out, read_table, slices, split_words, written

# Letters the character model tells apart; place 0 is the space between words.
LETTERS = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OTHER = len(LETTERS)
SIGNS = OTHER + 1
# What signs stand for in disguised words.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
SPACED = re.compile(r"\w(?:[-._*~/]\w){2,}")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
RUN = re.compile(r"(.)\1*")
WORD = re.compile(r"[^\W\d_]+")
SIGN = re.compile("[" + re.escape("".join(READINGS)) + "]")
EDGES = ".,;:?\"'()[]{}<>«»„“”-_"
LONGEST_DISGUISE = 40   # letters, stretched ones counted once; longer tokens are keys and links, not words
STEMS = range(4, 8)     # letters of a word's beginning that are scored beside the word

SAMPLE = 20_000         # labelled documents of each label that training reads, about
SURENESS = 3.5          # standard errors taken off a term's share of toxic documents
FEWEST = 3              # toxic documents that hold a term worth learning
THRESHOLD = 0.3
REMEMBERED = 1 << 15    # restored words that a worker keeps at hand
SCORED = 1 << 17        # words whose scores a worker keeps at hand


@dataclass
class ToxicityModel:
    """trigrams: log probability of a letter after two others. terms: the share of
    toxic documents among those that hold a term."""

    trigrams: np.ndarray
    terms: dict[str, float] = field(default_factory=dict)
    base: float = 0.0
    readings: dict[tuple[str, bool], str] = field(default_factory=dict, repr=False)
    shares: dict[str, float] = field(default_factory=dict, repr=False)

    def restore(self, word: str) -> list[str]:
        """The plain words that a written token stands for. One-character words in a row,
        joined by spaces, may be one word or several: both readings count."""
        if " " in word:
            letters = word.replace(" ", "")
            if not any(c.isalpha() for c in letters):
                return []
            return [*self.restore(letters), *WORD.findall(self.decode(letters.strip(EDGES).rstrip("!"), breaks=True))]
        if SPACED.fullmatch(word):
            word = re.sub(r"[-._*~/]", "", word)
        core = word.strip(EDGES).rstrip("!")
        if (len(core) <= LONGEST_DISGUISE or len(RUN.findall(core)) <= LONGEST_DISGUISE) and any(c.isalpha() for c in core) and (SIGN.search(core) or STRETCHED.search(core)):
            return [self.decode(core)]
        return WORD.findall(word)

    def decode(self, word: str, breaks: bool = False) -> str:
        """The most likely reading of a disguised word under the character model. With
        ``breaks`` a word may end after every character. Readings are remembered, since
        disguises repeat."""
        if (known := self.readings.get((word, breaks))) is None:
            if len(self.readings) >= REMEMBERED:
                self.readings.clear()
            known = self.readings[word, breaks] = self._search(word, breaks)
        return known

    def _search(self, word: str, breaks: bool) -> str:
        lattice: list[list[str]] = []
        for run in RUN.finditer(word):
            sign, n = run[1], len(run[0])
            letters = READINGS.get(sign, sign)
            if n > 2:
                forms = ("{0}", "{0}{0}", "{0} {0}", "{0}{0} {0}", "{0} {0}{0}") if breaks else ("{0}", "{0}{0}")
                steps = [[form.format(c) for c in letters for form in forms]]
            else:
                steps = [list(letters)] * n
            lattice += [step + [x + " " for x in step] for step in steps] if breaks else steps
        # Each path is its cost and its last letters, linked to those before.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for step in [*lattice, [" "]]:
            ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, read) in paths.items():
                for letters in step:
                    x, y, total = a, b, cost
                    for c in letters:
                        k = _sign(c)
                        total -= self.trigrams[x, y, k]
                        x, y = y, k
                    if (x, y) not in ahead or total < ahead[x, y][0]:
                        ahead[x, y] = (total, (read, letters))
            paths = ahead
        read, parts = min(paths.values(), key=lambda path: path[0])[1], []
        while read:
            read, letters = read
            parts.append(letters)
        return "".join(reversed(parts)).strip()

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text the highest share of toxic documents among its terms."""
        rows, codes, words = written_words(texts)
        out = np.full(len(texts), self.base)
        np.maximum.at(out, rows, np.fromiter(map(self.share, words), float, len(words))[codes])
        return out

    def share(self, word: str) -> float:
        """The highest share of toxic documents among the terms of a written word. Shares are
        remembered, since most of a text's words are common ones."""
        if (known := self.shares.get(word)) is None:
            known = max((self.terms.get(t, self.base) for w in self.restore(word) for t in word_terms(w)), default=self.base)
            if len(word) <= LONGEST_DISGUISE:
                if len(self.shares) >= SCORED:
                    self.shares.clear()
                self.shares[word] = known
        return known


def _sign(letter: str) -> int:
    at = LETTERS.find(letter)
    return at if at >= 0 else OTHER


def word_terms(word: str) -> list[str]:
    """A restored word and, marked by a dash, its beginnings."""
    return [word, *[word[:n] + "-" for n in STEMS if n <= len(word)]]


def written_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of each text as written, and runs of more than two one-character words, joined by
    spaces. Returns rows, codes and the words by code."""
    rows, codes, words = split_words(pc.utf8_lower(texts))
    short = np.fromiter((len(w) == 1 or len(w.strip(EDGES + "!") or w) == 1 for w in words), bool, len(words))
    single = short[codes]
    # A run begins, and another ends, where the text or the kind of word changes.
    edge = np.concatenate(([0], np.flatnonzero((np.diff(single) | (np.diff(rows) != 0))) + 1, [len(codes)])) if len(codes) else np.zeros(1, int)
    long = np.flatnonzero(single[edge[:-1]] & (np.diff(edge) > 2)) if len(codes) else []
    spelled = [(rows[edge[k]], " ".join(words[c] for c in codes[edge[k]:edge[k + 1]])) for k in long]
    at = {w: k for k, w in enumerate(words)}
    for _, w in spelled:
        at.setdefault(w, len(at))
    rows = np.concatenate((rows, np.array([r for r, _ in spelled], rows.dtype)))
    codes = np.concatenate((codes, np.array([at[w] for _, w in spelled], codes.dtype)))
    return rows, codes, list(at)


def document_terms(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Distinct terms of each text: restored words and their beginnings. Returns rows,
    codes and the terms by code."""
    rows, codes, words = written_words(texts)
    ids: dict[str, int] = {}
    parts = [[ids.setdefault(t, len(ids)) for w in model.restore(word) for t in word_terms(w)] for word in words]
    rows, codes = distinct_pairs(*expand(parts, rows, codes), len(ids))
    return rows, codes, list(ids)


def fit_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of letter triples over the texts of all documents. A task
    gives at most one count for each triple, so the table's size is fixed."""
    codes = np.full(0x110000, OTHER, np.int32)
    for k, c in enumerate(LETTERS):
        codes[[ord(c), ord(c.upper()) if len(c.upper()) == 1 else ord(c)]] = k
    codes[[9, 10, 11, 12, 13]] = 0
    small = codes[:0x3000].copy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIGNS ** 3, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0), 1 << 21):
                points = np.frombuffer(("  " + "  ".join(part.drop_null().to_pylist()) + " ").encode("utf-32-le", "replace"), np.uint32)
                x = small[np.minimum(points, len(small) - 1)]
                total += np.bincount((x[:-2] * SIGNS + x[1:-1]) * SIGNS + x[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["triple", "n"])

    counts = np.full(SIGNS ** 3, 0.1)
    for triple, n in docs.select(F.col(text)).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] += n
    cube = counts.reshape(SIGNS, SIGNS, SIGNS)
    return np.log(cube / cube.sum(2, keepdims=True))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                       sample: int = SAMPLE) -> ToxicityModel:
    """Learns from ``labels`` (``doc_id``, 0/1) and the texts they name.

    Training reads about ``sample`` documents of each label. Rows with a null label
    or id teach nothing; without labels every text scores 0."""
    model = ToxicityModel(fit_characters(docs, text))
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return model
    share = F.when(F.col("label") == 1, F.lit(min(1.0, sample / toxic))).otherwise(F.lit(min(1.0, sample / max(clean, 1))))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")  # at most about 2 * sample ids

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for at, part in slices(batch.column(0)):
                rows, codes, terms = document_terms(part, model)
                bad = is_toxic[at + rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), pa.array(np.bincount(codes[bad], minlength=len(terms)), pa.int64()),
                     pa.array(np.bincount(codes[~bad], minlength=len(terms)), pa.int64())], ["term", "bad", "good"])

    counts = texts.select("text", "label").mapInArrow(count, "term string, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    scale = {k: max(1.0, n / sample) for k, n in sizes.items()}  # from the sample back to all labelled documents
    model.base = toxic / (toxic + clean)
    bad, good = F.col("bad") * scale[1], F.col("good") * scale.get(0, 1.0)
    sure = counts.where(F.col("bad") >= FEWEST).select("term", _surely(bad / (bad + good), F.col("bad") + F.col("good")).alias("share"))
    model.terms = {r.term: r.share for r in sure.where(F.col("share") > model.base).toLocalIterator()}
    told = (texts.where("label = 1").select("text").mapInArrow(_telling(model), "term string")
            .groupBy("term").count().where(F.col("count") >= FEWEST))
    model.terms = {r.term: model.terms[r.term] for r in told.collect()}
    model.base = min(model.base, THRESHOLD) / 2
    return model


def _telling(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The most telling terms of each toxic text, more than one if they tie. Words that toxic texts just happen
    to share, such as those of a text with many copies, are seldom the best one."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                rows, codes, terms = document_terms(part, model)
                shares = np.fromiter((model.terms.get(t, 0.0) for t in terms), float, len(terms))[codes]
                top = np.zeros(len(part))
                np.maximum.at(top, rows, shares)
                first = np.flatnonzero((shares > 0) & (shares == top[rows]))
                yield pa.RecordBatch.from_arrays([pa.array([terms[c] for c in codes[first]], pa.string())], ["term"])

    return best


def _surely(share: Column, read: Column) -> Column:
    """Lower end of the interval for a share found in ``read`` documents (Wilson's), so that rare terms count little."""
    z = F.lit(SURENESS ** 2) / read
    return (share + z / 2 - F.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text, 0 to 1. Null and empty texts get the score of a text
    without any telling word."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.score(part) for _, part in slices(texts)] or [np.zeros(0)]), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_toxicity_model(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
