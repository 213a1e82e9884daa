"""Document fingerprints from mid-frequency terms (I-Match with randomised lexicons).

A term is a lower-cased run of letters or digits. The lexicon keeps the terms
whose share of documents lies in a band: terms above it carry no signal, terms
below it break on any edit. A document's distinct lexicon terms are put in order and
hashed once for each of several random lexicon subsets. The subsets get sparser
step by step, so some hold just a few terms of a document whatever its length,
and those survive edits elsewhere in the text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import distinct_pairs, expand, mix, slices, split_words

TERM = re.compile(r"[^\W_]+")
GAPS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))  # ASCII signs between terms become spaces
LEVELS = 8        # subset densities 1/4, 1/8, ... 1/512
PER_LEVEL = 16    # random subsets of each density
EMPTY = "0000"    # hash of a subset that holds none of the document's terms
MISSING = "-" * len(EMPTY) * LEVELS * PER_LEVEL  # stands for a null fingerprint


def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, n_docs) over all documents; null texts have no terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                terms, rows, codes = _terms(part)
                _, codes = distinct_pairs(rows, codes, len(terms))
                n = np.bincount(codes, minlength=len(terms))
                found = pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(n, pa.int64())], ["term", "n"])
                yield found.filter(pa.array(n > 0))

    return (docs.select(F.col(text)).mapInArrow(count, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n_docs")))


def fit_lexicon(docs: DataFrame, text: str = "text", lowest: float = 0.0005, highest: float = 0.05) -> set[str]:
    """Terms found in a share of documents between ``lowest`` and ``highest``.

    At most (mean distinct terms of a document) / ``lowest`` terms can qualify, so
    the lexicon has a bound that does not follow the number of documents."""
    total = docs.count()
    found = document_frequencies(docs, text).where(F.col("n_docs").between(lowest * total, max(highest * total, 2)))
    return {r.term for r in found.select("term").toLocalIterator()}


def fingerprint(text: Column, lexicon: set[str]) -> Column:
    """Fingerprint of each text: four hex digits for each of 128 lexicon subsets.

    Null and empty texts get the fingerprint of no terms at all. A text without
    any lexicon term is fingerprinted by all its terms, so that unrelated short
    texts do not look alike."""
    shared = SparkSession.active().sparkContext.broadcast(lexicon)

    @F.arrow_udf("string")
    def hashes(texts: pa.Array) -> pa.Array:
        return fingerprint_array(texts, shared.value)

    return hashes(text)


def fingerprint_array(texts: pa.Array, lexicon: set[str]) -> pa.Array:
    """What `fingerprint` gives, for tasks that make their texts piece by piece."""
    out: list[str] = []
    for _, part in slices(texts):
        out += _fingerprints(part, lexicon)
    return pa.array(out, pa.string())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes among the subsets that are not empty on both
    sides, 0 to 1. Two texts without terms are alike; null has likeness 0."""

    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return likeness_array(x, y)

    return compare(a, b)


def likeness_array(x: pa.Array, y: pa.Array) -> pa.Array:
    """What `likeness` gives, for arrays of fingerprints inside a task."""
    shares = [_likeness(part, y.slice(start, len(part))) for start, part in slices(x.fill_null(MISSING))]
    return pa.array(np.concatenate(shares) if shares else [], pa.float64())


def _likeness(x: pa.Array, y: pa.Array) -> np.ndarray:
    u, v = (np.frombuffer("".join(s.fill_null(MISSING).to_pylist()).encode(), f"S{len(EMPTY)}").reshape(len(s), -1) for s in (x, y))
    empty = EMPTY.encode()
    used = (u != empty) | (v != empty)
    same = (u == v) & used & (u != b"----")
    n = used.sum(1)
    return np.where(n > 0, same.sum(1) / np.maximum(n, 1), 1.0)


def _terms(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Terms, and for each place of one its row and its code. Some terms may have no place."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    _, offsets, data = lower.buffers()
    if data is not None:
        spaced = pa.py_buffer(data.to_pybytes().translate(GAPS))
        lower = pa.Array.from_buffers(lower.type, len(lower), [None, offsets, spaced], 0, lower.offset)
    rows, codes, words = split_words(lower)
    mixed = ~np.fromiter(map(str.isalnum, words), bool, len(words))
    if not mixed.any():
        return words, rows, codes
    ids = {w: k for k, w in enumerate(words)}  # words with signs beyond ASCII hold several terms or none
    parts = [[ids.setdefault(t, len(ids)) for t in TERM.findall(words[k])] for k in np.flatnonzero(mixed)]
    apart = mixed[codes]
    more_rows, more_codes = expand(parts, rows[apart], (np.cumsum(mixed) - 1)[codes[apart]])
    return list(ids), np.concatenate((rows[~apart], more_rows)), np.concatenate((codes[~apart], more_codes))


def _fingerprints(texts: pa.Array, lexicon: set[str]) -> list[str]:
    terms, rows, codes = _terms(texts)
    known = np.fromiter(map(lexicon.__contains__, terms), bool, len(terms))
    has_known = np.zeros(len(texts), bool)
    has_known[rows[known[codes]]] = True
    keep = known[codes] | ~has_known[rows]
    rows, codes = distinct_pairs(rows[keep], codes[keep], len(terms))
    used, codes = np.unique(codes, return_inverse=True)
    values = np.fromiter((xxhash.xxh64_intdigest(terms[k]) for k in used), np.uint64, len(used))[codes]
    out = np.zeros((len(texts), PER_LEVEL, LEVELS), np.uint16)
    for draw in range(PER_LEVEL):
        r, salted = rows, mix(values + np.uint64(0x9E3779B97F4A7C15 * (draw + 1) & 0xFFFFFFFFFFFFFFFF))
        for level in range(LEVELS):  # each subset is half of the one before
            inside = salted < np.uint64(1 << (62 - level))
            r, salted = r[inside], salted[inside]
            if not len(r):
                break
            first = np.flatnonzero(np.diff(r, prepend=-1))
            folded = mix(np.add.reduceat(mix(salted), first))  # of distinct terms, so equal sets hash alike
            out[r[first], draw, level] = (folded >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
    digits = out.astype(">u2").tobytes().hex()
    width = len(MISSING)
    return [digits[i * width:(i + 1) * width] for i in range(len(texts))]
