"""Packing documents into fixed-length token sequences with almost no padding.

Documents are dealt at random into groups of about a thousand. In each group every
document gives full sequences as long as it can; what remains is placed first-fit
in decreasing order of length, and a tournament tree over the sequences' free
places finds the first one that fits. The emptiest sequences are then cut up to
fill the gaps of the others. One partly filled sequence is left in a group; it is
split into lengths that are powers of two, which need no padding."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, slices
from funnelmart.llm.tokens import word_encoder

SEQUENCE = 4096
END_ID = 2              # closes every document
DOCS_PER_GROUP = 1024
VOCABULARY = "word_bpe_49k.json"

Piece = tuple[int, int, int]  # document, first id, number of ids


class FirstFit:
    """Bins of equal capacity; a tournament tree holds the most free places below
    each node, so the first bin with room is found in one descent."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node if self.free[2 * node] >= size else 2 * node + 1
        found = node - self.leaves
        self.free[node] -= size
        while node > 1:
            node //= 2
            self.free[node] = max(self.free[2 * node], self.free[2 * node + 1])
        return found


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of pieces that hold each document's ids exactly once."""
    sequences: list[list[Piece]] = []
    rest = []
    for doc, length in enumerate(lengths):
        full = length // capacity * capacity
        sequences += [[(doc, start, capacity)] for start in range(0, full, capacity)]
        if length > full:
            rest.append((length - full, doc, full))
    tree = FirstFit(len(rest), capacity)
    bins: dict[int, list[Piece]] = {}
    for size, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        bins.setdefault(tree.place(size), []).append((doc, start, size))
    loose = sorted(bins.values(), key=_held, reverse=True)
    while len(loose) > 1:
        gap = capacity - _held(loose[0])
        while gap and len(loose) > 1:
            taken = _take(loose[-1], gap)
            loose[0] += taken
            gap -= _held(taken)
            if not loose[-1]:
                loose.pop()
        if not gap:
            sequences.append(loose.pop(0))
    for last in loose:
        while last:
            sequences.append(_take(last, 1 << (_held(last).bit_length() - 1)))
    return sequences


def _held(pieces: list[Piece]) -> int:
    return sum(size for _, _, size in pieces)


def _take(pieces: list[Piece], most: int) -> list[Piece]:
    """Removes up to ``most`` ids from the end of ``pieces``, cutting one if needed."""
    taken = []
    while pieces and most:
        doc, start, size = pieces.pop()
        used = min(size, most)
        if used < size:
            pieces.append((doc, start, size - used))
        taken.append((doc, start + size - used, used))
        most -= used
    return taken


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE, seed: int = 42) -> DataFrame:
    """One row per piece: doc_id, start, length, token_ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset.

    ``vocabulary`` is the path of the tokenizer's file on every executor. Null and
    empty texts hold just the closing id. Repeated rows are packed as often as they
    come; an empty table gives no pieces. Other columns are not read."""
    groups = max(1, round(docs.count() / DOCS_PER_GROUP))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for at, part in slices(batch.column(2), 1 << 20):
                ids, counts = encoder.encode(part)
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                ends = np.cumsum(counts + 1) * 4
                offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
                binary = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)), binary], ["part", "doc_id", "ids"])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        part = table["part"][0].as_py()
        ids = table["ids"].to_pylist()
        rows = [(doc, start, size, number, offset)
                for number, sequence in enumerate(pack([len(x) // 4 for x in ids], capacity))
                for (doc, start, size), offset in zip(sequence, np.cumsum([0] + [s for _, _, s in sequence]).tolist(), strict=False)]
        doc, start, size, number, offset = (np.array(x, np.int64) for x in zip(*rows, strict=True))
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(doc)), "start": start, "length": size,
            "token_ids": pa.array([ids[d][4 * a:4 * (a + n)] for d, a, n, *_ in rows], pa.binary()),
            "doc_tokens": np.array([len(x) // 4 for x in ids], np.int64)[doc],
            "sequence_id": (part << 32) + number, "offset": offset})

    keyed = docs.select(F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(groups)).alias("part"),
                        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return (keyed.mapInArrow(encode, "part long, doc_id long, ids binary").groupBy("part")
            .applyInArrow(fill, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids."""
    return packed_digest(read_table(spark, sf_dir, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
