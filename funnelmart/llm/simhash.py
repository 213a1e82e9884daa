"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint of its word shingles; fingerprints that differ in
few bits link their documents. To find those pairs without comparing everything, a
fingerprint is mapped to the bit counts of its 32 two-bit segments. The Manhattan
distance of two such vectors is never above the fingerprints' bit distance, so
close fingerprints are close in this space: cut into blocks, two vectors at
distance d disagree in at most d blocks. The grid has a cell for each choice of
blocks that must agree and their counts; pairs are compared bit by bit within a cell."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, written
from funnelmart.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
BLOCKS = 6           # with at most 4 bits apart, two of six blocks agree
CELL = 2048          # fingerprints compared at once; larger cells are split in pairs of parts
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of UTF-8 text: words between ASCII white space, A-Z lower-cased,
    in overlapping shingles. A shorter text is one shingle; no words: zero."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)], "<u8")
    total = np.zeros(64, np.int64)
    for part in range(0, n, 4096):
        total += np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return simhash(text)


def close_pairs(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that join all
    those within ``distance`` bits, directly or through others.

    More blocks give smaller cells and more copies of each row; a table of many
    billions of fingerprints wants eight or nine. A cell yields a spanning forest of
    its links, not all pairs, so a large group of near copies stays linear."""
    if blocks <= distance:
        raise ValueError("blocks must exceed distance")
    edges = np.linspace(0, 32, blocks + 1).round().astype(int)
    masks = [sum(((1 << 2 * int(edges[k + 1])) - (1 << 2 * int(edges[k]))) for k in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    low = F.col("print").bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned("print", 1).bitwiseAND(F.lit(LOW_BITS))
    # Each segment's bit count, 0 to 2, in the segment's own two bits.
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    cells = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("grid"), counts.bitwiseAND(F.lit(_signed(m))).alias("cell")) for k, m in enumerate(masks)])).alias("at")).select("at.*", "print")
    large = written(cells.groupBy("grid", "cell").count().where(F.col("count") > CELL), "large-cells")
    parts = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    dealt = (cells.join(large, ["grid", "cell"], "left").withColumn("own", own)
             .select("grid", "cell", "own", "print", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print"))
    key = ["grid", "cell", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(5)]
            held = columns if held is None else [np.concatenate(c) for c in zip(held, columns, strict=True)]
            same = np.logical_and.reduce([c == c[-1] for c in held[:4]])
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0  # the last cell may go on
            yield _links([c[:cut] for c in held], distance)
            held = [c[cut:] for c in held]
        if held is not None:
            yield _links(held, distance)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long").distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _links(columns: list[np.ndarray], distance: int) -> pa.RecordBatch:
    """Links within each cell of rows sorted by cell."""
    *key, prints = columns
    prints = prints.view(np.uint64)
    a: list[np.ndarray] = []
    b: list[np.ndarray] = []
    if len(prints):
        new = np.logical_or.reduce([np.diff(c, prepend=c[0] - 1) != 0 for c in key])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(prints)))
        small = sizes <= 32
        # Small cells all at once: each row against the one 1, 2, 3 ... places further on.
        left = np.repeat(starts + sizes, sizes) - np.arange(len(prints)) - 1
        left[~np.repeat(small, sizes)] = 0
        rows = np.flatnonzero(left > 0)
        step = 1
        while len(rows):
            close = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance
            a.append(prints[rows[close]])
            b.append(prints[rows[close] + step])
            step += 1
            rows = rows[left[rows] >= step]
        for start, size in zip(starts[~small].tolist(), sizes[~small].tolist(), strict=True):
            rest = prints[start:start + size]
            while len(rest):  # a tree is grown from a row until no other row is in reach
                reached, rest = [rest[0]], rest[1:]
                while reached and len(rest):
                    one = reached.pop()
                    close = np.bitwise_count(rest ^ one) <= distance
                    if close.any():
                        found = rest[close]
                        a.append(np.full(len(found), one))
                        b.append(found)
                        reached += list(found)
                        rest = rest[~close]
    ends = [pa.array(np.concatenate([prints[:0], *x]).view(np.int64)) for x in (a, b)]
    return pa.RecordBatch.from_arrays(ends, ["a", "b"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, print, root (one value for each component) and component_id, the smallest
    id reachable over links, for every row. Equal texts link whatever their number; texts without words link with each
    other. Rows with a null id count, but never name a component unless alone."""
    prints = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")), "simhashes")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-simhashes")
    linked = connected_components(close_pairs(distinct.select("print"), distance))
    named = (distinct.join(linked, F.col("print") == F.col("node"), "left")
             .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return written(prints.join(named.join(names, "root").select("print", "root", "component_id"), "print"), "near-duplicates")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest
    id. Equal rows leave one row. Rows without an id can't be named and stay. Of rows that
    share an id only those go that have a near copy which stays."""
    found = near_duplicates(docs, doc_id, text, **options).where("doc_id IS NOT NULL")
    repeated = written(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    dropped = found.where("doc_id <> component_id").select("doc_id").union(repeated).distinct().withColumnRenamed("doc_id", doc_id)
    kept = docs.join(dropped, doc_id, "left_anti")
    if repeated.isEmpty():
        return kept
    stay = found.groupBy("root").agg(F.min(F.struct("doc_id", "print")).alias("first")).select("first.*").join(repeated, "doc_id")
    rows = (docs.join(repeated.withColumnRenamed("doc_id", doc_id), doc_id, "left_semi").select(F.struct(*docs.columns).alias("row"))
            .select("row", F.col(f"row.{doc_id}").alias("doc_id"), fingerprint(F.col(f"row.{text}"), options.get("shingle", SHINGLE)).alias("print")))
    return kept.unionByName(rows.join(stay, ["doc_id", "print"], "left_semi").dropDuplicates(["doc_id", "print"]).select("row.*"))

def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
