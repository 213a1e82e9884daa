"""Helpers shared by the training-data operators: written intermediate tables,
the stable document fold and vectorised word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder, with the writer's ``options``, and read it back.

    Cuts lineage, survives a lost executor, and gives the optimiser the true
    size, so that small tables are broadcast and large ones are not."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept out of training (null ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of about ``limit`` bytes, so that working memory does
    not follow the batch size. Yields the first row's position and the run."""
    if len(texts) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]))
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        yield int(a), texts.slice(int(a), int(b - a))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words between ASCII white space: for each word its row and its code, and
    the distinct words by code. Null texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    words = encoded.dictionary.to_pylist()
    if "" in words:
        keep = codes != words.index("")
        rows, codes = rows[keep], codes[keep]
    return rows, codes, words


def distinct_pairs(rows: np.ndarray, codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, code) pairs in order; codes are below ``width``."""
    keys = np.unique(rows.astype(np.int64) * max(width, 1) + codes)
    return keys // max(width, 1), keys % max(width, 1)


def expand(parts: list[list[int]], rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each word code by the codes listed for it in ``parts``."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter((x for p in parts for x in p), np.int64, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    n = sizes[codes]
    ends = np.cumsum(n)
    index = np.repeat(starts[codes] - (ends - n), n) + np.arange(int(n.sum()))
    return np.repeat(rows, n), flat[index]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
