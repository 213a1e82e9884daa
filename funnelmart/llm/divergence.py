"""How far the sources of a language differ in their words, and which words tell them apart.

Each language keeps the terms found in enough of its documents. A term's share of a
group (language and source) is a whole number of billionths, smoothed by two extra
occurrences, and two shares p and q differ by floor((p - q)^2 / (p + q)).

A difference depends on the two counts alone, so terms are first gathered into cells of
equal counts. There are far fewer cells than terms: only they are valued and ranked, each
standing for as many ranks as it has terms, and only the leading cells are turned back
into terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelmart.llm.common import distinct_pairs, read_table, slices, split_words, written

LEAST_DOCS = 10         # documents of a language that hold a term worth keeping
TOP = 10                # ranks of telling terms for each group
SLICE = 1 << 23         # bytes of text that are counted at once
# Every byte of a character beyond ASCII is 128 or above, so terms can be cut from bytes.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and every other ASCII character but a-z blank."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    part = bytes(memoryview(data)[ends[0]:ends[-1]]) if data else b""
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(part.translate(LETTERS))])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs) from ``docs`` (lang, source, text), without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
            names = list({(g["lang"], g["source"]): None for g in groups})
            place = {name: k for k, name in enumerate(names)}
            group = np.fromiter((place[g["lang"], g["source"]] for g in groups), np.int64, len(groups))
            for at, part in slices(batch.column("text"), SLICE):
                rows, codes, terms = split_words(letters_only(part))
                width = max(len(terms), 1)
                cells, n = np.unique(group[at + rows] * width + codes, return_counts=True)
                rows, codes = distinct_pairs(rows, codes, width)
                n_docs = np.unique(group[at + rows] * width + codes, return_counts=True)[1]
                found = [names[k] for k in cells // width]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang for lang, _ in found], pa.string()), pa.array([source for _, source in found], pa.string()),
                     pa.array(terms, pa.string()).take(pa.array(cells % width)), pa.array(n), pa.array(n_docs)],
                    ["lang", "source", "term", "n", "n_docs"])

    return (docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division in steps of
    three digits, so that no step leaves 64 bits below 10^15 words."""
    whole, rest, below = F.lit(0), count + 2, F.greatest(total + 2 * terms, F.lit(1))
    for _ in range(3):
        whole, rest = whole * 1000 + _div(rest * 1000, below), (rest * 1000) % below
    return whole + 1


def difference(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares a group with each other source of its language, over all kept
    terms. Part ``term`` lists the terms that it uses more than its language does, down to
    rank ``top``. Equal values rank by item in UTF-8 order. Null texts, languages and
    sources count as empty ones. A language without kept terms has pairs of value 0, and
    no documents give no rows."""
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    kept = written(
        term_counts(rows).groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("n_docs") >= least_docs).drop("n_docs"), "kept-terms")
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = written(
        rows.select("lang", "source").distinct().join(langs, "lang", "left")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"]), "source-groups")
    pairs = _pairs(kept, used, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = _telling_terms(used, groups, top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return (pairs.withColumn("rank", F.row_number().over(ranked))
            .union(terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)))


def _telling_terms(used: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms of the leading cells of each group: at least its first ``top`` terms."""
    group_share, lang_share = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (used.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size")).join(groups, ["lang", "source"])
             .withColumn("p", group_share).withColumn("q", lang_share).where("p > q")
             .select("lang", "source", "n", "lang_n", "size", difference(F.col("p"), F.col("q")).alias("value")))
    cells = written(cells, "term-cells")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = (cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
               .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)  # each value has a term at least
               .withColumn("before", F.sum("size").over(by_value) - F.col("size")).where(F.col("before") < top)
               .select("lang", "source", "value"))
    return used.join(cells.join(leading, ["lang", "source", "value"]).drop("size"), ["lang", "source", "n", "lang_n"])


def _pairs(kept: DataFrame, used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value) for each two sources of a language.

    If neither source used a term, the difference is the same for all terms. To that
    come the cells of each source's terms, as if the other had none of them, and what the
    cells of terms in both sources change again."""
    a = groups.select("lang", "source", "terms", F.col("total").alias("total_a"))
    b = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("total_b"))

    def value(n_a: Column, n_b: Column) -> Column:
        return difference(share(n_a, F.col("total_a"), F.col("terms")), share(n_b, F.col("total_b"), F.col("terms")))

    none = F.lit(0).cast("long")
    both_ways = a.join(b, "lang").where("source <> other")
    unused = both_ways.select("lang", "source", "other", (F.col("terms") * value(none, none)).alias("value"))
    cells = used.groupBy("lang", "source", "n").agg(F.count("*").alias("size"))
    alone = (cells.join(a, ["lang", "source"]).join(b, "lang").where("source <> other")
             .select("lang", "source", "other", (F.col("size") * (value(F.col("n"), none) - value(none, none))).alias("value")))
    shared = (kept.select("lang", "by_source", F.posexplode("by_source").alias("at", "one"))
              .select("lang", "one", F.explode(F.slice("by_source", F.col("at") + 2, F.size("by_source"))).alias("two"))
              .groupBy("lang", F.col("one.source").alias("source"), F.col("two.source").alias("other"), F.col("one.n").alias("n_a"), F.col("two.n").alias("n_b"))
              .agg(F.count("*").alias("size")).join(a, ["lang", "source"]).join(b, ["lang", "other"])
              .select("lang", "source", "other", (F.col("size") * (value(F.col("n_a"), F.col("n_b")) - value(F.col("n_a"), none) - value(none, F.col("n_b")) + value(none, none))).alias("value")))
    one_way = alone.union(shared)
    other_way = one_way.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    return unused.union(one_way).union(other_way).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
