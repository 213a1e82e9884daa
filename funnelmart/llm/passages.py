"""Removing passages that repeat across documents.

A text is a row of lines; a long line counts as one line for each of its sentences.
Hashes rolling over two neighbouring lines choose where chunks begin and end: a border
lies wherever the hash is none that an earlier place has too. The choice depends on the
lines of a passage alone, so a passage has the same borders wherever it stands, and goes
from its first line to its last. The first place of a passage stays. The others go, after
their bytes have been compared. A line that goes therefore always stands once more,
further ahead."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, written

LINE_ENDS = ("\n", ". ", "! ", "? ")
LEAST_BYTES = 60   # shorter chunks stay: stock phrases are no copied passages
LONG_LINE = 50     # words; a line with more is a chunk by itself, others only together


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, not at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_lines(text: Column) -> Column:
    """The lines with their ends. Marking the ends and splitting there takes a fraction of
    the time of a pattern that looks behind, which is left for texts that hold the mark."""
    mark, marked = "\x01", text
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + mark))
    lines = F.when(F.contains(text, F.lit(mark)), F.split(text, r"(?<=\n)|(?<=[.!?] )")).otherwise(F.split(marked, mark))
    return F.filter(lines, lambda line: line != "")


def _is_long(line: Column) -> Column:
    return (F.octet_length(line) > 2 * LONG_LINE) & (F.size(F.split(F.trim(line), r"\s+")) > LONG_LINE)


def rolling_hashes(text: Column) -> Column:
    """array of struct(at, hash): one for each two neighbouring lines and one for each long
    line. ``at`` is twice the number of the line, and one more for two lines."""

    def pairs(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(2), F.size(hashes)), lambda after, i: F.struct(
            (2 * i + 1).alias("at"), F.xxhash64(F.get(hashes, i), after).alias("hash")))

    def single(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda line, i: F.when(_is_long(line), F.struct((2 * i).alias("at"), F.xxhash64(line).alias("hash")))),
                        lambda found: found.isNotNull())

    return _let(split_lines(text), lambda lines: F.concat(_let(F.transform(lines, lambda line: F.xxhash64(line)), pairs), single(lines)))


def _first_line(at: Column) -> Column:
    return F.shiftright(at, 1)


def _last_line(at: Column) -> Column:
    return F.shiftright(at + 1, 1)


def _joined(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "")


def _hashes(lines: Column, at: Column) -> Column:
    """The hashes of the lines at a place and the rolling hash, if they are two."""
    one, two = (F.xxhash64(F.get(lines, i)) for i in (_first_line(at), _last_line(at)))
    return F.when(at % 2 == 0, F.array(one)).otherwise(F.array(one, two, F.xxhash64(one, two)))


def _clashes(documents: DataFrame) -> list[int]:
    """Hashes that different lines, or different pairs of lines, share. None are to be
    expected below billions of passages. Each line is compared once; of a pair the first
    line's hash is enough, since that and the rolling hash leave one choice for the second."""

    def stands_for(lines: Column) -> Column:
        used = F.array_distinct(F.flatten(F.transform("places", lambda at: F.array(_first_line(at), _last_line(at)))))
        pairs = F.transform(F.filter("places", lambda at: at % 2 == 1), lambda at: _let(_hashes(lines, at), lambda h: F.struct(
            h[2].alias("hash"), h[0].cast("string").alias("body"))))
        return F.concat(pairs, F.transform(used, lambda i: F.struct(F.xxhash64(F.get(lines, i)).alias("hash"), F.get(lines, i).alias("body"))))

    found = documents.select(F.inline(_let(split_lines(F.col("text")), stands_for)))
    return [r.hash for r in found.groupBy("hash").agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a <> b").select("hash").collect()]


def _chunks(lines: Column, repeated: Column) -> Column:
    """array of struct(first, last): the lines between borders, where the places in
    ``repeated`` overlap without a gap. Those with few bytes are left out."""

    def between(places: Column) -> Column:
        begins = F.filter(places, lambda at, i: (i == 0) | (_last_line(F.get(places, i - 1)) < _first_line(at)))
        ends = F.filter(places, lambda at, i: (i == F.size(places) - 1) | (_last_line(at) < _first_line(F.get(places, i + 1))))
        return F.zip_with(begins, ends, lambda a, b: F.struct(_first_line(a).alias("first"), _last_line(b).alias("last")))

    return F.filter(_let(F.array_sort(repeated), between), lambda c: F.octet_length(_joined(lines, c["first"], c["last"])) >= LEAST_BYTES)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """row (the given columns as a struct), kept (the text that stays) and n_removed, the
    number of lines taken out.

    The first place of a passage is that with the smallest id. Equal rows count as one
    document and are all treated alike. Null texts stay null."""
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64(f"row.{doc_id}", f"row.{text}"))
    body = F.col(f"row.{text}")
    places = written(keyed.select(F.col(f"row.{doc_id}").alias("id"), "key", F.inline(rolling_hashes(body))), "passage-places", compression="zstd")
    # Written before it is joined, so that adaptive execution can split a passage that is everywhere.
    shared = written(places.groupBy("hash").count().where("count > 1").select("hash"), "shared-passages")
    repeated = written(places.join(shared, "hash"), "passage-repeats", compression="zstd")
    first = written(repeated.groupBy("hash").agg(F.min(F.struct("id", "key", "at")).alias("first")), "first-passages", compression="zstd")
    # What each document has of repeated passages: places that an earlier one equals, and first places.
    again = (F.col("key") != F.col("first.key")) | (F.col("at") != F.col("first.at"))
    known = (repeated.join(first, "hash").groupBy("key")
             .agg(F.collect_set(F.when(again, F.col("at"))).alias("again"), F.collect_set(F.when(~again, F.col("at"))).alias("new")))
    joined = written(keyed.join(known, "key", "left").drop("key"), "passage-documents", compression="zstd")
    clashes = _clashes(joined.where("again IS NOT NULL").select(body.alias("text"), F.concat("again", "new").alias("places")))

    def rest(lines: Column) -> Column:
        alike = F.col("again")
        if clashes:
            alike = F.filter(alike, lambda at: ~F.arrays_overlap(_hashes(lines, at), F.array(*map(F.lit, clashes))))
        gone = F.flatten(F.transform(_chunks(lines, alike), lambda c: F.sequence(c["first"], c["last"])))
        return _let(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda stay: F.struct(
            F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "").alias("kept"), (F.size(lines) - F.size(stay)).alias("n_removed")))

    cut = joined.select("row", F.when(F.size("again") > 0, _let(split_lines(body), rest)).alias("cut"))
    return cut.select("row", F.when(F.col("cut").isNull(), body).otherwise(F.col("cut.kept")).alias("kept"), F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated passages. Documents of which nothing is left are copies
    of others, and go."""
    found = repeated_passages(docs, doc_id, text).where("n_removed = 0 OR kept <> ''")
    return found.select(*[(F.col("kept") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that stand elsewhere."""
    return repeated_passages(read_table(spark, sf_dir, "documents")).select("row.doc_id", F.col("kept").alias("text"), "n_removed")
