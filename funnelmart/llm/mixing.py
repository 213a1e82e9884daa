"""Mixing sources to target weights without repeating any source too often.

The sources share a number of words by weight. A source's target stops at a multiple
of its size, and what it can't take is shared out among the others by weight, until
no target is above its limit. Each document then comes whole as often as its source's
target allows for all, and in a seeded random order documents come once more, the last
of them in part, so that every source meets its target to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, written

WEIGHTS = (3, 1, 2)   # of the sources in order of name, over and over
SHARE = 1.5           # words of the mix for each word there is
MOST = 2              # times that a source may come
BUCKETS = 1 << 16     # steps in which the random order is summed up
WORD = r"[^\x20\x09-\x0D]+"
NEXT_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """source, source_size and target from source and source_size (a row for each source).

    The sources that reach their limit are those with the least room for each unit of
    weight, so one ordered pass finds the level that the others share."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(most)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared_by = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("room", F.col("limit") / F.col("weight"))
            .withColumn("level", left / shared_by)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"])
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42, **limits) -> DataFrame:
    """row (the given columns as a struct), size, source_size, target and taken, the
    number of words the mix takes of the row.

    Null texts have no words; a null source is a source of its own, last in order.
    Equal rows count as often as they come. No source is held in one task: its random
    order is summed up in buckets, and only the bucket where the target is reached is
    put in order."""
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{source}").alias("source"),
        F.coalesce(F.regexp_count(f"row.{text}", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(f"row.{doc_id}", F.lit(seed)).alias("draw"))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int"))
    buckets = written(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    targets = written(source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), **limits), "mix-targets")
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (targets.withColumn("whole", whole).withColumn("extra", words - whole * F.col("source_size"))
            .withColumnRenamed("source", "of"))
    reached = (buckets.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
               .join(plan, F.col("source").eqNullSafe(F.col("of")))
               .where("before <= extra").groupBy("of", "source_size", "target", "whole", "extra")
               .agg(F.max(F.struct("bucket", "before")).alias("last")))
    planned = rows.join(written(reached, "mix-plan"), F.col("source").eqNullSafe(F.col("of")))
    ordered = Window.partitionBy("source").orderBy("draw", f"row.{doc_id}", "size").rowsBetween(Window.unboundedPreceding, -1)
    within = (planned.where(F.col("bucket") == F.col("last.bucket"))
              .withColumn("room", F.col("extra") - F.col("last.before") - F.coalesce(F.sum("size").over(ordered), F.lit(0)))
              .withColumn("more", F.greatest(F.lit(0), F.least("room", "size"))).drop("room"))
    outside = (planned.where(F.col("bucket") != F.col("last.bucket"))
               .withColumn("more", F.when(F.col("bucket") < F.col("last.bucket"), F.col("size")).otherwise(0)))
    return outside.unionByName(within).select(
        "row", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its first ``n`` words and the space after them."""
    return F.array_join(F.slice(F.split(text, NEXT_WORD), F.lit(1), n.cast("int")), "")


def mix_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is taken. At most
    one document of a source comes with the first part of its text. Documents without
    words come once."""
    taken = mixed(docs, text=text, **options)
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    copies = (taken.where(times > 0).select("row", "size", "taken", F.explode(F.sequence(F.lit(1), times)).alias("copy")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = F.when(left < F.col("size"), first_words(F.col(f"row.{text}"), left)).otherwise(F.col(f"row.{text}"))
    return copies.select(*[(cut if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mixed(read_table(spark, sf_dir, "documents")).select("row.doc_id", "size", "source_size", "target", "taken")
