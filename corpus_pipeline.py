"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept:
toxic documents go, passages that stand elsewhere are cut, one document of each group
of near copies stays, sources are mixed to their weights, and the result is packed.
``folder`` holds ``documents.parquet`` and ``labels.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import held_out, read_table, written
from funnelmart.llm.mixing import mix_documents
from funnelmart.llm.packing import VOCABULARY, pack_documents
from funnelmart.llm.passages import without_repeats
from funnelmart.llm.simhash import without_near_duplicates
from funnelmart.llm.toxicity import THRESHOLD, fit_toxicity_model, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below the threshold. A quarter of the labels is never learned
    from, so that the stage can be measured on it."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity(F.col("text"), fit_toxicity_model(docs, labels)) < THRESHOLD)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; pure copies go."""
    return _measured(without_repeats(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return _measured(mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of packed sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _measured(docs: DataFrame) -> DataFrame:
    """Brings the length column up to date after texts were cut."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
