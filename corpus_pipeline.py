"""From raw documents to token files for language-model training, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents that repeat benchmark
passages go, sources are mixed to balanced weights, and what is left is written as token files.
Each stage's result is stored before the next one starts, so a lost executor never costs more than
the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.minhash_dedup import near_duplicates
from faresight.llm.phrase_index import contamination
from faresight.llm.source_mixing import mix_sources
from faresight.llm.storage import documents, stored
from faresight.llm.token_files import document_tokens
from faresight.llm.toxicity import THRESHOLD, toxicity_model, with_toxicity
from faresight.sources.tables import read_table


#: Documents that share this much of their shingles, in per cent, are near duplicates.
NEAR_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given ``doc_id`` values; a row without an id stays."""
    return docs.join(stored(ids.select("doc_id").distinct(), "pipeline"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs, percent=NEAR_PERCENT).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    return _without(docs, contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, small sources up to twice, stored in the shuffled reading order."""
    mixed = mix_sources(docs)
    order = mixed.columns[-2:]  # epoch and place in it
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written.

    ``docs`` is a stored table, and its documents are written in the order in which it holds them.
    """
    place = docs.metadataColumn("_metadata")
    return document_tokens(spark, data_dir, docs, order=[place["file_name"], place["row_index"]])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the corpus table of ``data_dir`` and return the last one's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
