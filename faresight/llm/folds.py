"""The split of documents into rows to learn from and rows held out for judging a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents longer than this are not learnt from; they are scored like all others.
TRAINING_BYTES = 32 << 10


def held_out(doc_id: Column) -> Column:
    """True for a fixed quarter of the documents, which no model sees when it is trained."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts ``(text, label)`` outside the held-out quarter.

    ``labels(doc_id, label)`` are picked by a hash of the id, so the same rows come out each time.
    """
    usable = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= TRAINING_BYTES)
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")
