"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's label is kept for testing: crc32 of its id, by ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == fold, F.lit(False))


def training_texts(
    documents: DataFrame, labels: DataFrame, label: str, test_rows: Column, per_class: int
) -> DataFrame:
    """``text, label`` of up to ``per_class`` documents with label 1 and as many with 0.

    The rows with the smallest hashed ids are taken, so the choice is the same
    in every run.  Rows without a text or a label, or held out, are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~test_rows)
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = usable.where("label = 1").orderBy(order).limit(per_class).union(
        usable.where("label = 0").orderBy(order).limit(per_class)
    )
    # At most twice per_class ids: small enough for every task.
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
