"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each label from which a sample is drawn.
PARTS = 64


def id_fold(folds: int, key: str = "doc_id") -> Column:
    """A stable fold number from 0 to ``folds - 1``, drawn from the id's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int = 20_000) -> pa.Table:
    """Up to ``rows`` texts of each value of ``label``, as columns ``label`` and ``text``.

    ``labels`` holds doc_id and ``label``; null labels take no part. Rows are
    drawn by a hash of their id, so that reruns agree. Texts longer than
    ``max_chars`` are left out of the sample, which bounds its size.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # One label may hold most rows, so its parts are cut first, each by itself.
    parts = Window.partitionBy("label", F.pmod(F.hash("doc_id"), F.lit(PARTS))).orderBy(*order)
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where("label IS NOT NULL AND doc_id IS NOT NULL")
        .withColumn("drawn", F.row_number().over(parts))
        .where(F.col("drawn") <= rows)
        .withColumn("drawn", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
        .where(F.col("drawn") <= rows)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").orderBy("label", "doc_id").toArrow()
