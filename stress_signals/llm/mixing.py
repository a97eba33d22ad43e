"""Mix sources to target weights, cut at exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stress_signals.llm.running_totals import running_totals
from stress_signals.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, epochs: float) -> DataFrame:
    """One row per source: ``source_size`` and ``target``, in words.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``epochs`` times its
    source; what is over goes to the others by weight. With sources sorted by how
    soon they fill up, the common level per unit of weight follows from two sums.
    The table has a row per source of the mix, so single windows may span it.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sums = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    sums = sums.withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    sums = sums.withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight)
    settled = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    sums = sums.withColumn("common", F.max(settled).over(everything))
    target = F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return sums.select(F.col("source").alias("mix_source"), "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and ``taken``, all in words.

    Documents of a source follow one another in hash-random order, which reruns
    repeat. The mix takes each source from the start, again from the start when
    it ends, and stops at the whole words of its target, if need be within a
    document. Null texts have size 0; null is a source too. A repeated row is
    taken like any other. Other columns are ignored.
    """
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    targets = source_targets(sized, weights, share, epochs)
    placed = running_totals(sized, "source", F.col("size"), ["doc_id", "size"])
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("mix_source"))).select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, begun ones whole.

    A document that the mix takes one and a half times comes twice. Rows that
    share a doc_id get the same number of copies.
    """
    taken = mix_sources(docs, **settings).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    return (
        docs.join(copies.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
