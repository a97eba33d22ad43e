"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes the session, the documents so far and the folder of the tables,
and returns the documents that go on; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stress_signals.llm import queries
from stress_signals.llm.jaccard_join import distinct_documents
from stress_signals.llm.mixing import mixed_documents
from stress_signals.llm.packing import pack_documents
from stress_signals.llm.personal_data import redacted
from stress_signals.llm.toxicity import without_toxic
from stress_signals.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return without_toxic(docs, queries.toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return distinct_documents(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to its kind in brackets."""
    return redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document comes as often as the mix of sources takes it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenised documents fill sequences for training."""
    return pack_documents(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``. Stage results lie in a new shared folder and outlive lost executors."""
    docs = queries.table(spark, folder, "documents")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
