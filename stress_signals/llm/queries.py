"""Training-data jobs over the tables of one folder: ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each function takes the session and the folder, which may lie in any store that
Spark reads, and returns one result for the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stress_signals.llm.best_fit import pack_best_fit
from stress_signals.llm.language import identify_languages
from stress_signals.llm.mixing import mix_sources
from stress_signals.llm.neighbours import nearest_neighbours
from stress_signals.llm.packing import pack_documents
from stress_signals.llm.personal_data import personal_data
from stress_signals.llm.quality import classify_quality
from stress_signals.llm.repeated_passages import without_repeats
from stress_signals.llm.samples import id_fold
from stress_signals.llm.toxicity import ToxicityModel, learn_toxicity, toxicity_scores
from stress_signals.llm.warc import archive_pages

#: One document in so many is held out of what is learned.
LANGUAGE_FOLDS = 3
TOXICITY_FOLDS = 5
QUERY_EVERY = 100
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = id_fold(LANGUAGE_FOLDS) == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages that occurred before are removed."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether rules and classifier keep it."""
    return classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(table(spark, folder, "documents"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    return pack_documents(table(spark, folder, "documents"), vocabulary())


def best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Whole documents in as few sequences as possible; only those too long for one are cut."""
    return pack_best_fit(table(spark, folder, "documents"), vocabulary()).drop("filled")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Learned from the documents and labels outside the held-out fold."""
    learn = id_fold(TOXICITY_FOLDS) != 0
    return learn_toxicity(table(spark, folder, "documents").where(learn), table(spark, folder, "labels").where(learn))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    scores = toxicity_scores(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", (id_fold(TOXICITY_FOLDS) == 0).alias("held_out"), "score", "predicted")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and read back."""
    return archive_pages(table(spark, folder, "pages"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all places."""
    return personal_data(table(spark, folder, "documents"))
