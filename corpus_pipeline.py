"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, where ``docs`` holds
what the step before it kept, and all but the last return rows with the columns of
``documents``. :func:`run` stores every step's result and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, language, packing, quality, simhash
from churnlens.llm.executors import ship_library
from churnlens.llm.jobs import labels_of, read_table, tokenizer_file
from churnlens.llm.labelled import fold
from churnlens.sources.working_tables import WorkingTables

# Texts whose n-grams lie further than this from every known language are not in any of them.
LEAST_LANGUAGE_FIT = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good at least as likely as not.

    The classifier learns from the labelled documents outside fold 1 of 3, so that fold can
    measure it. Without any labels every document stays.
    """
    ship_library(spark)
    labels = labels_of(spark, data_dir, "quality").where(fold(F.col("doc_id"), 3) != 1)
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_of(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus names.

    Texts that are null, have no letter or resemble no language go. The languages are learned
    from the documents outside fold 2 of 4. Without any named language every document with a
    letter stays.
    """
    ship_library(spark)
    model = language.fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), model)["fit"] >= LEAST_LANGUAGE_FIT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints that nearly agree."""
    ship_library(spark)
    return simhash.keep_one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences, with their token ids."""
    ship_library(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    tables = WorkingTables(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, data_dir))
    return docs
