"""The operators of this package applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)``, reads every row of its tables and returns one DataFrame.
Tokenizer files are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import chunked_bpe, divergence, exact_dedup, importance, language, main_text, packing, permutation_index
from churnlens.llm import quality, repeated_passages, simhash, toxicity, warc
from churnlens.llm.executors import ship_library
from churnlens.llm.labelled import fold
from churnlens.session import new_output_dir
from churnlens.sources import tables


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, for use by operators that run Python on the executors."""
    ship_library(spark)
    return tables.read_table(spark, data_dir, name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with a check sum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = chunked_bpe.encode_texts(read_table(spark, data_dir, "documents"), path)
    return chunked_bpe.decode_texts(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many share its exact text and which of them stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    found = exact_dedup.mark_duplicates(docs.withColumn("text_sha256", F.sha2(text, 256)))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def labels_of(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled documents, for one kind of label."""
    return read_table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, labels_of(spark, data_dir, "quality").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and report what the archives hold."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).select(
        "record_id", "record_type", "page_id", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    full = warc.resolve_revisits(records, ("payload_bytes", "payload_digest"))
    return full.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page").alias("refers_to")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, labels_of(spark, data_dir, "toxic").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("found"))
    scored = found.select("doc_id", "held_out", "found.score", "found.terms")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what is left."""
    found = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and which quarter is drawn."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and by which terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
