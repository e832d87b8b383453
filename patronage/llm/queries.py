"""The corpus operators over a dataset folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import lexical_search, line_duplicates, mixing, near_duplicates, quality, repeated_passages, secrets, sentence_pieces, token_files, toxicity, vector_search, web_archive, whitening
from patronage.llm.common import table
from patronage.session import output_root


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out() -> Column:
    """Whether a document belongs to the fifth whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """The toxicity model of a dataset, learned from the labels that aren't held out."""
    return toxicity.train(docs, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    return vector_search.top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes from each document."""
    return mixing.mixed_sizes(table(spark, data_dir, "documents"))


def token_planes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as byte-level BPE ids in plane files, and read back where each lies."""
    out_dir = f"{output_root(spark)}/token_planes/{uuid.uuid4().hex}"
    files = token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode(), out_dir)
    return token_files.token_digests(files, out_dir)


def sentence_piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return sentence_pieces.encode(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and its text's links to other texts."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many those are."""
    return line_duplicates.without_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "n_removed", "text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, and whether others have them too."""
    return secrets.secrets(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it reads like those labelled good."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where("quality = 1"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that the corpus has twice."""
    return repeated_passages.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight principal components of every embedding, at unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then look each address up and read its records back."""
    out_dir = f"{output_root(spark)}/web_archive/{uuid.uuid4().hex}"
    pages = table(spark, data_dir, "pages")
    index = web_archive.write_index(web_archive.write_archives(pages, out_dir), out_dir)
    captures = web_archive.find_captures(pages.select(web_archive.url_key(F.col("url")).alias("key")), index, out_dir)
    found = web_archive.read_pages(captures, out_dir, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents whose words match each benchmark item best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
