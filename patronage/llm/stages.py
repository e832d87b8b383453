"""Stages of the corpus pipeline: ``(spark, docs, data_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import line_duplicates, mixing, near_duplicates, sentence_pieces, toxicity
from patronage.llm.common import WORD, table
from patronage.llm.queries import tokenizer_file, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones doesn't find toxic."""
    return docs.where(toxicity.toxicity(toxicity_model(docs, table(spark, data_dir, "labels"))) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document has; documents left without any word leave."""
    count = "_".join([*docs.columns, "removed"])  # no column has this name
    shorter = line_duplicates.without_repeated_lines(docs, count=count)
    return shorter.where((F.col(count) == 0) | F.col("text").rlike(WORD)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until each source has its share of the words."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every document into SentencePiece ids."""
    return sentence_pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))
