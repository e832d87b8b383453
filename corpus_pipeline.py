"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Between
stages the documents are written as Parquet and read again, so that each stage
works on what the one before it kept, and a lost executor costs no more than
the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import stages
from patronage.llm.common import stored, table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line dedup", stages.drop_repeated_lines),
    ("MinHash near-dedup", stages.drop_near_duplicates),
    ("mixing sources", stages.mix_sources),
    ("SentencePiece encoding", stages.encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
