"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes the previous stage's output and the directory containing the other input tables.
All stages but the last preserve the input schema. Null and empty texts pass every filter and
produce no tokens, duplicate rows that contain words are deduplicated, and empty input gives empty
output. Long texts are not truncated. Extra columns pass through, unless the last stage overwrites
them with an output column of the same name. See each operator's docstring for tie-breaking and
other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from reachwise.llm.decontamination import decontaminate
from reachwise.llm.jaccard_join import drop_near_duplicates
from reachwise.llm.pieces import PieceModel
from reachwise.llm.queries import read_table, toxicity_model
from reachwise.llm.segmentation import encode
from reachwise.llm.suffix_dedup import remove_repeats
from reachwise.llm.toxicity import drop_toxic
from reachwise.sources.scratch import ScratchSlot


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every passage of 50 words or more."""
    return remove_repeats(docs, length_col="n_chars")


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's best segmentations and a flag for whether decoding round-trips."""
    return encode(docs, PieceModel.load())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("sentencepiece", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once
    the next stage has consumed it.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_slot = ScratchSlot("corpus")
    for _, stage in STAGES:
        docs = scratch_slot.store(stage(spark, docs, sf_dir))
    return docs
