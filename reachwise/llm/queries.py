"""Predefined queries over a directory with ``documents``, ``labels``, ``benchmark`` and ``pages``.

Queries that train a model select a holdout set by the CRC-32 of the document id modulo a constant,
so the same output also shows model performance on unseen texts. Null ids are never held out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.decontamination import find_contamination
from reachwise.llm.jaccard_join import jaccard_components
from reachwise.llm.language_id import fit_language_models, identify_languages
from reachwise.llm.lm_scoring import score_texts, train_language_model
from reachwise.llm.pieces import PieceModel
from reachwise.llm.segmentation import encode
from reachwise.llm.spans import remove_spans
from reachwise.llm.substring_dedup import dedup_substrings
from reachwise.llm.suffix_dedup import find_repeats
from reachwise.llm.token_counts import count_tokens
from reachwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reachwise.llm.web_archives import read_index, read_records, write_packages
from reachwise.operators.lookup import Lookup
from reachwise.sources.scratch import create_scratch_folder, scratch_scope


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(modulus: int, remainder: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(checksum % modulus == remainder, F.lit(False)).alias("held_out")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, with a round-trip check."""
    encoded = encode(read_table(spark, data_dir, "documents"), PieceModel.load())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "token_ids", "score", "alternatives", "round_trip"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives with deduplicated payloads, then read the records back."""
    folder = create_scratch_folder(spark, "web-archives")
    packages = write_packages(read_table(spark, data_dir, "pages"), folder.path)
    return read_records(read_index(packages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "digest_matches",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9, count_links=False)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and likelihood under the tokenizer's unigram model."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), PieceModel.load()
    )
    return token_counts.select(
        "doc_id", "n_tokens", "n_pre_tokens", "best_score", "forward_score"
    )


@scratch_scope()
def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled training set. Conflicting labels resolve to 1."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(3, 1))
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(Lookup.stored(doc_labels).attach_to(texts, ["doc_id"], "inner"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it should be filtered out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", is_held_out(3, 1), "score", "predicted", "n_toxic_sentences"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose byte-context model compresses it best."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    return identify_languages(docs, fit_language_models(docs.filter(~held_out))).select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of at least 50 words and its deduplicated text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_repeated_words",
        "n_copied_words",
        "repeated_spans",
        "copied_spans",
        remove_spans(F.col("text"), F.col("copied_spans")).alias("text"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return removed word counts and digests of the kept text."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
