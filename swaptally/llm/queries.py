"""Queries that run the operators on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.llm import language_id
from swaptally.llm.corpus import is_held_out, read_table
from swaptally.llm.language_model import score_documents
from swaptally.llm.licenses import find_licenses
from swaptally.llm.minhash import MinHashConfig
from swaptally.llm.mixing import MixConfig, plan_mix, round_robin_weights
from swaptally.llm.near_duplicates import near_duplicate_groups
from swaptally.llm.packing import pack_documents
from swaptally.llm.quality_rules import evaluate_quality
from swaptally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

NEAR_DUPLICATE_SIMILARITY = MinHashConfig(shingle_words=3, threshold=0.85)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

TRAINING_MIX = MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_copies=2)

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.85 on three-word shingles) and pick one per group."""
    return near_duplicate_groups(read_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return pack_for_training(read_table(spark, data_dir)).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` and add a checksum to each piece so a data loader can verify its token ids."""
    packed = pack_documents(docs, TOKENIZER_FILE, END_OF_DOCUMENT)
    piece_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    ]
    return packed.select(*piece_cols, "sequence_id", "offset", "ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four fifths of the documents, and score all of them."""
    return score_documents(read_table(spark, data_dir), is_held_out(5))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix at 150% of the corpus size, with round-robin source weights of 3, 1 and 2."""
    return plan_mix(read_table(spark, data_dir), TRAINING_MIX)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for common license notices."""
    return find_licenses(read_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the corpus and predict every document's language."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out(3))
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    texts = docs.select("doc_id", "held_out", "text")
    return language_id.identify_languages(texts, profiles, keep_text=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labeled URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for all documents and run the cascade on those that pass the base rules."""
    return evaluate_quality(read_table(spark, data_dir))
