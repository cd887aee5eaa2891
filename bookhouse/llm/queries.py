"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels`` and ``embeddings``, each as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from bookhouse.llm.embedding_dedup import find_near_duplicate_vectors
from bookhouse.llm.language_id import LanguageProfiles
from bookhouse.llm.language_model import LanguageModel
from bookhouse.llm.mixing import Mixture, schedule
from bookhouse.llm.neighbours import nearest_neighbours
from bookhouse.llm.packing import pack_documents
from bookhouse.llm.pii import detect_pii
from bookhouse.llm.pii_mentions import PII_PATTERNS, IDENTIFIER
from bookhouse.llm.quality import QualityModel
from bookhouse.llm.simhash import find_near_duplicate_groups

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.93
MIN_MIX_COVERAGE = 0.8
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageProfiles.learn(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each label's near-duplicate embeddings by cosine similarity, keeping one per group."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), MIN_COSINE, "label"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return model.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII counts and ``kind:start:end`` spans per document, without exposing the values."""
    spans = col("spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        items = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    base_spans = F.filter(spans, lambda span: span["kind"] != IDENTIFIER)
    return detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind) for kind in PII_PATTERNS if kind != IDENTIFIER),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(IDENTIFIER),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token id checksum."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(), END_ID, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    scores = LanguageModel.train(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule documents using the most balanced mixture that covers at least 80% of the text."""
    docs = read_table(spark, sf_dir, "documents")
    return schedule(docs, Mixture.most_even(docs, MIN_MIX_COVERAGE))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds.

    CRC32 lets other tools reproduce the split. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
