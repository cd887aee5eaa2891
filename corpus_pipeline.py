"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bookhouse.llm import queries
from bookhouse.llm.mixing import Mixture, mix
from bookhouse.llm.packing import pack_documents, stored_order
from bookhouse.llm.pii import redact
from bookhouse.llm.quality import QualityModel
from bookhouse.llm.simhash import drop_near_duplicates
from bookhouse.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``, and drop null or blank texts."""
    return QualityModel.fit(docs, queries.read_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Preserve all rows and null texts."""
    return redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to balance the mix, then interleave. Null is a separate source."""
    return mix(docs, Mixture.most_even(docs, queries.MIN_MIX_COVERAGE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences, following the stored order of the mix."""
    packing_args = queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_LENGTH
    return pack_documents(docs, *packing_args, order=stored_order(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
