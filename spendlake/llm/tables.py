"""Readers for a data folder's text tables, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.sources.tables import STRICT_READ_OPTIONS

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, including each document's language label and source site."""
    reader = spark.read.schema(DOCUMENTS_SCHEMA).options(**STRICT_READ_OPTIONS)
    return reader.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per turn."""
    reader = spark.read.schema(CONVERSATIONS_SCHEMA).options(**STRICT_READ_OPTIONS)
    return reader.parquet(f"{data_dir}/conversations.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        f"{data_dir}/benchmark.parquet"
    )
