"""Shared DataFrame helpers for document keys, joins and preparing input for Python stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import broadcast_if_small

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**19


def sanitized_text(docs: DataFrame) -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(docs["text"], F.lit(""))).alias("text")


def document_id(docs: DataFrame) -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return docs["doc_id"].cast("bigint").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(document_id(docs), F.xxhash64(docs["text"]).alias("text_hash"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against the `doc_key` values of the materialized DataFrame `excluded`."""
    keys = broadcast_if_small(excluded.select("doc_key"))
    return docs.join(keys, document_key(docs) == keys["doc_key"], "left_anti")


def prepare_for_python_stage(df: DataFrame) -> DataFrame:
    """Tune the Arrow batch size and partitioning of text input for a Python stage.

    Arrow batches are capped at 4 MB unless the session already sets a limit, since Spark's default
    allows hundreds of MB per worker. Small inputs in few files are repartitioned to use idle cores.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if size_bytes < num_cores * _BATCH_BYTES and len(df.inputFiles()) < num_partitions:
        return df.repartition(num_partitions)
    return df
