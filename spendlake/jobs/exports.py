"""Export tables for use outside the lake. Exports never overwrite, so the path must not exist."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import labels, messages
from spendlake.operators import cleaning
from spendlake.operators.sessions import with_turns
from spendlake.sources.scratch import materialize, write_and_read

# SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def export_flat_log(lines_df: DataFrame, path: str) -> DataFrame:
    """Export flattened requests, each with its session's turn count within the same daily file."""
    flat_df = cleaning.valid_records(cleaning.validate_lines(lines_df)).select(
        "log_date",
        "start_text",
        "session_id",
        "user_name",
        "model_full",
        "prompt_tokens",
        "completion_tokens",
        "cost_usd",
        F.concat_ws(", ", "tags").alias("tags_text"),
    )
    with_turns_df = with_turns(materialize(flat_df), per_day=True)
    return write_and_read(
        with_turns_df.select(*flat_df.columns[:-1], "turns", "tags_text"), path
    )


def export_pseudonymous_usage(
    records_df: DataFrame, secret: str, path: str
) -> DataFrame:
    """Write the output of `pseudonymize_usage` to `path` and read it back."""
    return write_and_read(pseudonymize_usage(records_df, secret), path)


def pseudonymize_usage(records_df: DataFrame, secret: str) -> DataFrame:
    """Return usage data for research, excluding prompts, names and key aliases.

    User and session pseudonyms are deterministic across exports that use the same secret. Without
    the secret, they cannot be reversed or recovered by a dictionary attack.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    spark = records_df.sparkSession
    return records_df.select(
        "record_id",
        _pseudonymize_column(spark, "user_name", secret).alias("user_key"),
        _pseudonymize_column(spark, "session_id", secret).alias("session_key"),
        F.col("start_time").cast("date").alias("request_date"),
        "model",
        "prompt_tokens",
        "completion_tokens",
        messages.user_message_count(messages.message_roles()).alias(
            "user_message_count"
        ),
    )


def derive_column_key(secret: str, column: str) -> bytes:
    """Derive a per-column key so that equal values in different columns get different pseudonyms."""
    return hashlib.pbkdf2_hmac(
        "sha256", secret.encode(), column.encode(), 50_000, _BLOCK_BYTES
    )


def _pseudonymize_column(spark: SparkSession, column: str, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column, or null for null and empty values."""
    key = derive_column_key(secret, column)

    def build_padded_key(pad: int) -> Column:
        # Pass the key as a row instead of a literal to keep it out of query plans and event logs.
        block = bytes(byte ^ pad for byte in key)
        return spark.createDataFrame(pa.table({"block": [block]})).scalar()

    value_bytes = labels.null_if_empty(column).cast("binary")
    inner_hash = F.unhex(
        F.sha2(F.concat(build_padded_key(_INNER_PAD), value_bytes), 256)
    )
    return F.sha2(F.concat(build_padded_key(_OUTER_PAD), inner_hash), 256)
