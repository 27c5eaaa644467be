"""Deduplicated storage for the messages that every request in a conversation resends."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.measures import total
from spendlake.functions.messages import MESSAGES
from spendlake.session import run_concurrently
from spendlake.sources.files import Folder

_REQUEST_BODY_COLUMN = "proxy_server_request"


@dataclass(frozen=True)
class StorageSavings:
    """Message counts and content sizes in bytes, before and after deduplication."""

    messages_before: int
    messages_after: int
    bytes_before: int
    bytes_after: int


class MessageStore:
    """A table of distinct messages and a table of records that reference them by key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(self, records_df: DataFrame) -> StorageSavings:
        """Write both tables. The folder must be new. Duplicates are combined before the shuffle."""
        messages_df = (
            records_df.select(F.inline(F.array_compact(MESSAGES)))
            .groupBy("role", "content")
            .agg(F.count("*").alias("uses"))
            .withColumn("message_key", _key(F.struct("role", "content")))
        )
        requests_df = _with_messages(records_df, F.transform(MESSAGES, _key))
        run_concurrently(
            self.spark,
            [
                lambda: messages_df.write.parquet((self.folder / "messages").path),
                lambda: requests_df.write.parquet((self.folder / "requests").path),
            ],
        )
        size_bytes = F.octet_length("content")
        metrics = (
            total("uses"),
            F.count("*"),
            total(F.col("uses") * size_bytes),
            total(size_bytes),
        )
        return StorageSavings(*self._read("messages").agg(*metrics).first())

    def message_lists(self) -> DataFrame:
        """Return one row per message in each record. Null messages have a null key and 0 `uses`."""
        exploded_keys = F.posexplode(MESSAGES).alias("index", "message_key")
        exploded_df = self._read("requests").select("record_id", exploded_keys)
        return exploded_df.join(self._read("messages"), "message_key", "left").select(
            "record_id",
            (F.col("index") + 1).cast("bigint").alias("position"),
            "role",
            "content",
            "message_key",
            F.coalesce("uses", F.lit(0)).alias("uses"),
        )

    def records(self) -> DataFrame:
        """Reconstruct the exact original records by resolving their message keys."""
        message = F.when(F.col("message_key").isNotNull(), F.struct("role", "content"))
        ordered = F.sort_array(
            F.collect_list(F.struct("position", message.alias("message")))
        )
        lists_df = (
            self.message_lists()
            .groupBy("record_id")
            .agg(ordered["message"].alias("restored"))
        )
        restored_messages = F.when(
            F.col(MESSAGES).isNotNull(), F.coalesce("restored", F.array())
        )
        joined_df = self._read("requests").join(lists_df, "record_id", "left")
        return _with_messages(joined_df, restored_messages).drop("restored")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet((self.folder / table_name).path)


def _key(message: Column) -> Column:
    """Hash role and content with SHA-256, distinguishing null from empty. Null input yields null."""
    hashes = [
        F.coalesce(F.sha2(message[name], 256), F.lit("-"))
        for name in ("role", "content")
    ]
    return F.when(message.isNotNull(), F.sha2(F.concat(*hashes), 256))


def _with_messages(df: DataFrame, messages: Column) -> DataFrame:
    return df.withColumn(
        _REQUEST_BODY_COLUMN,
        F.col(_REQUEST_BODY_COLUMN).withField("messages", messages),
    )
