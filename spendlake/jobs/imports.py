"""Import a clean store that uses `YYYY/MM/DD` partition folders and legacy column names."""

import logging
from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake import schema
from spendlake.sources.days import rows_per_day
from spendlake.sources.files import Folder, literal_path, read_parquet_schemas
from spendlake.sources.lake import Lake
from spendlake.sources.raw_archive import DAY_GLOB, log_date_from_path, day_of_folders
from spendlake.sources.tables import STRICT_READ_OPTIONS, empty_table

log = logging.getLogger(__name__)

# The legacy `turns` column counted user messages per request, not requests per session.
LEGACY_COLUMN_NAMES = {
    "request_date": "date",
    "user_name": "user",
    "source_app": "source",
    "user_message_count": "turns",
}

_TIME_COLUMNS = ("request_date", "start_time", "end_time")


def import_legacy_store(lake: Lake, root: str) -> dict[date, int]:
    """Overwrite daily partitions with the Parquet files under `root` and return row counts per day.

    The import is idempotent and does not modify the source files. Missing columns are filled with
    null. An unreadable file fails the import before any partition is overwritten.
    """
    store = Folder(lake.spark, root)
    relative_paths = store.glob(f"{DAY_GLOB}/[!._]*")
    if not relative_paths:
        log.warning("No day was found under %s; nothing was imported.", root)
        return {}

    paths = [(store / name).path for name in relative_paths]
    paths_by_schema = defaultdict(list)
    for path, file_schema in zip(paths, read_parquet_schemas(lake.spark, paths)):
        if file_schema:
            paths_by_schema[file_schema].append(literal_path(path))
    # Spark has no nanosecond timestamp type, but can read these values as longs.
    lake.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    reader = lake.spark.read.options(**STRICT_READ_OPTIONS)
    dfs = [
        _to_requests_schema(reader.parquet(*files))
        for files in paths_by_schema.values()
    ]
    requests_df = reduce(DataFrame.union, dfs, empty_table(lake.spark, schema.REQUESTS))

    row_counts = dict.fromkeys(map(day_of_folders, relative_paths), 0) | rows_per_day(
        requests_df
    )
    lake.replace_requests(requests_df, row_counts)
    for day, count in row_counts.items():
        log.info("%s imported: %d rows.", day, count)
    return row_counts


def _to_requests_schema(legacy_df: DataFrame) -> DataFrame:
    dtypes = dict(legacy_df.dtypes)

    def resolve_column(name: str) -> Column:
        source_name = name if name in dtypes else LEGACY_COLUMN_NAMES.get(name)
        if name == "log_date":
            return log_date_from_path("_metadata.file_path")
        if source_name not in dtypes:
            return F.lit(None)
        if name in _TIME_COLUMNS:
            return _to_utc_timestamp(source_name, dtypes[source_name])
        return (
            F.nanvl(source_name, F.lit(None))
            if dtypes[source_name] == "double"
            else legacy_df[source_name]
        )

    columns = [
        resolve_column(field.name).cast(field.dataType) for field in schema.REQUESTS
    ]
    return legacy_df.select(*columns).toDF(*schema.REQUESTS.names)


def _to_utc_timestamp(column: str, dtype: str) -> Column:
    if dtype == "bigint":
        microseconds = F.expr(f"(`{column}` - pmod(`{column}`, 1000)) DIV 1000")
    elif dtype == "timestamp":
        microseconds = F.unix_micros(column)
    else:
        return F.col(column)
    return F.timestamp_add(
        "MICROSECOND", microseconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
