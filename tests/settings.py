"""Helpers for temporarily overriding Spark session configuration in tests."""

from contextlib import contextmanager

from spendlake.operators.ordered import MIN_SLICE_ROWS_SETTING


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def force_group_splitting(spark):
    """Force ordered scans to split small test groups, as they split large groups in production."""
    return setting(spark, MIN_SLICE_ROWS_SETTING, "10")
