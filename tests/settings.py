"""Temporary configuration overrides for the test Spark session."""

from contextlib import contextmanager
from unittest.mock import patch

from swaptally.operators import ordered


@contextmanager
def changed_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def spread_out(spark):
    """Force keys to be split across partitions even on small inputs.

    Disables partition coalescing and automatic broadcast joins, and lowers the hot-key threshold.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, settings), patch.object(ordered, "MIN_HOT_ROWS", 5):
        yield
