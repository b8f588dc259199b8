"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs build several plans per micro-batch. These two settings speed up building and compiling them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SETTINGS_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gaugeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def lent_settings(
    spark: SparkSession, required: Mapping[str, str], preferred: Mapping[str, str]
) -> Iterator[None]:
    """Apply all ``required`` settings and any ``preferred`` ones not already set, restoring the originals on exit."""
    with _SETTINGS_OVERRIDE_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*preferred, *required)
        }
        overrides = {
            **{
                key: value
                for key, value in preferred.items()
                if original_conf[key] is None
            },
            **required,
        }
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
