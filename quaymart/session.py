"""Spark session setup for the CLI. Library functions also work with any other session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods over 8000 bytes, which generated code for 50 or 66 columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than Spark caches by default, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whole-stage codegen applies only up to this many columns. Facts have 48, records 66.
CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"
MAX_CODEGEN_FIELDS = 32

# Number of active wide_rows contexts that rely on the temporary limit, per session.
_limit_ref_counts: Counter[SparkSession] = Counter()
_limit_lock = threading.Lock()


def build_session(
    app_name: str = "quaymart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults for anything not set by ``settings`` or ``spark-submit``."""
    overrides = list((settings or {}).items())
    # spark-submit settings are visible to Python only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide rows, such as full records and facts.

    Spark then generates many short methods instead of one long one. The JVM JIT-compiles a long
    method late or never, and the stage runs interpreted until then. A limit already set on the
    session takes precedence. Contexts may overlap; the last to exit restores the session config.
    """
    with _limit_lock:
        manages_limit = (
            spark in _limit_ref_counts
            or spark.conf.get(CODEGEN_MAX_FIELDS_KEY, None) is None
        )
        if manages_limit:
            spark.conf.set(CODEGEN_MAX_FIELDS_KEY, MAX_CODEGEN_FIELDS)
            _limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _limit_lock:
                _limit_ref_counts[spark] -= 1
                if not _limit_ref_counts[spark]:
                    del _limit_ref_counts[spark]
                    spark.conf.unset(CODEGEN_MAX_FIELDS_KEY)
