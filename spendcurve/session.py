"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One advertiser or scenario can skew a join; splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their generated code; cache it to avoid recompiling between jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def copy_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``overrides`` to the copy only."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with ``SETTINGS`` and any ``overrides``.

    The master, memory, shuffle partition count and ``spark.checkpoint.dir`` are left to the
    cluster configuration.
    """
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("spendcurve").config(map=conf).getOrCreate()
