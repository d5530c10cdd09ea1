"""Shared helpers for response logs.

An external crawler fetches URLs and logs each attempt. If a URL has several attempts, the latest takes precedence.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.operators.ranking import latest_per_key

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
HTTP_OK, HTTP_NOT_FOUND = 200, 404

# Retry policy: retryable HTTP statuses (connection failures are also retried), maximum consecutive attempts, and
# the exponential backoff base in seconds.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 5
BACKOFF_BASE = 2

FETCH_RESULTS = ("ok", "not_found", "retryable", "refused")

_ATTEMPT_ORDER = ("fetched_at", "response_id")


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the latest response per key, renaming ``url`` and ``body`` to match the raw table schema."""
    return latest_per_key(responses, keys, _ATTEMPT_ORDER).withColumnsRenamed(
        {"url": "source_url", "body": "payload"}
    )


def derive_load_outcome(is_valid: Column) -> Column:
    """Return ``LOADED`` where ``is_valid`` is true and ``FAILED`` otherwise."""
    return F.when(is_valid, LOADED).otherwise(FAILED)


def loaded(classified_responses: DataFrame) -> DataFrame:
    """Filter to responses whose outcome is ``LOADED``."""
    return classified_responses.filter(F.col("outcome") == LOADED)


def classify_fetch_attempts(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming response logs, dropping bodies and adding each attempt's ``source`` and ``result``."""
    status = F.col("http_status")
    result = (
        F.when(status == HTTP_OK, "ok")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(status.isNull() | status.isin(*RETRYABLE_STATUSES), "retryable")
        .otherwise("refused")
    )
    tagged_logs = (
        log.drop("body").withColumn("source", F.lit(source))
        for source, log in logs.items()
    )
    return reduce(DataFrame.unionByName, tagged_logs).withColumn("result", result)


def retry_queue(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the URLs whose latest attempt failed with a transient error, with their next retry time.

    ``failures`` counts the attempts since the URL's last non-retryable response. ``retry_at`` is null once that count
    reaches ``MAX_ATTEMPTS``.
    """
    attempts = classify_fetch_attempts(logs).withColumn(
        "attempt", F.struct(*_ATTEMPT_ORDER, "http_status")
    )
    latest_non_retryable = (
        attempts.filter("result != 'retryable'")
        .groupBy("source", "url")
        .agg(F.max("attempt").alias("answer"))
    )
    backoff = F.make_dt_interval(
        secs=F.pow(F.lit(BACKOFF_BASE), "failures").cast("long")
    )
    return (
        lookup(
            attempts.filter("result = 'retryable'"),
            latest_non_retryable,
            ["source", "url"],
        )
        .filter("answer IS NULL OR attempt > answer")
        .groupBy("source", "url")
        .agg(
            F.count_distinct("response_id").alias("failures"),
            F.max("attempt").alias("last"),
        )
        .select(
            "source",
            "url",
            "failures",
            F.col("last.http_status").alias("last_status"),
            F.when(
                F.col("failures") < MAX_ATTEMPTS, F.col("last.fetched_at") + backoff
            ).alias("retry_at"),
        )
    )
