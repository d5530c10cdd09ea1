"""Parse the statistics feed response log: month listings, snapshots and recommended sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import is_json
from tierlens.functions.tiers import format_of, is_regular_tier, rating_of
from tierlens.operators.columns import collect_sorted_rows, constant
from tierlens.operators.ranking import top_per_group
from tierlens.sources.responses import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    SKIPPED,
    get_latest_responses,
    loaded,
    derive_load_outcome,
)
from tierlens.sources.snapshots import is_valid_snapshot, parse_snapshot_paths
from tierlens.sources.tables import SNAPSHOT_KEY

# The last month to load for each generation. The current generation is open-ended.
ERA_ENDS = {
    1: "2017-10",
    2: "2017-10",
    3: "2017-10",
    4: "2017-10",
    5: "2017-10",
    6: "2016-10",
    7: "2019-10",
    8: "2022-10",
    9: None,
}
MONTHS_PER_GENERATION = 12

# The formats that every generation is expected to have.
STANDARD_SUFFIXES = ("ou", "uu", "ru", "nu", "pu", "ubers", "lc")


def discover_months(responses: DataFrame) -> DataFrame:
    """Return the distinct months linked from successfully fetched directory listings."""
    listings = responses.filter(
        (F.col("http_status") == HTTP_OK) & F.col("url").endswith("/stats/")
    )
    linked_months = F.regexp_extract_all("body", F.lit('href="([0-9]{4}-[0-9]{2})/"'))
    return listings.select(F.explode(linked_months).alias("month")).distinct()


def select_era_months(
    months: DataFrame, count: int = MONTHS_PER_GENERATION, generation: int | None = None
) -> DataFrame:
    """Select the latest ``count`` months up to and including each era's end, for one generation or all of them."""
    generations = list(ERA_ENDS) if generation is None else [generation]
    eras = [{"generation": gen, "era_end": ERA_ENDS[gen]} for gen in generations]
    exploded_eras = F.inline(
        constant(eras, "array<struct<generation: bigint, era_end: string>>")
    )
    eligible_months = months.select("month", exploded_eras).filter(
        "era_end IS NULL OR month <= era_end"
    )
    return top_per_group(
        eligible_months, ["generation"], [F.desc("month")], count
    ).select("generation", "month")


def get_tier_suffixes(snapshots: DataFrame) -> DataFrame:
    """Return the standard tier suffixes plus those of all regular tiers in ``snapshots``."""
    standard_suffixes = snapshots.sparkSession.range(1).select(
        F.explode(F.lit(list(STANDARD_SUFFIXES))).alias("suffix")
    )
    return standard_suffixes.union(
        snapshots.filter(is_regular_tier("tier")).select(format_of("tier"))
    ).distinct()


def snapshot_manifest(
    schedule: DataFrame, suffixes: DataFrame, loaded_snapshots: DataFrame, base_url: str
) -> DataFrame:
    """Return the snapshots expected in a backfill, flagging those already in ``loaded_snapshots``.

    ``schedule`` comes from ``select_era_months``, so it has a fixed number of rows per generation.
    """
    tier = F.format_string("gen%s%s", "generation", "suffix")
    expected_snapshots = (
        suffixes.withColumn("schedule", collect_sorted_rows(schedule))
        .select("suffix", F.inline("schedule"))
        .select(
            tier.alias("tier"), "month", "generation", rating_of(tier).alias("rating")
        )
        .withColumn(
            "source_url",
            F.format_string(
                "%s/%s/chaos/%s-%s.json", F.lit(base_url), "month", "tier", "rating"
            ),
        )
    )
    loaded_keys = (
        loaded_snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("already_loaded", F.lit(True))
    )
    return expected_snapshots.join(loaded_keys, list(SNAPSHOT_KEY), "left").fillna(
        {"already_loaded": False}
    )


def filter_snapshot_responses(responses: DataFrame) -> DataFrame:
    """Filter to fetch attempts for snapshots at their tier's rating, adding ``tier`` and ``month``."""
    return parse_snapshot_paths(responses, "url").drop("source_path")


def classify_snapshots(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt per snapshot with its ``outcome``. Unpublished snapshots (HTTP 404) are skipped."""
    status = F.col("http_status")
    is_valid = (status == HTTP_OK) & is_valid_snapshot("payload")
    outcome = F.when(status == HTTP_NOT_FOUND, SKIPPED).otherwise(
        derive_load_outcome(is_valid)
    )
    return get_latest_responses(attempts, SNAPSHOT_KEY).withColumn("outcome", outcome)


def filter_loadable_snapshots(classified_snapshots: DataFrame) -> DataFrame:
    """Return the valid snapshot documents, ready to be flattened."""
    return loaded(classified_snapshots).select(*SNAPSHOT_KEY, "source_url", "payload")


def snapshot_outcomes(
    attempts: DataFrame, classified_snapshots: DataFrame
) -> DataFrame:
    """Return the outcome and attempt count of each snapshot. Redelivered responses are counted once."""
    attempt_counts = attempts.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct("response_id").alias("attempts")
    )
    return classified_snapshots.join(attempt_counts, list(SNAPSHOT_KEY)).select(
        *SNAPSHOT_KEY, "source_url", "attempts", "outcome"
    )


def get_manifest_outcomes(
    manifest: DataFrame, classified_snapshots: DataFrame
) -> DataFrame:
    """Return the outcome of each snapshot in a manifest. Snapshots with no response are marked as skipped."""
    outcomes = manifest.join(
        classified_snapshots.select(*SNAPSHOT_KEY, "outcome"),
        list(SNAPSHOT_KEY),
        "left",
    )
    return outcomes.select(*SNAPSHOT_KEY, "source_url", "outcome").fillna(
        {"outcome": SKIPPED}
    )


def classify_sets(responses: DataFrame) -> DataFrame:
    """Return the latest response per recommended-sets URL with its ``outcome``. Any valid JSON body is accepted."""
    is_valid = (F.col("http_status") == HTTP_OK) & is_json("payload")
    latest_responses = get_latest_responses(
        responses.filter(F.col("url").contains("/sets/"))
    )
    return latest_responses.withColumn("outcome", derive_load_outcome(is_valid))
