"""Column expressions for parsing tier names and month strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The player rating at which usage is measured: one for the main format, one for all the others.
MAIN_FORMAT = "ou"
MAIN_FORMAT_RATING = 1695
DEFAULT_RATING = 1630


def generation_of(tier: Column | str) -> Column:
    """Extract the generation, e.g. 9 from ``gen9ou``; null if the tier has none."""
    return _capture(tier, "gen([0-9]+)").try_cast("long")


def format_of(tier: Column | str) -> Column:
    """Extract the format, e.g. ``ou`` from ``gen9ou``. The generation match is greedy, so ``gen91v1`` gives ``v1``."""
    return _capture(tier, r"gen[0-9]+([^\n]+)")


def is_regular_tier(tier: Column | str) -> Column:
    """Check whether a tier matches the pattern scheduled loads cover: ``gen``, one digit and an alphabetic suffix."""
    return F.rlike(tier, F.lit(r"\Agen[0-9][a-z]+\z"))


def rating_of(tier: Column | str) -> Column:
    """Return the rating at which the tier's snapshots are loaded."""
    is_main_format = F.rlike(tier, F.lit(rf"\Agen[0-9]+{MAIN_FORMAT}\z"))
    return (
        F.when(is_main_format, MAIN_FORMAT_RATING)
        .otherwise(DEFAULT_RATING)
        .cast("long")
    )


def year_of(month: Column | str) -> Column:
    """Extract the year, e.g. 2026 from ``2026-03``; null if those characters are not digits."""
    return _capture(F.substring(month, 1, 4), r"\A([0-9]+)\z").cast("long")


def month_number_of(month: Column | str) -> Column:
    """Extract the month, e.g. 3 from ``2026-03``; null if those characters are not digits. The range is not checked."""
    return _capture(F.substring(month, 6, 2), r"\A([0-9]+)\z").cast("long")


def first_day_of(month: Column | str) -> Column:
    """Return the first day of a ``YYYY-MM`` month as a date; null if the month is invalid."""
    return _capture(month, r"\A((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2]))\z").cast("date")


def _capture(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
