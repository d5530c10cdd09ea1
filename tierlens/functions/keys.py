"""Surrogate keys for the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "_surrogate_key_null_"

_SURROGATE_KEY_PATTERN = r"\A[0-9a-f]{32}\z"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by ``-``, with a placeholder for nulls.

    Values that contain a hyphen can collide, so rows are always deduplicated on their natural key instead.
    """
    return F.expr(surrogate_key_sql(*columns))


def surrogate_key_sql(*columns: str) -> str:
    """Build SQL for ``surrogate_key``."""
    parts = ", ".join(
        f"coalesce(cast(`{column}` AS string), '{NULL_PLACEHOLDER}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def pack_key(column: str) -> tuple[Column, Column]:
    """Encode surrogate keys as binary to halve their shuffle size without changing how rows are grouped.

    A surrogate key becomes a 16-byte ``digest`` column, with null in the original column. Other strings are unchanged.
    """
    is_surrogate_key = F.col(column).rlike(_SURROGATE_KEY_PATTERN)
    return F.when(~is_surrogate_key, F.col(column)).alias(column), F.when(
        is_surrogate_key, F.unhex(column)
    ).alias("digest")


def unpack_key(column: str) -> Column:
    """Restore the original string from the columns produced by ``pack_key``."""
    return F.coalesce(column, F.lower(F.hex("digest")))
