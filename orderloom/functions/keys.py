"""Star schema keys. They are derived from the data, so jobs do not need a shared sequence."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5, month, year

# Placeholders for a missing dimension member and a missing date.
UNKNOWN = "UNKNOWN"
UNKNOWN_KEY = hashlib.md5(UNKNOWN.encode(), usedforsecurity=False).hexdigest()
UNKNOWN_DATE_KEY = 19000101


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with the :data:`UNKNOWN` placeholder."""
    return coalesce(text, lit(UNKNOWN))


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 hex digest of a natural key, or :data:`UNKNOWN_KEY` for null."""
    return md5(coalesce_unknown(natural_key))


def date_key(timestamp: Column) -> Column:
    """Return a timestamp's date as a yyyymmdd integer, or :data:`UNKNOWN_DATE_KEY` for null."""
    day = timestamp.cast("date")
    return coalesce(
        year(day) * 10000 + month(day) * 100 + F.day(day), lit(UNKNOWN_DATE_KEY)
    )


def is_unknown_key(key_column: str) -> Column:
    """Check whether a ``*_key`` column holds the unknown placeholder for its key type."""
    return col(key_column) == (
        UNKNOWN_DATE_KEY if key_column.endswith("date_key") else UNKNOWN_KEY
    )
