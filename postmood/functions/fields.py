"""Field rules of the two ingest paths.

The live path and the search path fill the same post record with different
meanings (display name versus handle, country versus place name, embedded
original versus the caller's retweet flag, and two timestamp formats).  Both
rule sets are kept side by side here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Country written by the live path when a status has no place.
LIVE_NO_COUNTRY = "non"
#: Country written by the search path when a hit has no place name.
SEARCH_NO_PLACE = "none"

#: Live-path timestamp: ISO-8601 with milliseconds and the zone offset ('Z' for UTC).
LIVE_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
#: Search-path timestamp: local wall-clock time with microseconds, no offset.
SEARCH_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def country_or_default(place: Column) -> Column:
    """Live path: ``place.country``, or 'non' when the place or its country is null."""
    return F.coalesce(place.getField("country"), F.lit(LIVE_NO_COUNTRY))


def place_or_default(place: Column) -> Column:
    """Search path: ``place.name``, or 'none' when the place or its name is null."""
    return F.coalesce(place.getField("name"), F.lit(SEARCH_NO_PLACE))


def retweet_flag(retweeted_status: Column) -> Column:
    """Live path: true when an original status is embedded, whatever its id."""
    return retweeted_status.isNotNull()


def ingest_timestamp(clock: Column) -> Column:
    """Live path: the clock in the session zone as ``yyyy-MM-ddTHH:mm:ss.SSS`` plus offset.

    Milliseconds are truncated, always three digits; a zero offset prints 'Z'.
    """
    return F.date_format(clock, LIVE_DATE_PATTERN)


def run_timestamp(clock: Column) -> Column:
    """Search path: the clock in UTC with six fraction digits and no offset.

    The dot and fraction are left out when the microseconds are zero, as
    Python's ``datetime.isoformat`` writes it.
    """
    utc = F.convert_timezone(None, F.lit("UTC"), clock.cast("timestamp"))
    seconds = F.date_format(utc, SEARCH_DATE_PATTERN)
    micros = F.date_format(utc, "SSSSSS")
    return F.when(micros == "000000", seconds).otherwise(F.concat(seconds, F.lit("."), micros))
