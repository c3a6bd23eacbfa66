"""Term codes and dates. Codes are ordered but not contiguous: 20244 is followed by 20251."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    pmod,
    try_add,
    try_multiply,
    unix_seconds,
    when,
)

# Season names as they appear in section codes, ordered by quarter (1 to 4).
SEASONS = ["winter", "spring", "summer", "autumn"]

_SECONDS_PER_DAY = 86_400


def term_code(year: Column | str, quarter: Column | str) -> Column:
    return try_add(try_multiply(year, lit(10)), quarter)


def year_of(yrq: Column) -> Column:
    return floor(yrq / 10)


def quarter_of(yrq: Column) -> Column:
    return pmod(yrq, lit(10))


def quarter_of_season(season: Column) -> Column:
    """Map a season name to its quarter (1 to 4), or null if the name is not in ``SEASONS``."""
    return nullif(array_position(lit(SEASONS), season), lit(0)).cast("int")


def quarters_between(start_yrq: Column, end_yrq: Column) -> Column:
    return (
        (year_of(end_yrq) - year_of(start_yrq)) * 4
        + quarter_of(end_yrq)
        - quarter_of(start_yrq)
    )


def next_regular_term(yrq: Column) -> Column:
    """Return a student's next expected term, skipping summer, or null for an invalid quarter."""
    year, quarter = year_of(yrq), quarter_of(yrq)
    return (
        when(quarter == 1, term_code(year, lit(2)))
        .when(quarter.isin(2, 3), term_code(year, lit(4)))
        .when(quarter == 4, term_code(year + 1, lit(1)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
