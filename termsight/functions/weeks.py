"""Term week ranges and naming conventions for weekly columns."""

import re
from collections.abc import Iterable

TERM_WEEKS = 12
EARLY_WEEKS = 3

# Matches a count column in a standard-length term, such as views_week_7, and captures its category and week.
COUNT_COLUMN = r"(.+)_week_([1-9]|1[0-2])"


def weeks_through(last_week: int) -> range:
    if last_week < 1:
        raise ValueError(f"a term has at least one week, not {last_week}")
    return range(1, last_week + 1)


def count_column(category: str, week: int) -> str:
    """Return the column name for a weekly count in a wide-format feed."""
    return f"{category}_week_{week}"


def split_count_column(name: str) -> tuple[str, int] | None:
    """Parse a count column name into (category, week), or return None. The week is not range-checked."""
    match = re.fullmatch(r"(.+)_week_([0-9]{1,9})", name, re.DOTALL)
    return (match[1], int(match[2])) if match else None


def count_categories(names: Iterable[str], last_week: int = TERM_WEEKS) -> list[str]:
    """Return the sorted categories that have a count column in ``names`` for any week from 1 to ``last_week``."""
    category_weeks = [
        parsed
        for name in names
        if (parsed := split_count_column(name)) and name == count_column(*parsed)
    ]
    return sorted(
        {category for category, week in category_weeks if 1 <= week <= last_week}
    )


def feature_column(measure: str, week: int) -> str:
    """Return the feature column name for a measure and week. The week is zero-padded so names sort in week order."""
    return f"{measure}_wk{week:02d}"


def split_feature_column(name: str) -> tuple[str, int] | None:
    """Parse a feature column name into (measure, week), or return None if it does not match."""
    match = re.fullmatch(r"(.+)_wk(\d{2,})", name)
    return (match[1], int(match[2])) if match else None


def feature_columns(names: list[str], through_week: int = TERM_WEEKS) -> list[str]:
    """Return the weekly feature columns in ``names`` up to and including ``through_week``."""
    return [
        name
        for name in names
        if (parsed := split_feature_column(name)) and parsed[1] <= through_week
    ]
