"""String cleaning and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    explode,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# ASCII digits with at most one decimal point.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def trim_whitespace(text: Column | str) -> Column:
    """Trim the spaces, tabs and line breaks that the records database adds as padding."""
    return btrim(text, lit(" \t\r\n"))


def remove_spaces(text: Column | str) -> Column:
    return replace(text, lit(" "), lit(""))


def course_name(department: Column | str, number: Column | str) -> Column:
    """Build the ``DEPT_123`` join key between course sites and transcript records. Null if either part is null."""
    return concat(department, lit("_"), number)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a string of ASCII digits as an integer of ``data_type``. Return null for other input or on overflow."""
    return when(text.rlike(r"^[0-9]++\z"), text.try_cast(data_type))


def parse_decimal(text: Column, signs: str = "-") -> Column:
    """Parse a strictly decimal string as a double, or return null. A cast alone would also accept ``3D``."""
    return when(text.rlike(rf"^[{signs}]?{_DECIMAL}\z"), text.try_cast("double"))


def extract_first_number(text: Column) -> Column:
    """Extract the first number in the text, ignoring thousands separators: ``1,250`` is 1250 and ``8 pts`` is 8."""
    numbers = regexp_extract_all(
        replace(text, lit(","), lit("")), lit(f"-?{_DECIMAL}"), 0
    )
    return get(numbers, 0).try_cast("double")


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Catalyst does not inline it into every filter that references it."""
    return explode(array(value))
