"""Validation and parsing of CSV lines whose schema varies by file.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting, so it can neither
map a line to its own file's header nor identify lines to quarantine. The regexes use possessive
quantifiers, so they run in linear time and constant stack space for any line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting violates RFC 4180."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), quoted_fields
    )


def column_names(header_line: Column) -> Column:
    """Parse a header line into trimmed column names. Return an empty array if the line is null or malformed."""
    names = transform(
        split_fields(header_line), lambda name: trim(replace(name, lit('""'), lit('"')))
    )
    return coalesce(names, array())


def header_index(header: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first column with the given name, or -1 if it is not in the header."""
    return (array_position(header, name) - 1).cast("int")
