"""The grading scale and the definition of an adverse outcome."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

from termsight.functions.text import parse_decimal, trim_whitespace

# Letter grades on the 0-4 scale.
LETTER_GRADES = {
    "A": 4.0,
    "A-": 3.8,
    "B+": 3.4,
    "B": 3.1,
    "B-": 2.8,
    "C+": 2.4,
    "C": 2.1,
    "C-": 1.8,
    "D+": 1.4,
    "D": 1.1,
    "D-": 0.8,
    "E": 0.0,
    "F": 0.0,
}

# Transcript codes for incomplete, withdrawn, no-credit, not-satisfactory and low-pass results.
ADVERSE_CODES = ("I", "W", "*W", "W3", "W4", "W5", "W6", "W7", "HW", "NC", "NS", "LP")

# The highest grade that still counts as adverse.
GRADE_CUTOFF = 2.5


@dataclass(frozen=True)
class GradingPolicy:
    """Rules for parsing transcript grades and labelling outcomes.

    By default letter grades must match exactly, so a padded ``"A "`` has no numeric value and
    its outcome is unknown. Set ``trim_letters`` to trim whitespace before matching.
    """

    cutoff: float = GRADE_CUTOFF
    adverse_codes: tuple[str, ...] = ADVERSE_CODES
    trim_letters: bool = False

    def numeric_grade(self, grade: Column) -> Column:
        """Convert a raw grade to the 0-4 scale. Numeric grades are stored in tenths; transcript codes map to null."""
        scale = map_from_arrays(
            lit(list(LETTER_GRADES)), lit(list(LETTER_GRADES.values()))
        )
        letter = trim_whitespace(grade) if self.trim_letters else grade
        return coalesce(
            try_element_at(scale, letter),
            parse_decimal(trim_whitespace(grade), signs="+-") / 10,
        )

    def label(self, numeric_grade: Column, code: Column, incomplete: Column) -> Column:
        """Return 1 for an adverse outcome, 0 for a non-adverse outcome, or null if unknown (e.g. ``CR``)."""
        return (
            (numeric_grade <= self.cutoff)
            | code.isin(*self.adverse_codes)
            | (incomplete == 1)
        ).cast("int")


DEFAULT_POLICY = GradingPolicy()
