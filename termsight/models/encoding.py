"""Feature encodings for model inputs. Encoded values are always finite, even for null or infinite inputs."""

from collections.abc import Iterable

from termsight.functions.weeks import feature_column, split_feature_column

SCORE_MEASURES = {"curr_pct_score", "csum_pct_score", "all_mean_curr_score"}

# Approximate fraction of a week's points that an average student loses.
TYPICAL_LOSS = 0.2


def unit_score(column: str) -> str:
    """Return SQL that clamps a score to [0, 1]."""
    return f"least(greatest({column}, 0D), 1D)"


def log_count(column: str) -> str:
    """Return SQL for ln(1 + x), which reduces the effect of outliers. Null, NaN and negative counts map to 0."""
    return f"log1p(least(greatest(nanvl({column}, 0D), 0D), 1E308D))"


def encode(columns: Iterable[str]) -> dict[str, str]:
    """Return a SQL encoding for each column: counts on a log scale, and scores as the fraction of points lost.

    The training set fills weeks without assignments with a score of 0. That says nothing about
    performance, so those weeks are imputed with ``TYPICAL_LOSS``.
    """
    encodings = {}
    for column in columns:
        measure, week = split_feature_column(column) or (column, None)
        if measure in SCORE_MEASURES:
            has_assignments = f"{feature_column('all_assignments', week)} > 0"
            encodings[column] = (
                f"if({has_assignments}, 1 - {unit_score(column)}, {TYPICAL_LOSS}D)"
            )
        else:
            encodings[column] = log_count(column)
    return encodings
