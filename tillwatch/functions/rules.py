"""Business rules as column expressions for both batch and streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

# Membership tiers from lowest to highest; a tier's index is its rank.
TIERS = ("Bronze", "Silver", "Gold")

# Satisfaction levels and the rating threshold that separates them.
SATISFIED, NEUTRAL, UNSATISFIED = LEVELS = ("Satisfied", "Neutral", "Unsatisfied")
NEUTRAL_RATING = 4.0


def age_group(age_col: str = "age", unknown: str | None = "Over 50") -> Column:
    """Return the marketing age band. Null ages default to ``Over 50`` for consistency with existing reports."""
    age = col(age_col)
    return (
        when(age < 35, "Under 35")
        .when(age <= 50, "Between 35-50")
        .when(age > 50, "Over 50")
        .otherwise(unknown)
    )


def membership_rank(tier_col: str = "membership_type") -> Column:
    """Return the tier's rank (0, 1 or 2), or null if it has no exact match in ``TIERS``."""
    return coalesce(
        *[when(col(tier_col) == tier, rank) for rank, tier in enumerate(TIERS)]
    )


def level_from_rating(rating_col: str = "average_rating") -> Column:
    """Map a rating to a satisfaction level, returning null for a null or NaN rating."""
    rating = nanvl(rating_col, lit(None))
    return (
        when(rating > NEUTRAL_RATING, SATISFIED)
        .when(rating == NEUTRAL_RATING, NEUTRAL)
        .when(rating < NEUTRAL_RATING, UNSATISFIED)
    )


@dataclass(frozen=True)
class ChurnRule:
    """Churn risk criteria: no purchase for more than ``quiet_days`` days and satisfaction equal to ``level``."""

    quiet_days: int = 30
    level: str = UNSATISFIED

    def holds(self, level_col: str = "satisfaction_level") -> Column:
        """Return true for at-risk rows. The result is never true if either input is null."""
        return (col("days_since_last_purchase") > self.quiet_days) & (
            col(level_col) == self.level
        )


CHURN_RULE = ChurnRule()
