"""Defaults that make the named queries reproducible. Jobs take the time and seeds as arguments."""

from datetime import UTC, datetime

AS_OF = datetime(2024, 7, 1, tzinfo=UTC)
SHOWCASE_SEED = 42
RECOMMENDATION_SEED = 7
