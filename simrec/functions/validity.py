"""Which rows count as ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import col

MIN_STARS = 1.0
MAX_STARS = 5.0


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("business_id").isNotNull()


def is_valid_rating() -> Column:
    """Both ids, and stars on the scale. NaN sorts above every number and so fails."""
    stars = col("stars")
    return has_ids() & stars.isNotNull() & stars.between(MIN_STARS, MAX_STARS)


def is_valid_event() -> Column:
    """A rating from the feed that also says when it was given."""
    return is_valid_rating() & col("rated_at").isNotNull()
