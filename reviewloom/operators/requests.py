"""Filters for site requests, which may be delivered more than once and are processed in batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_by_route(requests: DataFrame, route: str, *fields: str) -> DataFrame:
    """Return the deduplicated requests to `route`, with `request_id` and the given fields."""
    return (
        requests.filter(col("route") == route).select("request_id", *fields).distinct()
    )


def get_target_ids(requests: DataFrame, route: str, key: str) -> DataFrame:
    """Return the distinct non-null target ids of requests to `route`, in a column named `key`."""
    with_target = requests.filter((col("route") == route) & col("target").isNotNull())
    return with_target.select(col("target").alias(key)).distinct()
