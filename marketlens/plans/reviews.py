"""Review handling: how quickly reviews are answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, ModelConfig
from marketlens.operators.ordering import exact_percentiles, join_small
from marketlens.sources.tables import MarketTables

_MICROS_PER_HOUR = 3_600_000_000.0


def review_response_time(tables: MarketTables, config: ModelConfig = DEFAULT) -> DataFrame:
    """Per review score (NULL its own row): reviews, mean and exact median answer hours, commented."""
    r = tables.once("order_reviews", ["review_score", "review_comment_message", "review_creation_date",
                                      "review_answer_timestamp"])
    r = r.select(
        "review_id", "order_id", "review_score",
        (F.timestamp_diff("MICROSECOND", "review_creation_date", "review_answer_timestamp")
         / F.lit(_MICROS_PER_HOUR)).alias("hours"),
        (F.length(F.regexp_replace("review_comment_message", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")) > 0)
        .alias("_commented"),
        F.xxhash64("review_id", "order_id").alias("_row"),
    )
    base = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("hours").alias("mean_hours"),
        F.count(F.when(F.col("_commented"), F.lit(1))).alias("commented"),
    )
    med = exact_percentiles(r, "hours", "_row", {"median_hours": 0.5}, partition_by=["review_score"],
                            buckets=config.order_buckets)
    return join_small(base, med, ["review_score"]).select(
        "review_score", "reviews", "mean_hours", "median_hours", "commented").orderBy("review_score")
