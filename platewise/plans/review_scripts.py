"""Scripts that reviews are written in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.selection import first_per_key, nulls_last


def review_language_mix(reviews: DataFrame) -> DataFrame:
    """Per restaurant, reviews in Latin and in other scripts, to find those that
    the English classifier cannot read.

    A review counts once, however often it was landed, and has the script of
    most of its letters (Latin if equal); a text without letters has none.
    """
    letters = F.regexp_replace("review_text", r"\P{L}+", "")
    latin = F.length(F.regexp_replace(letters, r"\P{IsLatin}+", ""))
    counted = reviews.select(
        "review_id",
        "restaurant_id",
        F.coalesce(latin, F.lit(0)).alias("latin"),
        F.coalesce(F.length(letters) - latin, F.lit(0)).alias("other"),
    )
    columns = ["restaurant_id", "latin", "other"]
    once = first_per_key(counted, ["review_id"], nulls_last(F.col("restaurant_id")), columns)
    latin, other = F.col("latin"), F.col("other")
    return once.groupBy("restaurant_id").agg(
        F.count("*").alias("reviews"),
        F.count_if((latin > 0) & (latin >= other)).alias("latin_reviews"),
        F.count_if(other > latin).alias("other_reviews"),
        F.count_if((latin == 0) & (other == 0)).alias("no_script_reviews"),
        F.count_if((latin > 0) & (other > 0)).alias("mixed_reviews"),
    )
