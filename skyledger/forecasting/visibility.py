"""Impute visibility for polls where the provider omitted it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.payloads import INT, LONG, extract_payload
from skyledger.functions.times import DAY, add_micros
from skyledger.operators.feeds import filter_successful
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage

# The maximum that the provider reports, and the default when there is no training data.
CLEAR_VISIBILITY_M = 10_000.0
MIN_EXAMPLES = 3


def estimate_visibility(responses: DataFrame) -> DataFrame:
    """Estimate visibility for polls that lack it and, for validation, for the last day's polls.

    The estimate is the median visibility of older polls with the same condition code, which
    minimises the absolute error. A rare code falls back to its group, such as 5xx for rain, and
    then to the global median.
    """
    layout = {"code": (LONG, "weather[0].id"), "visibility": (INT, "visibility")}
    visibility = F.col("visibility")
    recent_cutoff = add_micros(responses.agg(F.max("fetched_at")).scalar(), -DAY)
    polls = extract_payload(filter_successful(responses), layout).filter(
        F.col("code").isNotNull()
    )
    polls = polls.select(
        "response_id",
        "code",
        F.floor(F.col("code") / 100).alias("group"),
        F.when(visibility >= 0, visibility).alias("visibility"),
        (F.col("fetched_at") > recent_cutoff).alias("recent"),
    )
    polls = stage(polls, "polls")

    needs_estimate = F.col("recent") | visibility.isNull()
    train_df = polls.filter(~needs_estimate)
    target_df = polls.filter(needs_estimate)
    median = F.percentile_approx(visibility, 0.5)
    for level in ("code", "group"):
        level_median = F.when(F.count("*") >= MIN_EXAMPLES, median).alias(f"by_{level}")
        target_df = join_lookup(
            target_df, train_df.groupBy(level).agg(level_median), [level], "left"
        )
    global_median = train_df.agg(median).scalar()
    estimate = F.coalesce(
        "by_code", "by_group", global_median, F.lit(CLEAR_VISIBILITY_M)
    )
    return target_df.select("response_id", "visibility", estimate.alias("estimate"))
