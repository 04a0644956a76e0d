"""Provider response checks: API health, location naming and consistency between feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.payloads import EPOCH, NUMBER, STRING, extract_payload
from skyledger.functions.times import MINUTE, local_date
from skyledger.functions.weather import plausible
from skyledger.operators.feeds import filter_successful, tag_feeds
from skyledger.operators.series import as_of_join
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage, union_all

AGREEMENT_WINDOW = 90 * MINUTE


def call_health(current: DataFrame, history: DataFrame, zone: str = ZONE) -> DataFrame:
    """Count calls by outcome and requests that never returned HTTP 200, per feed and local date."""
    status = F.col("status")
    outcomes = {
        "calls": F.lit(True),
        "ok": status == 200,
        "throttled": status == 429,
        "unanswered": status.isNull(),
        "other_failures": ~status.isin(200, 429),
    }
    requests = (
        tag_feeds(current, history)
        .groupBy(
            "feed", local_date("fetched_at", zone).alias("date"), "name", "requested_at"
        )
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    return requests.groupBy("feed", "date").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        F.count("*").alias("requests"),
        F.count_if(requests["ok"] == 0).alias("failed_requests"),
    )


def provider_names(current: DataFrame) -> DataFrame:
    """Return each location's most frequent provider name and the number of locations sharing it."""
    successful = filter_successful(current.filter(F.col("name").isNotNull()))
    parsed = extract_payload(successful, {"provider_name": (STRING, "name")})
    name_counts = (
        parsed.dropna(subset="provider_name").groupBy("name", "provider_name").count()
    )
    most_frequent = F.min(F.struct(-F.col("count"), "provider_name"))["provider_name"]
    mapping = name_counts.groupBy("name").agg(
        most_frequent.alias("provider_name"),
        F.sum("count").alias("responses"),
        F.max("count").alias("agreeing"),
    )
    mapping = mapping.withColumn("renamed", F.col("provider_name") != F.col("name"))
    location_counts = mapping.groupBy("provider_name").agg(
        F.count("*").alias("shared_by")
    )
    return join_lookup(mapping, location_counts, ["provider_name"]).select(
        *mapping.columns, "shared_by"
    )


def feed_agreement(current: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each location's polled temperatures with the historical readings nearest in time.

    A poll is matched if there is a historical reading within 90 minutes, with ties going to the
    earlier one. Historical readings are deduplicated by timestamp, keeping the latest fetch.
    """
    current, history = (
        filter_successful(df.filter(F.col("name").isNotNull()))
        for df in (current, history)
    )
    polled = extract_payload(current, {"temp": (NUMBER, "main.temp")})
    polled = polled.filter(plausible("temp")).withColumn(
        "at", F.unix_micros("fetched_at")
    )
    historical = extract_payload(
        history, {"temp": (NUMBER, "temp"), "dt": (EPOCH, "dt")}
    )
    historical = historical.filter(plausible("temp") & F.col("dt").isNotNull())
    latest_temp = F.max_by("temp", F.struct("fetched_at", "response_id")).alias("temp")
    readings = union_all(
        [
            polled.groupBy("name", "at", "temp").agg(F.count("*").alias("copies")),
            historical.groupBy("name", F.unix_micros("dt").alias("at")).agg(
                latest_temp
            ),
        ]
    )
    readings = stage(readings, "temperatures")

    poll_count = F.col("copies")
    history_readings = readings.filter(poll_count.isNull()).drop("copies")
    joined = as_of_join(
        readings.filter(poll_count.isNotNull()),
        history_readings,
        ["name"],
        "at",
        MINUTE,
    )
    gap_before = F.col("at") - F.col("before.at")
    gap_after = F.col("after.at") - F.col("at")
    nearest_temp = F.when(
        gap_before <= F.least(gap_after, F.lit(AGREEMENT_WINDOW)), F.col("before.temp")
    )
    nearest_temp = nearest_temp.when(gap_after <= AGREEMENT_WINDOW, F.col("after.temp"))
    pair_count = F.when(nearest_temp.isNotNull(), poll_count)
    metrics = {
        "current_mean": F.col("temp"),
        "history_mean": nearest_temp,
        "mean_abs_diff": F.abs(F.col("temp") - nearest_temp),
    }
    return joined.groupBy("name").agg(
        F.sum(poll_count).alias("polls"),
        F.coalesce(F.sum(pair_count), F.lit(0)).alias("pairs"),
        *(
            (F.sum(pair_count * value) / F.sum(pair_count)).alias(name)
            for name, value in metrics.items()
        ),
    )
