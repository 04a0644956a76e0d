"""Row- and key-level quality checks: invalid values, inconsistent dew points and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import join_matching_names
from skyledger.functions.weather import PLAUSIBLE_RANGES, dew_point, plausible
from skyledger.operators.repeats import repeated_hashes, flag_candidate_duplicates
from skyledger.runtime import stage
from skyledger.schemas import KEY_COLUMNS, RECORD_COLUMNS, VALUE_COLUMNS
from skyledger.sources.tables import write_split

DEW_POINT_TOLERANCE = 2.0


def validate_readings(
    observations: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows separately, keeping all input columns, and return both.

    Quarantined rows list the columns that failed validation in ``violations``.
    """
    violations = {"timestamp": F.col("timestamp").isNull()}
    violations |= {
        measure: ~plausible(measure).eqNullSafe(True) for measure in PLAUSIBLE_RANGES
    }
    checked_df = observations.withColumns(
        {
            "violations": join_matching_names(violations),
            "violation_count": sum(
                condition.cast("int") for condition in violations.values()
            ),
        }
    )
    valid_df, quarantined_df = write_split(
        checked_df, F.col("violation_count") > 0, output_dir
    )
    return valid_df.select(*observations.columns), quarantined_df


def audit_dew_points(observations: DataFrame) -> DataFrame:
    """Recompute each dew point and flag stored values outside the tolerance as ``suspect``."""
    computed = F.when(plausible("temp"), dew_point(F.col("temp"), F.col("humidity")))
    audited_df = observations.select(
        *KEY_COLUMNS, "temp", "humidity", "dew_point", computed.alias("computed")
    )
    # Spark orders NaN above every number, so a stored NaN is also flagged.
    abs_error = F.abs(F.col("dew_point") - F.col("computed"))
    return audited_df.withColumn("suspect", abs_error > DEW_POINT_TOLERANCE)


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return duplicate keys and their conflicting columns across combined history and raw rows.

    Rows are prefiltered by key hash so that only candidate duplicates are compared in full.
    """
    hashes_df = stage(
        repeated_hashes(observations, KEY_COLUMNS).select("hash"), "repeated-hashes"
    )
    versions_df = (
        flag_candidate_duplicates(observations, KEY_COLUMNS, hashes_df)
        .filter("suspect")
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.count_if("stored").alias("in_history"),
            F.count_if(~F.col("stored")).alias("in_raw"),
        )
    )
    conflicts = {name: F.min(name) != F.max(name) for name in VALUE_COLUMNS}
    key_stats_df = versions_df.groupBy(*KEY_COLUMNS).agg(
        F.sum("in_history").alias("stored_copies"),
        F.sum("in_raw").alias("raw_copies"),
        F.count("*").alias("versions"),
        join_matching_names(conflicts).alias("differing"),
    )
    return key_stats_df.filter(F.col("stored_copies") + F.col("raw_copies") > 1)
