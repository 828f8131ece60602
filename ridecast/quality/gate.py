"""The three data quality checks that staged data must pass before it is loaded into the model.

1. No temperature lies outside the plausible range.
2. No trip has a negative distance.
3. There are at least as many observation rows as the period has hours.

Missing values pass. Check 3 counts rows, so duplicates can mask gaps; use ``find_observation_gaps`` to detect them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from ridecast.model.trips import has_negative_distance
from ridecast.operators.frames import union_all

# Plausible temperature range in Celsius (inclusive), and the number of hours in the longest month.
TEMPERATURE_RANGE = (-100, 100)
MAX_HOURS_PER_MONTH = 24 * 31


class QualityGateError(RuntimeError):
    """Raised when a failed staging check blocks a load."""

    def __init__(self, check_no: int, result: int):
        super().__init__(
            f"Load refused: staging check {check_no} gave {result}, and only 0 passes."
        )
        self.check_no = check_no
        self.result = result


def has_implausible_temperature() -> Column:
    return ~col("temp_c").between(*TEMPERATURE_RANGE)


def build_gate_report(
    observations: DataFrame,
    trips: DataFrame,
    min_observations: int = MAX_HOURS_PER_MONTH,
) -> DataFrame:
    """Return ``check_no``, ``result``, ``passed`` and ``stops_load`` for each check, scanning each table once."""
    weather_flags = observations.select(
        has_implausible_temperature().alias("implausible"), lit(1).alias("observed")
    )
    trip_flags = trips.filter(has_negative_distance()).select(
        lit(1).alias("negative_distance")
    )
    too_few_observations = (count("observed") < min_observations).cast("bigint")
    results = array(
        count_if("implausible"), count("negative_distance"), too_few_observations
    )
    return (
        union_all([weather_flags, trip_flags])
        .agg(results.alias("results"))
        .select(posexplode("results").alias("earlier", "result"), "results")
        .selectExpr(
            "earlier + 1 AS check_no",
            "result",
            "result = 0 AS passed",
            "result != 0 AND forall(slice(results, 1, earlier), other -> other = 0) AS stops_load",
        )
    )


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` if a check in the output of ``build_gate_report`` blocks the load."""
    for check in report.collect():
        if check.stops_load:
            raise QualityGateError(check.check_no, check.result)
