"""Write fact and dimension tables, and build the full star schema from staged data."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
)

from ridecast.functions.clock import (
    from_epoch_seconds,
    local_date,
    month_label,
    start_of_month,
    to_wall_clock,
)
from ridecast.functions.numbers import sum_money
from ridecast.model.dimensions import build_time_dim, with_calendar_fields
from ridecast.model.matching import create_trip_weather_view, read_trip_weather_view
from ridecast.model.tables import (
    LOAD_LOGS,
    QUARANTINED_OBSERVATIONS,
    QUARANTINED_TRIPS,
    RESPONSE_LOG,
    TIME_PARTITIONED_TABLES,
    TAXI_FACTS,
    TAXI_LOCATIONS,
    TIME_TABLE,
    WEATHER_FACTS,
    load_key,
)
from ridecast.model.trips import get_rejected_trips, to_trip_facts
from ridecast.model.weather import (
    CITY_STATION,
    with_city_station_code,
    rejection_reason,
    to_weather_facts,
)
from ridecast.operators.frames import union_all
from ridecast.operators.instant_sets import (
    get_packed_bounds,
    pack_timestamps,
    estimate_unpack_tasks,
    unpack_timestamps,
    subtract_timestamps,
)
from ridecast.operators.keys import MAX_TASKS, with_ranged_ids
from ridecast.operators.layout import repartition_by_date
from ridecast.quality.gate import (
    MAX_HOURS_PER_MONTH,
    enforce_quality_gate,
    build_gate_report,
)
from ridecast.session import materialized, run_concurrently
from ridecast.sources.ledger import LoadLedger
from ridecast.sources.warehouse import TableSpec, Warehouse

# Ledger marker recorded once a full monthly load or a stream has initialized the trip facts.
STARTED = "started"


def get_ride_ledger(warehouse: Warehouse) -> LoadLedger:
    return LoadLedger(warehouse, TAXI_FACTS, QUARANTINED_TRIPS)


def store_rides(
    warehouse: Warehouse,
    trips: DataFrame,
    key: Column,
    load_keys: Collection[str],
    max_tasks: int = MAX_TASKS,
    after: Sequence[Callable[[], None]] = (),
) -> None:
    """Append valid ``trips`` under their load ``key`` with new ride IDs, and quarantine the rest.

    Existing rows for ``load_keys`` are replaced. A new load does not rewrite any existing files.
    IDs are reserved before the write, so they are never reused, even if the write fails.
    The ``after`` callbacks run concurrently with the ride count and must succeed before any ride is modified.
    """
    reporting_cols = [
        col_name for col_name in TAXI_FACTS.optional if col_name in trips.columns
    ]
    keyed_trips = trips.withColumn("load_key", key)
    rides = to_trip_facts(keyed_trips, "load_key", *reporting_cols).drop("pickup_time")
    dated_rides = rides.withColumn("pickup_date", local_date("pickup_timestamp"))
    partitioned_rides, *_ = run_concurrently(
        warehouse.spark,
        lambda: repartition_by_date(dated_rides, "pickup_date", max_tasks),
        *after,
    )

    get_ride_ledger(warehouse).begin(load_keys)
    fact_table = warehouse.table(TAXI_FACTS)
    quarantine_table = warehouse.table(QUARANTINED_TRIPS)

    def append_rides() -> None:
        first_range = warehouse.reserve_numbers("ride_id_ranges", max_tasks)
        fact_table.append(
            with_ranged_ids(partitioned_rides, "ride_id", first_range, max_tasks)
        )

    reported_month = coalesce(*map(month_label, reporting_cols), lit("unknown"))
    rejected_df = get_rejected_trips(keyed_trips).withColumn(
        "reported_month", reported_month
    )
    run_concurrently(
        warehouse.spark,
        append_rides,
        lambda: quarantine_table.append(quarantine_table.gathered(rejected_df)),
    )


def store_monthly_rides(
    warehouse: Warehouse, trips: DataFrame, after: Sequence[Callable[[], None]] = ()
) -> None:
    """Truncate the trip facts, then reload them from the monthly files once the ``after`` callbacks succeed."""
    forget_rides(warehouse)
    key = load_key("month", "file_month")
    store_rides(
        warehouse,
        trips,
        key,
        [month_key for (month_key,) in trips.select(key).distinct().collect()],
        after=after,
    )
    get_ride_ledger(warehouse).note([STARTED])


def has_trip_facts(warehouse: Warehouse) -> bool:
    """Return whether the trip facts are initialized and non-empty, or an incremental load has been logged."""
    is_initialized = (
        get_ride_ledger(warehouse).has_begun(STARTED)
        and not warehouse.table(TAXI_FACTS).read().isEmpty()
    )
    return is_initialized or bool(get_active_load_logs(warehouse))


def forget_rides(warehouse: Warehouse) -> None:
    """Truncate the trip facts, clearing the incremental load logs first so that those loads are rerun."""
    for spec in (*get_active_load_logs(warehouse), TAXI_FACTS, QUARANTINED_TRIPS):
        warehouse.recreate(spec)
    get_ride_ledger(warehouse).start_over()


def get_active_load_logs(warehouse: Warehouse) -> list[TableSpec]:
    """Return the log tables that have recorded an incremental load since the facts were last reset."""
    return [
        spec
        for spec in LOAD_LOGS
        if warehouse.holds(spec) and not warehouse.table(spec).read().isEmpty()
    ]


def store_weather(
    warehouse: Warehouse, observations: DataFrame, max_phrase_length: int | None = None
) -> None:
    """Overwrite the weather facts with the valid observations from any station, and quarantine the rest."""
    if warehouse.holds(RESPONSE_LOG):
        warehouse.recreate(RESPONSE_LOG)
    weather_table = warehouse.table(WEATHER_FACTS)
    quarantine_table = warehouse.table(QUARANTINED_OBSERVATIONS)
    facts_df, rejected_df = split_valid_and_quarantined_observations(
        observations, max_phrase_length
    )
    run_concurrently(
        warehouse.spark,
        lambda: weather_table.overwrite(weather_table.gathered(facts_df)),
        lambda: quarantine_table.overwrite(quarantine_table.gathered(rejected_df)),
    )


def replace_weather_days(warehouse: Warehouse, observations: DataFrame) -> None:
    """Replace the weather facts for only the (station, local date) pairs in the staged observations.

    Incomplete observations are quarantined. A day with no complete observations is left unchanged.
    """
    weather_table = warehouse.table(WEATHER_FACTS)
    quarantine_table = warehouse.table(QUARANTINED_OBSERVATIONS)
    facts_df, rejected_df = split_valid_and_quarantined_observations(observations)
    day = to_date("local_time").alias("day")

    def upsert_station_days(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.select("*", day).join(
            facts_df.select("station_code", day), ["station_code", "day"], "left_anti"
        )
        return unchanged_df.drop("day").unionByName(facts_df)

    run_concurrently(
        warehouse.spark,
        lambda: weather_table.rewrite_partitions(
            weather_table.partitions_of(facts_df), upsert_station_days
        ),
        lambda: quarantine_table.append_missing(rejected_df),
    )


def split_valid_and_quarantined_observations(
    observations: DataFrame, max_phrase_length: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split staged observations into weather fact rows and quarantine rows."""
    validated_df = observations.withColumns(
        {
            "reason": rejection_reason(observations, max_phrase_length),
            "is_city": col("station_code").eqNullSafe(CITY_STATION),
            "local_month": start_of_month(
                local_date(from_epoch_seconds("valid_time_gmt"))
            ),
        }
    )
    facts_df = to_weather_facts(
        validated_df.filter("reason IS NULL"),
        "station_code",
        *WEATHER_FACTS.partition_by,
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").withColumn(
        "load_key", load_key("month", "local_month")
    )
    return facts_df.withColumn("local_time", to_wall_clock("time_column")), rejected_df


def write_time_dimension(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> None:
    """Overwrite the time dimension with the timestamps of the staged trips and observations."""
    warehouse.table(TIME_TABLE).overwrite(build_time_dim(trips, observations))


def append_unseen_instants(warehouse: Warehouse, instants: DataFrame) -> None:
    """Append each distinct new ``time_column`` value to the time dimension, with its earliest ``added_at`` if present.

    Only the month partitions covering the input are read, and no existing file is rewritten.
    Loads call this before writing their facts to preserve referential integrity.
    """
    time_table = warehouse.table(TIME_TABLE)
    audit_cols = ["added_at"] if "added_at" in instants.columns else []
    with materialized(pack_timestamps(instants, *audit_cols)) as packed_df:
        month_partitions, num_tasks = run_concurrently(
            warehouse.spark,
            lambda: time_table.partitions_of(
                with_calendar_fields(get_packed_bounds(packed_df))
            ),
            lambda: estimate_unpack_tasks(packed_df),
        )
        if month_partitions:
            new_timestamps = unpack_timestamps(
                subtract_timestamps(
                    packed_df, time_table.read_partitions(month_partitions)
                ),
                num_tasks,
            )
            if audit_cols:
                new_timestamps = new_timestamps.groupBy("base", "time_column").agg(
                    F.min("added_at").alias("added_at")
                )
            time_table.append(with_calendar_fields(new_timestamps))


def load_star_schema(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> None:
    """Overwrite the time dimension, then both fact tables, and create the trip-weather view."""
    write_time_dimension(warehouse, trips, observations)
    write_facts(warehouse, trips, observations)


def write_facts(
    warehouse: Warehouse, trips: DataFrame, observations: DataFrame
) -> None:
    """Overwrite the trip and weather facts concurrently, then create the view that joins them."""
    run_concurrently(
        warehouse.spark,
        lambda: store_monthly_rides(warehouse, trips),
        lambda: store_weather(warehouse, with_city_station_code(observations)),
    )
    create_trip_weather_view(warehouse)


def compact_model(warehouse: Warehouse) -> None:
    """Compact small files in the fact tables, time dimension and trip quarantine without changing any rows."""
    run_concurrently(
        warehouse.spark,
        *(
            warehouse.table(spec).compact
            for spec in (*TIME_PARTITIONED_TABLES, QUARANTINED_TRIPS)
        ),
    )


def validate_and_load_star_schema(
    warehouse: Warehouse,
    trips: DataFrame,
    observations: DataFrame,
    min_observations: int = MAX_HOURS_PER_MONTH,
) -> None:
    """Run the quality gate, then ``load_star_schema``. A failed gate raises ``QualityGateError`` before any write."""
    enforce_quality_gate(build_gate_report(observations, trips, min_observations))
    load_star_schema(warehouse, trips, observations)


def read_facts(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the trip facts and the city's weather facts with the schema the analyses expect."""
    rides = (
        warehouse.table(TAXI_FACTS)
        .read()
        .withColumn("pickup_time", to_wall_clock("pickup_timestamp"))
    )
    return rides, warehouse.table(WEATHER_FACTS).read().filter("is_city")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per local date, for reconciling the star schema with its sources after a load."""
    zone_ids = warehouse.table(TAXI_LOCATIONS).read().select("location_id")
    rides = warehouse.table(TAXI_FACTS).read()
    for prefix in ("pickup", "drop_off"):
        known_zones = zone_ids.select(
            col("location_id").alias(f"{prefix}_location_id"),
            lit(True).alias(f"{prefix}_known"),
        )
        rides = rides.join(known_zones, f"{prefix}_location_id", "left")

    def aggregate_by_date(
        df: DataFrame, timestamp_col: str, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(local_date(timestamp_col).alias("local_date")).agg(
            count("*").alias(count_alias), *extra_aggs
        )

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0)).alias(col_name)

    time_dim = warehouse.table(TIME_TABLE).read()
    match_counts = (
        read_trip_weather_view(warehouse)
        .groupBy(col("pickup_timestamp").alias("time_column"))
        .count()
    )
    matched_by_date = match_counts.join(time_dim, "time_column").groupBy(
        expr("make_date(year, month, day) AS local_date")
    )
    zoned_rides = expr("count_if(pickup_known AND drop_off_known) AS zoned_rides")
    daily_totals = [
        aggregate_by_date(time_dim, "time_column", "instants"),
        aggregate_by_date(
            rides,
            "pickup_timestamp",
            "rides",
            F.sum("paid_amount").alias("paid"),
            zoned_rides,
        ),
        matched_by_date.agg(F.sum("count").alias("matched_rides")),
        aggregate_by_date(
            warehouse.table(WEATHER_FACTS).read(), "time_column", "observations"
        ),
    ]
    return (
        union_all(daily_totals)
        .groupBy("local_date")
        .agg(
            *map(sum_or_zero, ("instants", "rides")),
            sum_money("paid").alias("paid_total"),
            *map(sum_or_zero, ("zoned_rides", "matched_rides", "observations")),
        )
    )


def build_pickup_date_report(warehouse: Warehouse) -> DataFrame:
    """Report the load count, ride count, total paid, pickup time range and matched ride count per pickup date."""
    rides_by_date = warehouse.table(TAXI_FACTS).read().groupBy("pickup_date")
    totals = rides_by_date.agg(
        count_distinct("load_key").alias("loads"),
        count("*").alias("rides"),
        sum_money("paid_amount").alias("paid_total"),
        F.min("pickup_timestamp").alias("first_pickup"),
        F.max("pickup_timestamp").alias("last_pickup"),
    )
    match_counts = (
        read_trip_weather_view(warehouse)
        .groupBy("pickup_date")
        .agg(count("*").alias("matched_rides"))
    )
    return totals.join(match_counts, "pickup_date", "left").fillna({"matched_rides": 0})
