"""Landing area for the raw feeds, stored as CSV with headers in partitions that can be overwritten independently."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, isnotnull, last_day, lit, when

from ridecast.functions.clock import date_key, month_label
from ridecast.model.tables import LOCATION_COLUMNS
from ridecast.schemas import TRIP_COLUMNS, WEATHER_COLUMNS, ZONE_COLUMNS
from ridecast.session import materialized, run_concurrently
from ridecast.sources.csv_files import (
    read_csv,
    unsorted_slices,
    write_csv,
    write_csv_slices,
)
from ridecast.sources.files import Folder, escape_glob
from ridecast.sources.responses import (
    flatten_records,
    get_latest_parsed_records,
    extract_record_json,
)


class WeatherDays:
    """Weather records as CSV, partitioned by request date. ``by`` lists the string columns that identify a station."""

    def __init__(self, folder: Folder, by: tuple[str, ...] = ()):
        self.days = folder / "days"
        self.unusable = folder / "unusable_responses"
        self._by = by

    def land(
        self, responses: DataFrame, start: date = date.min, end: date = date.max
    ) -> list[str]:
        """Land the latest usable response for each station and day from ``start`` to ``end``, inclusive.

        Only partitions with a usable response are overwritten, so ranges may overlap. Unusable
        responses are quarantined by request date and never overwrite records. Returns the days landed.
        """
        key_cols = [*self._by, "request_date"]
        is_usable = isnotnull("records")
        requested = responses.filter(_requested_between(start, end)).withColumn(
            "records", extract_record_json()
        )
        with materialized(
            requested.withColumn("payload", when(~is_usable, col("payload")))
        ) as parsed:
            days = [
                day
                for (day,) in parsed.filter(is_usable)
                .selectExpr("string(request_date)")
                .distinct()
                .collect()
            ]
            latest_responses = get_latest_parsed_records(parsed, key_cols).hint(
                "rebalance", "request_date"
            )
            records = flatten_records(latest_responses, col("records"), key_cols).drop(
                "record_no"
            )
            unusable = (
                parsed.filter(~is_usable)
                .drop("records")
                .hint("rebalance", "request_date")
            )
            quarantine_writer = unusable.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            run_concurrently(
                responses.sparkSession,
                lambda: write_csv_slices(records, self.days, "request_date", days),
                lambda: quarantine_writer.partitionBy("request_date").parquet(
                    self.unusable.path
                ),
            )
        return days

    def read(self) -> DataFrame:
        columns = {
            **dict.fromkeys(self._by, "string"),
            **WEATHER_COLUMNS,
            "request_date": "date",
        }
        return read_csv(self.days, columns).fillna("", list(self._by))

    def read_unusable(self) -> DataFrame:
        """Read the quarantined responses."""
        return self.unusable.spark.read.parquet(escape_glob(self.unusable.path))

    def read_numbered(self, start: date, end: date) -> DataFrame:
        """Read the records from ``start`` to ``end``, adding a ``date_key`` and a 1-based ``day_no``."""
        day_no = datediff("request_date", lit(start.isoformat())) + 1
        day_cols = [date_key("request_date").alias("date_key"), day_no.alias("day_no")]
        landed = self.read().filter(_requested_between(start, end))
        return landed.select(*self._by, "request_date", *day_cols, *WEATHER_COLUMNS)


class TripMonths:
    """Trips as CSV, with one partition per monthly source file."""

    def __init__(self, folder: Folder):
        self.months = folder

    def land(self, trips: DataFrame) -> list[str]:
        """Land trips partitioned by source file month, regardless of pickup date. Returns the months overwritten."""
        labelled = trips.select(
            *TRIP_COLUMNS, month_label("file_month").alias("month_label")
        )
        with unsorted_slices(trips.sparkSession):
            write_csv_slices(labelled, self.months, "month_label")
        months = trips.select("file_month").distinct().select(month_label("file_month"))
        return sorted({label for (label,) in months.collect()})

    def land_month(self, trips: DataFrame, year: int, month: int) -> None:
        """Land only the trips from the given month's file."""
        self.land(trips.filter(is_in_file_month(year, month)))

    def read(self) -> DataFrame:
        return read_csv(self.months, {**TRIP_COLUMNS, "month_label": "string"}).select(
            "month_label", *TRIP_COLUMNS
        )


class ZoneFile:
    """The zone lookup file, landed with its values unchanged."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def land(self, zones: DataFrame) -> None:
        write_csv(zones.select(*ZONE_COLUMNS), self.folder)

    def read(
        self, column_names: tuple[str, ...] = tuple(LOCATION_COLUMNS)
    ) -> DataFrame:
        """Read the file, mapping its fields by position to the given zone dimension columns."""
        return read_csv(
            self.folder, {name: LOCATION_COLUMNS[name] for name in column_names}
        )


class LandingArea:
    """Root folder for the landed data of all feeds."""

    def __init__(self, folder: Folder):
        self.city_weather = WeatherDays(folder / "city_weather")
        self.station_weather = WeatherDays(
            folder / "station_weather", by=("station_code",)
        )
        self.trips = TripMonths(folder / "trips")
        self.zones = ZoneFile(folder / "zones")


def is_in_file_month(year: int, month: int) -> Column:
    first_day = lit(date(year, month, 1))
    return col("file_month").between(first_day, last_day(first_day))


def _requested_between(start: date, end: date) -> Column:
    return expr(
        f"request_date BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}'"
    )
