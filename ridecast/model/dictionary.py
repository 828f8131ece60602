"""Data dictionary: descriptions of the model's public columns, and its primary and foreign keys."""

from ridecast.model.tables import TAXI_FACTS, TAXI_LOCATIONS, TIME_TABLE, WEATHER_FACTS

DESCRIPTIONS = {
    TAXI_LOCATIONS.name: {
        "location_id": "Number of the taxi zone",
        "borough": "Borough in which the zone lies",
        "zone": "Name of the zone",
        "service_zone": "Service area to which the zone belongs",
    },
    TIME_TABLE.name: {
        "time_column": "An instant at which a trip began or ended, or weather was reported",
        "hour": "Local hour, 0 to 23",
        "day": "Local day of the month",
        "week": "ISO week, 1 to 53",
        "month": "Local month, 1 to 12",
        "year": "Local calendar year",
        "weekday": "Local day of the week, 0 for Sunday to 6 for Saturday",
    },
    TAXI_FACTS.name: {
        "ride_id": "Unique number of the ride, with gaps",
        "pickup_timestamp": "Instant at which the meter started",
        "dropoff_timestamp": "Instant at which the meter stopped",
        "passenger_count": "Passengers as entered in the cab; may be null or 0",
        "trip_distance": "Metered distance in miles",
        "pickup_location_id": "Zone in which the ride began",
        "drop_off_location_id": "Zone in which the ride ended",
        "fare_amount": "Metered fare",
        "paid_amount": "Total paid, with tip, tolls, taxes and surcharges",
    },
    WEATHER_FACTS.name: {
        "time_column": "Instant of the report",
        "temperature": "Air temperature in degrees Celsius",
        "dewpoint_temperature": "Dew point in degrees Celsius",
        "relative_humidity": "Relative humidity in percent",
        "pressure": "Air pressure as reported, near 1000",
        "windspeed": "Wind speed in metres per second",
        "precipitation": "Precipitation in millimetres; above 0 counts as rain",
        "feels_like": "Felt temperature in degrees Celsius",
        "classification": "The conditions in words",
    },
}

PRIMARY_KEYS = {
    TAXI_LOCATIONS.name: "location_id",
    TIME_TABLE.name: "time_column",
    TAXI_FACTS.name: "ride_id",
    WEATHER_FACTS.name: "time_column",
}

# Maps each (table, foreign key column) to the table whose primary key it references.
FOREIGN_KEYS = {
    (TAXI_FACTS.name, "pickup_timestamp"): TIME_TABLE.name,
    (TAXI_FACTS.name, "dropoff_timestamp"): TIME_TABLE.name,
    (TAXI_FACTS.name, "pickup_location_id"): TAXI_LOCATIONS.name,
    (TAXI_FACTS.name, "drop_off_location_id"): TAXI_LOCATIONS.name,
    (WEATHER_FACTS.name, "time_column"): TIME_TABLE.name,
}
