"""Each stream is stopped just after it has stored a batch, before Spark has noted that, and is resumed."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from ridecast.model.tables import QUARANTINED_TRIPS, TAXI_FACTS
from ridecast.plans import loading, streams
from ridecast.plans.catalog import discover_jobs
from ridecast.plans.sql import load_equivalent_sql
from ridecast.sources.feeds import Feeds
from ridecast.streaming import facts, sinks
from ridecast.streaming.sinks import run_available_now
from ridecast.streaming.sources import replay_feed, read_feed_stream
from tests.awkward_feeds import generate_edge_case_feeds
from tests.rows import (
    observation,
    record,
    make_response,
    trip,
    values,
    write_feeds,
    write_file,
)
from tests.support import Stopped, assert_same_rows, list_data_files, run_duckdb_query

STREAM_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == streams.__name__
]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_a_resumed_stream_loses_and_doubles_nothing(spark, awkward_dir, warehouse, job):
    for_each_batch = DataStreamWriter.foreachBatch

    def stopping_after_the_second_batch(writer, store):
        def store_then_stop(batch, batch_id):
            store(batch, batch_id)
            if batch_id == 1:
                raise Stopped

        return for_each_batch(writer, store_then_stop)

    with patch.object(
        DataStreamWriter, "foreachBatch", stopping_after_the_second_batch
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, awkward_dir, warehouse)
    resumed = job(spark, awkward_dir, warehouse).toArrow()
    assert_same_rows(
        resumed, run_duckdb_query(load_equivalent_sql(job.__name__), awkward_dir)
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_a_folder_is_streamed_in_place_and_new_files_are_picked_up(
    spark, tmp_path, warehouse, files
):
    def arrive(number: int, *trips: dict) -> None:
        write_file(
            tmp_path / "trip_records.parquet" / f"{number}.parquet",
            "trip_records",
            list(trips),
        )

    for number in range(files):
        arrive(number, trip())
    assert streams.stream_trip_facts(spark, str(tmp_path), warehouse).count() == files

    arrive(3, trip("1969-12-31 18:00"), trip(total="-1.00"))
    assert (
        streams.stream_trip_facts(spark, str(tmp_path), warehouse).count() == files + 1
    )
    assert len(set(values(warehouse.table(TAXI_FACTS).read(), "ride_id"))) == files + 1
    assert values(warehouse.table(QUARANTINED_TRIPS).read(), "reason") == [
        "negative_amount"
    ]
    assert not (warehouse.folder / "inboxes").exists()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_that_starts_with_one_file_takes_in_a_later_one(
    spark, awkward_dir, tmp_path, warehouse, job
):
    for half in (0, 1):
        for feed, rows in generate_edge_case_feeds().items():
            is_static = (
                feed == "weather_observations"
                and job is streams.stream_rides_per_hour_by_rain
            )
            arriving = rows[half::2] if not is_static else [] if half else rows
            write_file(
                tmp_path / "feeds" / f"{feed}.parquet" / f"{half}.parquet",
                feed,
                arriving,
            )
        result = job(spark, str(tmp_path / "feeds"), warehouse)
    assert_same_rows(
        result.toArrow(),
        run_duckdb_query(load_equivalent_sql(job.__name__), awkward_dir),
    )


def test_a_single_file_that_changes_is_refused_rather_than_ignored(
    spark, tmp_path, warehouse
):
    replay_feed(
        Feeds(spark, write_feeds(tmp_path, trip_records=[trip()])),
        "trip_records",
        warehouse.folder,
    )
    with pytest.raises(ValueError, match="has changed"):
        replay_feed(
            Feeds(spark, write_feeds(tmp_path, trip_records=[trip(fare=None)])),
            "trip_records",
            warehouse.folder,
        )


def test_the_stream_refuses_files_that_were_loaded_whole(spark, tmp_path, warehouse):
    data_dir = write_feeds(tmp_path / "feeds", trip_records=[trip()])
    loading.build_trip_facts(spark, data_dir, warehouse)
    with pytest.raises(StreamingQueryException, match="already stored"):
        streams.stream_trip_facts(spark, data_dir, warehouse)
    assert warehouse.table(TAXI_FACTS).read().count() == 1


def test_a_long_stream_merges_its_small_files(spark, tmp_path, warehouse):
    with patch.object(sinks, "BATCHES_BETWEEN_TIDYING", 2):
        rides = streams.stream_trip_facts(
            spark, write_feeds(tmp_path / "feeds", trip_records=[trip()] * 2), warehouse
        )
    assert (
        rides.count() == 2
        and len(list_data_files(warehouse.folder / TAXI_FACTS.name)) == 1
    )


def test_unusable_responses_are_set_aside(spark, tmp_path, warehouse):
    # The cut-off payload is made up for the test.
    responses = [
        make_response(1, "2021-01-04", [record(observation())]),
        make_response(2, "2021-01-04", '{"observations": ['),
    ]
    write_file(tmp_path / "inbox" / "0.parquet", "station_responses", responses)
    run_available_now(
        facts.observations_writer(
            read_feed_stream(spark, "station_responses", str(tmp_path / "inbox")),
            warehouse,
        )
    )
    assert values(
        warehouse.table(facts.REPORTED_OBSERVATIONS).read(), "response_id"
    ) == [1]
    assert values(warehouse.table(facts.UNUSABLE_RESPONSES).read(), "response_id") == [
        2
    ]
