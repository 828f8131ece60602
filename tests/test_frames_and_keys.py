from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from ridecast.operators.batches import split_into_range_batches
from ridecast.operators.keys import with_dense_ids, with_ranged_ids
from ridecast.plans.profiling import trip_analysis_columns
from ridecast.sources.feeds import Feeds
from tests.rows import make_df, values


@pytest.fixture
def identical_rows(spark):
    return (
        spark.range(100, numPartitions=7)
        .filter("id NOT BETWEEN 20 AND 59")
        .select(lit("same").alias("text"))
    )


def test_ranged_ids_are_unique_within_and_between_writes(identical_rows):
    ids = sum(
        (
            values(with_ranged_ids(identical_rows, "id", first_range, 7), "id")
            for first_range in (0, 7, 2**34 - 7)
        ),
        [],
    )
    assert len(set(ids)) == 180
    assert min(ids) == 0


def test_ranged_ids_raise_on_range_overflow(identical_rows):
    with pytest.raises(ValueError):
        with_ranged_ids(identical_rows, "id", 2**34 - 6, 7)
    with pytest.raises(Exception, match="Too many tasks"):
        with_ranged_ids(identical_rows, "id", 0, 6).collect()


def test_dense_ids_have_no_gaps_across_empty_partitions(identical_rows):
    assert values(with_dense_ids(identical_rows, "id"), "id") == list(range(60))
    assert values(with_dense_ids(identical_rows, "id", seed=10, step=5), "id") == list(
        range(10, 310, 5)
    )


def test_range_batches_are_ordered_and_contain_each_row_once(spark):
    days = [None, *(date(2021, 1, day) for day in (1, 4, 5, 10))]
    df = make_df(spark, {"day": "date"}, [(day,) for day in days])
    assert [values(batch) for batch in split_into_range_batches(df, "day", 3)] == [
        days[:3],
        days[3:4],
        days[4:],
    ]


def test_missing_required_column_raises(spark, small_dir, tmp_path):
    Feeds(spark, small_dir)["trip_records"].drop("ratecodeid").write.parquet(
        str(tmp_path / "trip_records.parquet")
    )
    with pytest.raises(AnalysisException, match="ratecodeid"):
        trip_analysis_columns(spark, str(tmp_path))
