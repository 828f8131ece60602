"""Check that each job with equivalent SQL returns the same rows as that SQL on realistic, edge-case and empty feeds."""

from functools import partial

import pytest

from ridecast.plans.catalog import discover_jobs
from ridecast.plans.sql import load_equivalent_sql, has_equivalent_sql
from ridecast.session import run_concurrently
from tests.support import (
    NONDETERMINISTIC_RIDE_ID_JOBS,
    assert_same_rows,
    run_duckdb_query,
)

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if has_equivalent_sql(NONDETERMINISTIC_RIDE_ID_JOBS.get(name, name))
    ],
)
def test_job_matches_equivalent_sql(name, spark, small_dir, awkward_dir, empty_dir):
    def assert_matches_sql(data_dir: str) -> None:
        try:
            actual = JOBS[name](spark, data_dir).toArrow()
            if name in NONDETERMINISTIC_RIDE_ID_JOBS:
                ids = actual["ride_id"].to_pylist()
                assert len(set(ids)) == len(ids) and all(
                    ride_id >= 0 for ride_id in ids
                )
                actual = actual.drop_columns("ride_id")
            assert_same_rows(
                actual,
                run_duckdb_query(
                    load_equivalent_sql(NONDETERMINISTIC_RIDE_ID_JOBS.get(name, name)),
                    data_dir,
                ),
            )
        except Exception as exc:
            exc.add_note(f"with the feeds in {data_dir}")
            raise

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, data_dir)
            for data_dir in (small_dir, awkward_dir, empty_dir)
        ),
    )
