"""Test helpers for comparing results with DuckDB, injecting failures and inspecting output files."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from ridecast.schemas import FEEDS
from ridecast.sources.files import Folder

# Maps each job with nondeterministic ride IDs to the reference SQL for its remaining columns.
NONDETERMINISTIC_RIDE_ID_JOBS = {
    "build_trip_facts": "trip_facts_without_ids",
    "surrogate_key": "trip_facts_without_ids",
    "trip_weather_view": "trip_weather_without_ids",
    "daily_append_facts": "daily_facts_without_ids",
}


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEEDS:
            path = Path(data_dir, f"{feed}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name].cast(actual[name].type)):
            continue
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _agree(
                actual_value, expected_value
            ), f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _agree(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the block raises it.

    The failure occurs on the first call whose positional arguments satisfy ``when``.
    """
    original = getattr(owner, name)

    def raise_or_delegate(*args, **kwargs):
        if when(*args):
            raise Stopped("Stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, raise_or_delegate), pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        yield


def list_data_files(folder: Folder) -> set[str]:
    """Return the relative paths of all part files under ``folder``.

    File names are unique, so a rewritten file appears as a new path.
    """
    return {
        str(path.relative_to(folder.path)) for path in Path(folder.path).rglob("part-*")
    }
