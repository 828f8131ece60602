"""Ensure each monthly file is loaded into the trip facts by either batch or streaming, never both.

Trips have no natural key, so neither load mode could distinguish the other's rides from legitimate duplicates.
"""

from collections.abc import Collection
from datetime import date
from typing import Literal

from ridecast.loads.star_schema import STARTED, get_ride_ledger
from ridecast.sources.warehouse import Warehouse


class MixedLoadError(RuntimeError):
    """Raised when a load would duplicate rides that are already stored."""


def check_month_ownership(
    warehouse: Warehouse, months: Collection[date], by: Literal["month", "streamed"]
) -> None:
    """Raise ``MixedLoadError`` if the other load mode has started loading any of these monthly files.

    For streaming loads, also record ownership of the months in the ride ledger.
    """
    ledger = get_ride_ledger(warehouse)
    other_mode = "month" if by == "streamed" else "streamed"
    if conflicting_months := sorted(
        str(month) for month in months if ledger.has_begun(f"{other_mode}-{month}")
    ):
        mode_description = (
            "as whole files" if other_mode == "month" else "by the stream"
        )
        raise MixedLoadError(
            f"The trips of {', '.join(conflicting_months)} were already stored {mode_description}."
        )
    if by == "streamed":
        ledger.note([STARTED, *(f"streamed-{month}" for month in months)])
