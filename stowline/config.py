"""Business rules shared by all queries: codes, thresholds, dock names and the as-of time."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from enum import StrEnum
from typing import Self

# Location type codes aggregated into each warehouse column.
WAREHOUSE_LOCATION_TYPES = {
    "reno": (6,),
    "indy": (8,),
    "indy_putaway": (9,),
    "brooklyn": (1, 2, 3, 4, 7),
}

# Dock names aggregated into each dock column. Names must match exactly.
DOCK_NAMES = {
    "dock_transit_to_reno": ("Dock Transit To Reno",),
    "reno_staging": ("Reno Staging",),
    "indy_transit": ("Indy Transit",),
    "indy_stage": ("Indy Stage",),
    "bk_docks": (
        "Dock Returns",
        "Dock 5",
        "Dock 2",
        "Dock 7",
        "Dock 5 Overflow",
        "Dock 7 Overflow",
        "Dock 2 Overflow",
        "Dock 2 Prod",
        "Dock 2 Pre-pack",
        "Dock Bin Audit",
        "Dock Rebalance From Reno",
        "Rebalance Indy",
        "Backorder",
        "IN TRANSIT",
    ),
}


@dataclass(frozen=True)
class Facility:
    """A shipping facility and the location columns for its on-hand and inbound stock."""

    name: str
    on_hand: str
    inbound: tuple[str, ...]


# In alphabetical order, which is how ties between facilities are broken.
FACILITIES = (
    Facility("Brooklyn", "brooklyn", ("bk_docks",)),
    Facility("Indy", "indy", ("indy_transit", "indy_stage", "indy_putaway")),
    Facility("Reno", "reno", ("dock_transit_to_reno", "reno_staging")),
)


class Edition(StrEnum):
    """The two editions of the report.

    ``ORIGINAL`` reproduces the legacy figures staff are used to, including six known issues: times
    show the month instead of the minute, dates sort as strings, requeued shipments are duplicated,
    coverage miscounts duplicates, dock units are overcounted and a null color makes the description
    null. ``CORRECTED`` fixes all six.
    """

    ORIGINAL = "original"
    CORRECTED = "corrected"


@dataclass(frozen=True)
class Rules:
    """Run configuration. Any field can be overridden: ``Rules(as_of=..., review_work_type=12)``."""

    # Timezone-naive snapshot timestamp. All ages and lookback windows are relative to it.
    as_of: datetime = datetime(2025, 1, 8, 12)

    # Shipments: the work type that triggers a review, and the lookback window for each check.
    review_work_type: int = 38
    order_lookback_days: int = 365
    coverage_lookback_days: int = 120
    replacement_classes: tuple[str, ...] = ("CORPORATE", "CS_COMPONENT")

    # On-hand stock: location types per warehouse, and the types that are slotted pick bins.
    warehouses: Mapping[str, tuple[int, ...]] = field(
        default_factory=WAREHOUSE_LOCATION_TYPES.copy
    )
    slotted_location_types: tuple[int, ...] = (1, 7)
    # An Indy bin counts towards coverage only if it holds more units than this.
    indy_reserve_units: int = 1

    # Docks: names, location type, two special storage unit ids, and the exclusive SKU upper bound.
    docks: Mapping[str, tuple[str, ...]] = field(default_factory=DOCK_NAMES.copy)
    dock_location_type: int = 11
    unnamed_dock: str = "IN TRANSIT"
    transit_dock_id: int = 384698
    excluded_dock_id: int = 41179
    dock_sku_ceiling: int = 800_000_000_000

    # Tasks: the exclusive SKU upper bound, and task types that can be open without a destination.
    task_sku_ceiling: int = 900_000_000_000
    task_types_without_destination: tuple[int, ...] = (1, 4, 9, 10)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be zone-less, like the timestamps of the source tables"
            )

    @classmethod
    def now(cls, **overrides: object) -> Self:
        """Create rules as of the current system local time, for reading live data."""
        return cls(as_of=datetime.now(), **overrides)

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def order_cutoff(self) -> datetime:
        """Exclusive lower bound on order creation time for the worklist."""
        return self.as_of - timedelta(days=self.order_lookback_days)

    @property
    def coverage_cutoff(self) -> datetime:
        """Inclusive lower bound, at midnight, for an authorization to count as recent."""
        return start_of_day(self.today - timedelta(days=self.coverage_lookback_days))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)
