"""Schemas of the five transit feed tables: column types, length limits, primary keys and foreign keys."""

from __future__ import annotations

from tramfolio.operators.constraints import Field, TableSpec

LINES = TableSpec(
    "lines",
    (
        Field("line_name", max_length=50),
        Field("vehicle_type", max_length=10),
    ),
    key=("line_name",),
    unique=True,
)

STOPS = TableSpec(
    "stops",
    (
        Field("stop_name", max_length=100),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
    ),
    key=("stop_name",),
)

LINE_STOPS = TableSpec(
    "line_stops",
    (
        Field("line_name", max_length=50, parent=LINES),
        Field("stop_name", max_length=100, required=False, parent=STOPS),
        Field("sequence", "int"),
        Field("time_offset", "int"),
    ),
    key=("line_name", "sequence"),
)

TRIPS = TableSpec(
    "trips",
    (
        Field("trip_id", max_length=20),
        Field("line_name", max_length=50, required=False, parent=LINES),
        Field("scheduled_departure", "timestamp_ntz", required=False),
        Field("vehicle_id", max_length=50, required=False),
    ),
    key=("trip_id",),
)

STOP_EVENTS = TableSpec(
    "stop_events",
    (
        Field("trip_id", max_length=20, parent=TRIPS),
        Field("stop_name", max_length=100, parent=STOPS),
        Field("scheduled", "timestamp_ntz"),
        Field("actual", "timestamp_ntz", required=False),
        Field("passengers_on", "int"),
        Field("passengers_off", "int"),
    ),
    key=("trip_id", "stop_name", "scheduled"),
    dated_by="scheduled",
)

# In load order: parent tables come before the tables that reference them.
TABLES = (LINES, STOPS, LINE_STOPS, TRIPS, STOP_EVENTS)


def get_table_spec(name: str) -> TableSpec:
    """Look up a table spec by name."""
    specs_by_name = {table.name: table for table in TABLES}
    if name not in specs_by_name:
        raise ValueError(
            f"there is no table {name!r}; choose from {', '.join(specs_by_name)}"
        )
    return specs_by_name[name]


def resolve_load_order(spec: TableSpec) -> list[TableSpec]:
    """Return the table and its transitive dependencies, in load order."""
    required_tables = {spec}.union(
        *(resolve_load_order(field.parent) for field in spec.child_fields)
    )
    return [table for table in TABLES if table in required_tables]
