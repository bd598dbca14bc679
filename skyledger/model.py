"""The airline data model: declared schemas and business rules.

Spark's built-in file tables do not enforce keys, checks or not-null, so the
rules live here as plain data (``TableSpec``) and the quality operators turn
them into DataFrame jobs. The generic operators never name an airline table;
everything airline-specific is declared in this module.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, B = StringType(), LongType(), IntegerType(), DateType(), TimestampType(), BooleanType()

AIRPORT = _struct(("airport_id", L), ("iata_code", S), ("airport_name", S), ("latitude", DecimalType(9, 6)),
                  ("longitude", DecimalType(9, 6)), ("city", S), ("country", S))
AIRCRAFT = _struct(("aircraft_id", L), ("registration_no", S), ("model", S), ("seat_capacity", I),
                   ("manufacture_year", I), ("aircraft_status", S), ("last_maintenance_date", D),
                   ("next_maintenance_date", D))
CREW = _struct(("crew_id", L), ("full_name", S), ("crew_role", S), ("license_no", S), ("airport_id", L),
               ("phone_number", S), ("email", S), ("crew_data", S))
PASSENGER = _struct(("passenger_id", L), ("fname", S), ("lname", S), ("email", S), ("phone_number", S),
                    ("passport_no", S), ("passport_expiry", D), ("date_of_birth", D), ("nationality", S))
RESERVATION = _struct(("reservation_id", L), ("passenger_id", L), ("reference_code", S),
                      ("reservation_timestamp", TS), ("total_price", DecimalType(10, 2)), ("channel", S),
                      ("reservation_status", S))
FLIGHT = _struct(("flight_id", L), ("flight_number", S), ("aircraft_id", L), ("departure_airport_id", L),
                 ("arrival_airport_id", L), ("departure_time", TS), ("arrival_time", TS),
                 ("actual_departure", TS), ("actual_arrival", TS), ("flight_status", S))
TICKET = _struct(("ticket_id", L), ("reservation_id", L), ("passenger_id", L), ("flight_id", L),
                 ("seat_number", S), ("cabin_class", S), ("fare", DecimalType(10, 2)), ("ticket_status", S),
                 ("checked_in", B), ("departure_time", TS), ("arrival_time", TS))
BAGGAGE = _struct(("baggage_id", L), ("ticket_id", L), ("tag_number", S), ("weight_kg", DecimalType(6, 2)),
                  ("is_oversized", B), ("baggage_status", S), ("checked_in_time", TS))
FLIGHT_CREW = _struct(("flight_id", L), ("crew_id", L))
TICKET_IMAGE = _struct(("reservation_id", L), ("passenger_id", L), ("flight_id", L), ("seat_number", S),
                       ("cabin_class", S), ("fare", DecimalType(10, 2)), ("ticket_status", S), ("checked_in", B))
TICKET_CHANGE = _struct(("change_id", L), ("ticket_id", L), ("op", S), ("changed_at", TS), ("received_at", TS),
                        ("before", TICKET_IMAGE), ("after", TICKET_IMAGE))

# Columns a change image carries, in ticket column order.
IMAGE_COLUMNS = [f.name for f in TICKET_IMAGE.fields]


@dataclass(frozen=True)
class Check:
    """A row rule: the row fails only when ``predicate`` is false (NULL passes)."""
    name: str
    predicate: object  # callable () -> Column, built lazily so no session is needed at import


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    cascade: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    limits: tuple[tuple[str, int], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict = field(default_factory=dict)
    exact_copies: bool = False  # rows sharing the key are exact repeats

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def row_key(self) -> str:
        """The first column, used to name a row in reports."""
        return self.schema.fields[0].name


def _in(col: str, *values: str):
    return lambda: F.col(col).isin(*values)


# Enumerations declared by the schema, in declaration order.
AIRCRAFT_STATUSES = ("Active", "Maintenance", "Stored")
CREW_ROLES = ("Captain", "First Officer", "Cabin Crew Lead", "Cabin Crew")
RESERVATION_STATUSES = ("Confirmed", "Pending", "Cancelled")
FLIGHT_STATUSES = ("Scheduled", "Delayed", "Departed", "Arrived", "Cancelled")
CABIN_CLASSES = ("Economy", "Business", "First")
TICKET_STATUSES = ("Valid", "Used", "Refunded")
BAGGAGE_STATUSES = ("Checked-In", "Loaded", "Transited", "Claimed", "Lost")

SPECS: dict[str, TableSpec] = {
    "airport": TableSpec(
        "airport", AIRPORT, ("airport_id",),
        required=("airport_id", "iata_code", "airport_name", "city", "country"),
        unique=(("airport_id",), ("iata_code",)),
        checks=(Check("chk_airport_latitude", lambda: F.col("latitude").between(-90, 90)),
                Check("chk_airport_longitude", lambda: F.col("longitude").between(-180, 180))),
        limits=(("iata_code", 3), ("airport_name", 100), ("city", 100), ("country", 100)),
    ),
    "aircraft": TableSpec(
        "aircraft", AIRCRAFT, ("aircraft_id",),
        required=("aircraft_id", "registration_no", "model", "seat_capacity"),
        unique=(("aircraft_id",), ("registration_no",)),
        checks=(Check("chk_aircraft_capacity", lambda: F.col("seat_capacity") > 0),
                Check("chk_aircraft_manufacture_year", lambda: F.col("manufacture_year") >= 1900),
                Check("chk_aircraft_status", _in("aircraft_status", *AIRCRAFT_STATUSES)),
                Check("chk_maintenance_dates",
                      lambda: F.col("next_maintenance_date") >= F.col("last_maintenance_date"))),
        limits=(("registration_no", 20), ("model", 50), ("aircraft_status", 20)),
        defaults={"aircraft_status": "Active"},
    ),
    "passenger": TableSpec(
        "passenger", PASSENGER, ("passenger_id",),
        required=("passenger_id", "fname", "lname", "email", "passport_no", "passport_expiry",
                  "date_of_birth", "nationality"),
        unique=(("passenger_id",), ("email",), ("passport_no",)),
        checks=(Check("chk_passenger_email_format", lambda: F.col("email").like("_%@_%._%")),),
        limits=(("fname", 100), ("lname", 100), ("email", 100), ("phone_number", 30), ("passport_no", 30),
                ("nationality", 100)),
    ),
    "crew": TableSpec(
        "crew", CREW, ("crew_id",),
        required=("crew_id", "full_name", "crew_role"),
        unique=(("crew_id",), ("license_no",), ("email",)),
        checks=(Check("chk_crew_role", _in("crew_role", *CREW_ROLES)),),
        limits=(("full_name", 100), ("crew_role", 30), ("license_no", 50), ("phone_number", 30), ("email", 100)),
        foreign_keys=(ForeignKey("airport_id", "airport", "airport_id"),),
    ),
    "reservation": TableSpec(
        "reservation", RESERVATION, ("reservation_id",),
        required=("reservation_id", "reference_code", "total_price"),
        unique=(("reservation_id",), ("reference_code",)),
        checks=(Check("chk_reservation_total_price", lambda: F.col("total_price") >= 0),
                Check("chk_reservation_status", _in("reservation_status", *RESERVATION_STATUSES))),
        limits=(("reference_code", 10), ("channel", 20), ("reservation_status", 20)),
        foreign_keys=(ForeignKey("passenger_id", "passenger", "passenger_id"),),
        defaults={"reservation_status": "Confirmed", "reservation_timestamp": "now"},
        exact_copies=True,
    ),
    "flight": TableSpec(
        "flight", FLIGHT, ("flight_id",),
        required=("flight_id", "flight_number", "departure_time", "arrival_time"),
        unique=(("flight_id",),),
        checks=(Check("chk_flight_route", lambda: F.col("departure_airport_id") != F.col("arrival_airport_id")),
                Check("chk_flight_times", lambda: F.col("arrival_time") > F.col("departure_time")),
                Check("chk_flight_status", _in("flight_status", *FLIGHT_STATUSES))),
        limits=(("flight_number", 10), ("flight_status", 20)),
        foreign_keys=(ForeignKey("aircraft_id", "aircraft", "aircraft_id"),
                      ForeignKey("departure_airport_id", "airport", "airport_id"),
                      ForeignKey("arrival_airport_id", "airport", "airport_id")),
        defaults={"flight_status": "Scheduled"},
    ),
    "ticket": TableSpec(
        "ticket", TICKET, ("ticket_id",),
        required=("ticket_id", "seat_number", "cabin_class", "fare"),
        unique=(("ticket_id",), ("passenger_id", "flight_id")),
        checks=(Check("chk_ticket_fare", lambda: F.col("fare") >= 0),
                Check("chk_ticket_cabin_class", _in("cabin_class", *CABIN_CLASSES)),
                Check("chk_ticket_status", _in("ticket_status", *TICKET_STATUSES))),
        limits=(("seat_number", 10), ("cabin_class", 20), ("ticket_status", 20)),
        foreign_keys=(ForeignKey("reservation_id", "reservation", "reservation_id", cascade=True),
                      ForeignKey("passenger_id", "passenger", "passenger_id"),
                      ForeignKey("flight_id", "flight", "flight_id")),
        defaults={"ticket_status": "Valid", "checked_in": False},
    ),
    "baggage": TableSpec(
        "baggage", BAGGAGE, ("baggage_id",),
        required=("baggage_id", "tag_number", "weight_kg"),
        unique=(("baggage_id",), ("tag_number",)),
        checks=(Check("chk_baggage_weight", lambda: F.col("weight_kg") > 0),
                Check("chk_baggage_status", _in("baggage_status", *BAGGAGE_STATUSES))),
        limits=(("tag_number", 20), ("baggage_status", 20)),
        foreign_keys=(ForeignKey("ticket_id", "ticket", "ticket_id", cascade=True),),
        defaults={"baggage_status": "Checked-In", "checked_in_time": "now"},
    ),
    "flight_crew": TableSpec(
        "flight_crew", FLIGHT_CREW, ("flight_id", "crew_id"),
        required=("flight_id", "crew_id"),
        unique=(("flight_id", "crew_id"),),
        foreign_keys=(ForeignKey("flight_id", "flight", "flight_id", cascade=True),
                      ForeignKey("crew_id", "crew", "crew_id", cascade=True)),
    ),
}

CHANGE_FEED = TableSpec("ticket_change", TICKET_CHANGE, ("change_id",), exact_copies=True)

# Parents before children: a valid order to load, validate and write.
LOAD_ORDER = ("airport", "aircraft", "passenger", "crew", "reservation", "flight", "ticket", "baggage",
              "flight_crew")

SCHEMAS: dict[str, StructType] = {name: spec.schema for name, spec in SPECS.items()}
SCHEMAS["ticket_change"] = TICKET_CHANGE

# Weights are stored as decimal(5,2) by the schema: below 1000.00 in absolute value.
WEIGHT_LIMIT = 1000


def row_key(spec: TableSpec) -> Column:
    return F.col(spec.row_key)
