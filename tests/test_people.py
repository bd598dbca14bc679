"""Deleting passengers with what belongs to them."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from skyledger.operators.tables import conform
from skyledger.plans.people import delete_expired_passengers


def test_delete_plan_reads_written_reservations(spark):
    past, future = dt.date(2020, 1, 1), dt.date(2040, 1, 1)
    rows = {
        "passenger": ([(1, past), (2, future), (3, past)], "passenger_id long, passport_expiry date"),
        "reservation": ([(10, 1), (10, 1), (11, 2)], "reservation_id long, passenger_id long"),
        "ticket": ([(100, 10, 1), (101, 11, 3)], "ticket_id long, reservation_id long, passenger_id long"),
        "baggage": ([(1000, 100)], "baggage_id long, ticket_id long"),
    }
    db = SimpleNamespace(**{name: conform(spark.createDataFrame(*given), name) for name, given in rows.items()})
    survivors, blocking, report = delete_expired_passengers(db)
    assert {tuple(r) for r in report.collect()} == {(1, True, 1, 1, 1, 0), (3, False, 0, 0, 0, 1)}
    assert [r.ticket_id for r in blocking.collect()] == [101]
    assert [r.reservation_id for r in survivors["reservation"].collect()] == [11]
    # Duplicates are dropped once; later steps scan the result.
    files = survivors["reservation"].inputFiles()
    assert files and all("distinct_reservations" in file for file in files)
