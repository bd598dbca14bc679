"""Bulk changes and write-path steps against their reference SQL, on sf0.01 and the odd-row copy."""

from __future__ import annotations

import os

import pytest

from skyledger import jobs
from skyledger.plans import maintenance, schedule, write_path
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("reservation_status_reclassify", maintenance.RESERVATION_STATUS_RECLASSIFY_SQL),
    ("flight_status_by_divisor", maintenance.FLIGHT_STATUS_BY_DIVISOR_SQL),
    ("lost_bag_marking", maintenance.LOST_BAG_MARKING_SQL),
    ("oversize_bag_marking", maintenance.OVERSIZE_BAG_MARKING_SQL),
    ("flight_arrival_reroute", maintenance.FLIGHT_ARRIVAL_REROUTE_SQL),
    ("flight_duration_generate", maintenance.FLIGHT_DURATION_GENERATE_SQL),
    ("reference_code_retype", maintenance.REFERENCE_CODE_RETYPE_SQL),
    ("aircraft_maintenance_flag", maintenance.AIRCRAFT_MAINTENANCE_FLAG_SQL),
    ("ticket_flight_time_backfill", maintenance.TICKET_FLIGHT_TIME_BACKFILL_SQL),
    ("reservation_total_recompute", maintenance.RESERVATION_TOTAL_RECOMPUTE_SQL),
    ("reservation_purge_cascade", maintenance.RESERVATION_PURGE_CASCADE_SQL),
    ("cancelled_flight_delete", maintenance.CANCELLED_FLIGHT_DELETE_SQL),
    ("aircraft_registration_upsert", maintenance.AIRCRAFT_REGISTRATION_UPSERT_SQL),
    ("passenger_insert_ignore", maintenance.PASSENGER_INSERT_IGNORE_SQL),
    ("default_fill", maintenance.DEFAULT_FILL_SQL),
    ("identity_assignment", maintenance.IDENTITY_ASSIGNMENT_SQL),
    ("gen_aircraft_fleet", maintenance.GEN_AIRCRAFT_FLEET_SQL),
    ("gen_flight_crew_assignments", maintenance.GEN_FLIGHT_CREW_ASSIGNMENTS_SQL),
    ("cancelled_flight_ticket_rejects", write_path.CANCELLED_FLIGHT_TICKET_REJECTS_SQL),
    ("ticket_flight_time_sync", write_path.TICKET_FLIGHT_TIME_SYNC_SQL),
    ("aircraft_double_booking", schedule.AIRCRAFT_DOUBLE_BOOKING_SQL),
    ("crew_double_booking", schedule.CREW_DOUBLE_BOOKING_SQL),
    ("crew_rest_violations", schedule.CREW_REST_VIOLATIONS_SQL),
    ("connection_misses", schedule.CONNECTION_MISSES_SQL),
    ("aircraft_turnaround_misses", schedule.AIRCRAFT_TURNAROUND_MISSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_change_matches_sql(spark, folder, name, sql):
    root = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, root), root, sql)
