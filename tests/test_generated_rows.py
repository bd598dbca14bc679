"""Generated tables against their formulas in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from skyledger import jobs
from skyledger.plans import maintenance

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
CREW_DOCUMENT = ["crew_id", "full_name", "crew_role", "license_no", "airport_id", "phone_number", "email"]


def naive(time: dt.datetime) -> dt.datetime:
    return time.replace(tzinfo=None)


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    def collected(job: str) -> dict[int, dict]:
        frame = getattr(jobs, job)(spark, sf0001)
        times = [c for c, t in frame.dtypes if t == "timestamp"]
        table = frame.toArrow().to_pylist()
        return {r[frame.columns[0]]: r | {c: r[c] and naive(r[c].astimezone(dt.timezone.utc)) for c in times} for r in table}
    return collected


def count(root: str, table: str) -> int:
    return pq.read_metadata(os.path.join(root, f"{table}.parquet")).num_rows


def test_rebuilt_crew_documents_copy_the_row(spark, sf001):
    documents = {r.crew_id: json.loads(r.crew_data) for r in jobs.crew_json_rebuild(spark, sf001).collect()}
    crew = pq.read_table(os.path.join(sf001, "crew.parquet")).to_pylist()
    assert documents == {r["crew_id"]: {c: r[c] for c in CREW_DOCUMENT} for r in crew}


def test_new_fares_lie_in_their_cabin_band(spark, sf0001):
    for r in jobs.ticket_reprice_by_cabin(spark, sf0001).collect():
        low, high = maintenance.FARE_BANDS.get(r.cabin_class, (None, None))
        assert r.fare is None if low is None else low <= r.fare <= high


def test_seed_database_is_built(spark, sf0001):
    report = {r.table_name: r for r in jobs.seed_database_build(spark, sf0001).collect()}
    assert len(report) == 9 and all(r.violations == 0 for r in report.values())
    assert report["flight"].rows_final == report["flight"].rows_generated + 10 == count(sf0001, "flight") + 10
