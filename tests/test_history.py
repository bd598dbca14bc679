"""Versions, archive, seats and manifests against plain Python over the same feed."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from skyledger import jobs
from skyledger.model import IMAGE_COLUMNS
from skyledger.plans import history
from skyledger.sources.tables import Database
from tests.conftest import data_root


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


def replayed(tickets: list[dict], feed: list[dict], until: dt.datetime | None = None) -> dict[int, dict]:
    current = {t["ticket_id"]: {c: t[c] for c in IMAGE_COLUMNS} for t in tickets}
    changes = {c["change_id"]: c for c in feed}.values()
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if until is None or c["changed_at"] <= until:
            if c["op"] == "delete":
                current.pop(c["ticket_id"], None)
            else:
                current[c["ticket_id"]] = c["after"] or dict.fromkeys(IMAGE_COLUMNS)
    return current


def test_versions_replay_the_feed(spark, root):
    tickets, feed = table(root, "ticket"), table(root, "ticket_change")
    versions = jobs.ticket_version_history(spark, root).checkpoint()
    changes = {c["change_id"]: c for c in feed}.values()
    assert versions.count() == len(tickets) + sum(c["op"] != "delete" for c in changes)
    numbers = defaultdict(list)
    for r in versions.select("ticket_id", "version_no", "valid_from", "valid_to").collect():
        numbers[r.ticket_id].append(r)
    for rows in numbers.values():
        rows.sort(key=lambda r: r.version_no)
        assert [r.version_no for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.valid_to and a.valid_to <= b.valid_from for a, b in zip(rows, rows[1:]))
    for moment in (dt.datetime(2025, 6, 12, 7, tzinfo=dt.timezone.utc), max(c["changed_at"] for c in feed)):
        found = history.tickets_as_of(versions, moment).collect()
        assert {r.ticket_id: r.asDict() for r in found} == {i: {"ticket_id": i} | t for i, t in replayed(tickets, feed, moment).items()}


def test_archive_takes_every_change_once(spark, tmp_path, root):
    feed = Database(spark, root).ticket_change
    changes = {c["change_id"]: c for c in table(root, "ticket_change")}.values()
    days = defaultdict(list)
    for c in changes:
        days[c["changed_at"].date()].append(c)
    expected = {(day, len(rows), *(sum(c["op"] == op for c in rows) for op in ("insert", "update", "delete")),
                 len({c["ticket_id"] for c in rows}), sum(c["received_at"].date() > day for c in rows)) for day, rows in days.items()}
    path = str(tmp_path / "archive")
    files = lambda: set(glob.glob(f"{path}/day=*/*.parquet"))
    history.archive_changes(spark, feed.where("change_id % 3 = 0"), path)
    early = files()
    archive = history.archive_changes(spark, feed, path)
    assert {tuple(r) for r in history.archived_days(archive).collect()} == expected
    assert early < files() and archive.count() == len(changes)
    # A lost file stands for a write that failed halfway; the next run adds just its changes.
    whole, lost = files(), sorted(files())[0]
    os.remove(lost)
    assert history.archive_changes(spark, feed, path).count() == len(changes) and files() > whole - {lost}
    whole = files()
    history.archive_changes(spark, feed, path)
    assert files() == whole
    for _ in range(2):
        assert {tuple(r) for r in jobs.ticket_change_archive(spark, root).collect()} == expected


def test_seats_follow_the_feed_in_parts(spark, tmp_path, sf0001):
    (tmp_path / "ticket_change.parquet").mkdir()
    for name in ("flight", "aircraft", "ticket"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed, tickets = pq.read_table(f"{sf0001}/ticket_change.parquet"), table(sf0001, "ticket")
    seats = {a["aircraft_id"]: a["seat_capacity"] for a in table(sf0001, "aircraft")}
    half = feed.num_rows // 2
    # The second part repeats some of the first.
    for number, (start, end) in enumerate([(half, feed.num_rows), (0, half + 50), (0, 50)]):
        pq.write_table(feed.slice(start, end - start), tmp_path / "ticket_change.parquet" / f"part-{number}.parquet")
        seen = feed.slice(half) if number == 0 else feed
        sold = Counter(t["flight_id"] for t in replayed(tickets, seen.to_pylist()).values() if t["ticket_status"] != "Refunded")
        expected = {(f["flight_id"], seats.get(f["aircraft_id"]), sold[f["flight_id"]]) for f in table(sf0001, "flight")}
        found = jobs.seat_availability_stream(spark, str(tmp_path)).collect()
        assert {tuple(r)[:3] for r in found} == expected
        assert all(r.seats_left == (None if r.seat_capacity is None else r.seat_capacity - r.seats_sold) for r in found)


def test_manifests_list_everybody_on_board(spark, root):
    people = {p["passenger_id"]: p for p in table(root, "passenger")}
    crew = {c["crew_id"]: c for c in table(root, "crew")}
    bags, aboard, assigned = defaultdict(list), defaultdict(list), defaultdict(set)
    for b in table(root, "baggage"):
        bags[b["ticket_id"]].append(b["weight_kg"])
    for t in sorted(table(root, "ticket"), key=lambda t: t["ticket_id"]):
        if t["ticket_status"] != "Refunded":
            person, own = people.get(t["passenger_id"], {}), bags[t["ticket_id"]]
            aboard[t["flight_id"]].append((t["ticket_id"], t["passenger_id"], person.get("fname"), person.get("lname"), t["seat_number"],
                                           t["cabin_class"], t["checked_in"], len(own), sum(own, Decimal("0.00"))))
    for a in table(root, "flight_crew"):
        member = crew.get(a["crew_id"], {})
        assigned[a["flight_id"]].add((a["crew_id"], member.get("full_name"), member.get("crew_role")))
    found = jobs.flight_manifest(spark, root).collect()
    assert len(found) == len(table(root, "flight"))
    for r in found:
        assert [tuple(p) for p in r.passengers] == aboard[r.flight_id] and [tuple(c) for c in r.crew] == sorted(assigned[r.flight_id])
