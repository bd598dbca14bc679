"""Change-feed streams give the same tables however the feed is split, stopped and resumed."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from skyledger.sources.tables import Database
from skyledger.streaming import change_feed as cf
from tests.conftest import data_root


def _split_feed(src: str, parts: int) -> list[pa.Table]:
    """The feed in arrival order, cut into parts; the last part repeats some earlier rows."""
    feed = pq.read_table(src).sort_by("received_at")
    n = feed.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [feed.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    pieces[-1] = pa.concat_tables([pieces[-1], feed.slice(0, min(50, n))])
    return pieces


def _collect(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r[:key]))


def test_streams_resume_without_loss_or_double_counting(spark):
    root = os.path.join(data_root(), "sf0.001")
    db = Database(spark, root)
    pieces = _split_feed(os.path.join(root, "ticket_change.parquet"), 3)
    work = tempfile.mkdtemp(prefix="skyledger-stream-test-")
    feed_dir, resumed, once = f"{work}/feed", f"{work}/resumed", f"{work}/once"
    os.makedirs(feed_dir)

    def run_all(state):
        cf.stream_latest_changes(spark, feed_dir, state, max_files_per_trigger=1)
        cf.stream_touched_reservations(spark, feed_dir, state, max_files_per_trigger=1)
        cf.stream_bag_checkins(spark, feed_dir, state, max_files_per_trigger=1)
        cf.stream_flight_checkins(spark, feed_dir, state, max_files_per_trigger=1)

    # First run sees two files, then stops; the third file arrives and the run resumes.
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, f"{feed_dir}/part-{i}.parquet")
    run_all(resumed)
    pq.write_table(pieces[2], f"{feed_dir}/part-2.parquet")
    run_all(resumed)
    # A fresh run over the whole feed at once.
    run_all(once)

    def tables(state):
        tickets = cf.current_tickets(db.ticket, cf.latest_changes(spark, state), db.flight)
        return {
            "tickets": _collect(tickets, 1),
            "totals": _collect(cf.refreshed_totals(spark, db.reservation, tickets, state)
                               .select("reservation_id", "total_price", "recomputed"), 1),
            "bags": _collect(cf.checked_in_bags(spark, db.baggage, state), 1),
            "checkins": _collect(cf.running_flight_counts(spark, state), 1),
        }

    a, b = tables(resumed), tables(once)
    for name in a:
        assert a[name] == b[name], name
    assert len(a["checkins"]) > 0
    deleted = pc.sum(pc.equal(pq.read_table(os.path.join(root, "ticket_change.parquet"))["op"], "delete")).as_py()
    assert deleted > 0
