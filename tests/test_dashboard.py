import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, rows_of
from veilflow.operators.geo import load_country_lookup, totals_by_batch
from veilflow.operators.points import format_heat_points, parse_geo_points, snapshot_points
from veilflow.plans import click_sql, dashboard
from veilflow.sources.topic import read_landed_topic
from veilflow.streaming.batches import process_batches, run_available
from veilflow.streaming.dashboard import (
    ClickDashboard,
    batch_log,
    click_dashboard,
    dashboard_manifest,
    final_locations,
    heat_cells,
    location_snapshots,
    log_lines,
    published_files,
)
from veilflow.streaming import dashboard as streaming_dashboard
from veilflow.streaming import state
from veilflow.schemas import TOPIC_RECORD

COUNTRIES = ["US,38,-97", "IN,20,77", "GB,54,-2", "UK,54,-2", "FR,0,0", "FR,46,2"]
BATCHES = {
    0: ["1,10,u1,US,t", "1,10,u2,US,t", "1,11,u1,GB,t", "2,10,u3,UK,t,,", "2,10,u4,ZZ,t",
        "1,10,u5,IN,", "1,10,u6,IN,t,x"],
    1: ["1,10,u1,FR,t", "01,10,u1,us,t", ",,,,t", "3,9,u7,US,t"],
    2: [],
    3: ["junk"],
}


def land(spark, folder):
    """One parquet file per batch, written in batch order (batch 2 is empty)."""
    os.makedirs(folder)
    for batch, values in BATCHES.items():
        rows = [(batch, "clicks", 0, i, None, None, v.encode()) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1)
        tmp = f"{folder}-tmp{batch}"
        df.write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        target = os.path.join(folder, f"batch-{batch}.parquet")
        os.rename(os.path.join(tmp, part), target)
        stamp = time.time() - 100 + batch
        os.utime(target, (stamp, stamp))


def lookup(spark):
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(COUNTRIES)], "line_no long, value string")
    return load_country_lookup(lines)


@pytest.fixture(scope="module")
def landed(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="landed-"), "clicks")
    land(spark, folder)
    return folder


def run(spark, landed, out, fail_at=None):
    handler = ClickDashboard(lookup(spark), out)
    stream = lambda: read_landed_topic(spark, landed, max_files_per_trigger=1)
    if fail_at is not None:
        def failing(batch, epoch_id):
            handler(batch, epoch_id)
            if epoch_id == fail_at:
                raise RuntimeError("stopped")
        query = process_batches(stream(), failing, f"{out}/_checkpoint")
        with pytest.raises(Exception):
            query.awaitTermination()
    run_available(stream(), handler, f"{out}/_checkpoint")


def snapshot(spark, out, batch):
    rows = location_snapshots(spark, out).where(F.col("batch_id") == batch).collect()
    return {(r.lat, r.lon): r.hits for r in rows}


def lines(spark, out, kind, batch):
    rows = published_files(spark, out).where((F.col("batch_id") == batch) & (F.col("file_name") == f"{kind}.txt"))
    found = [r.line for r in rows.orderBy("at").collect()]
    return found[:1] + sorted(found[1:]) if kind == "website_stat" else found


def test_golden_dashboard(spark, landed):
    out = tempfile.mkdtemp(prefix="dash-")
    run(spark, landed, out)
    zero = {("38", "-97"): 0, ("20", "77"): 0, ("54", "-2"): 0, ("0", "0"): 0, ("46", "2"): 0}
    assert snapshot(spark, out, 0) == {**zero, ("38", "-97"): 2, ("54", "-2"): 2}
    after1 = {**zero, ("38", "-97"): 3, ("54", "-2"): 2, ("46", "2"): 1}
    assert snapshot(spark, out, 1) == after1
    assert snapshot(spark, out, 2) == {}
    assert snapshot(spark, out, 3) == after1
    assert lines(spark, out, "website_stat", 0) == ["day,hour,value", "1,10,2", "1,11,1", "2,10,2"]
    assert sorted(lines(spark, out, "website_stat", 1)) == sorted(
        ["day,hour,value", "1,10,1", "01,10,1", ",,1", "3,9,1"])
    assert lines(spark, out, "website_stat", 3) == ["day,hour,value"]
    assert lines(spark, out, "usercount", 0) == ["4"]
    assert lines(spark, out, "usercount", 1) == ["3"]
    assert lines(spark, out, "usercount", 3) == ["0"]
    assert sorted(lines(spark, out, "geoData", 0)) == sorted(
        ["38,-97,2", "20,77,0", "54,-2,2", "0,0,0", "46,2,0"])
    log = {r.batch_id: r for r in batch_log(spark, out).collect()}
    assert sorted(log) == [0, 1, 3]
    assert (log[0].records, log[0].online_users) == (7, 4)
    assert (log[3].records, log[3].online_users) == (1, 0)
    first, second = log[0].text.split("\n")
    assert first.endswith(" :  Records Processed : 7") and second == "Online Users: 4"
    assert rows_of(final_locations(spark, out)) == rows_of(
        spark.createDataFrame([(k[0], k[1], v) for k, v in after1.items()], "lat string, lon string, hits long"))


def test_restart_equals_uninterrupted_run(spark, landed):
    straight = tempfile.mkdtemp(prefix="dash-")
    run(spark, landed, straight)
    resumed = tempfile.mkdtemp(prefix="dash-")
    run(spark, landed, resumed, fail_at=1)
    assert rows_of(location_snapshots(spark, resumed)) == rows_of(location_snapshots(spark, straight))
    assert rows_of(published_files(spark, resumed).drop("at")) == rows_of(published_files(spark, straight).drop("at"))
    a = batch_log(spark, resumed).select("batch_id", "records", "online_users")
    b = batch_log(spark, straight).select("batch_id", "records", "online_users")
    assert rows_of(a) == rows_of(b)
    assert a.count() == 3


def test_dashboard_over_stored_topic(spark, small):
    assert rows_of(dashboard.click_dashboard(spark, small)) == duck_rows(click_sql.LOCATION_HITS_SQL, small)
    assert rows_of(dashboard.publish_snapshots(spark, small)) == duck_rows(click_sql.PUBLISH_SNAPSHOTS_SQL, small)
    assert rows_of(dashboard.read_topic_stream(spark, small)) == duck_rows(click_sql.READ_TOPIC_STREAM_SQL, small)


def test_batch_log_over_stored_topic(spark, odd):
    log = dashboard.write_batch_log(spark, odd)
    expected = duck_rows("""
        SELECT batch_id, count(*) AS records,
               count(DISTINCT CASE WHEN len(string_split(rtrim(
                   coalesce(try(decode(value)), regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{2}', '�', 'g')),
                   ','), ',')) = 5 THEN string_split(coalesce(try(decode(value)),
                   regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{2}', '�', 'g')), ',')[3] END) AS users
        FROM click_records GROUP BY batch_id""", odd)
    assert rows_of(log.select("batch_id", "records", "online_users")) == expected


def test_map_points_of_each_snapshot(spark, landed):
    out = tempfile.mkdtemp(prefix="dash-")
    run(spark, landed, out)
    points = snapshot_points(location_snapshots(spark, out)).where(F.col("batch_id") == 0)
    assert sorted(r.point for r in points.collect()) == sorted([
        "{location:new google.maps.LatLng(38.0,-97.0),weight:2}",
        "{location:new google.maps.LatLng(20.0,77.0),weight:0}",
        "{location:new google.maps.LatLng(54.0,-2.0),weight:2}",
        "{location:new google.maps.LatLng(0.0,0.0),weight:0}",
        "{location:new google.maps.LatLng(46.0,2.0),weight:0}",
    ])


def test_heat_layer_history_equals_parsing_every_line(spark, odd):
    out = tempfile.mkdtemp(prefix="dash-")
    history = dashboard.heat_layer_history(spark, odd, out_dir=out)
    # Brute force: parse and render every published geoData line on its own.
    lines = published_files(spark, out).where("file_name = 'geoData.txt'").select("batch_id", F.col("line").alias("value"))
    direct = format_heat_points(parse_geo_points(lines)).select("batch_id", "lat", "lon", "weight", "point")
    assert history.columns == ["batch_id", "lat", "lon", "weight", "point"]
    # Multiset equality, checked on the executors.
    assert history.exceptAll(direct).isEmpty()
    assert direct.exceptAll(history).isEmpty()
    assert history.count() == direct.count() > 0


def records(spark, rows):
    """Landed topic records of (batch, payload)."""
    return spark.createDataFrame([(b, "clicks", 0, i, None, None, v.encode()) for i, (b, v) in enumerate(rows)],
                                 TOPIC_RECORD)


def everything(spark, out):
    return [rows_of(location_snapshots(spark, out)), rows_of(published_files(spark, out).drop("at")),
            rows_of(final_locations(spark, out)), rows_of(heat_cells(spark, out)),
            rows_of(batch_log(spark, out).select("batch_id", "records", "online_users")),
            [r.line[19:] if r.line_no % 2 else r.line for r in log_lines(spark, out).orderBy("line_no").collect()]]


def test_split_and_late_batches_equal_one_run(spark):
    rows = [(b, v) for b, values in BATCHES.items() for v in values]
    whole, split = tempfile.mkdtemp(prefix="dash-"), tempfile.mkdtemp(prefix="dash-")
    ClickDashboard(lookup(spark), whole)(records(spark, rows), 0)
    handler = ClickDashboard(lookup(spark), split)
    for micro_batch, part in enumerate((rows[7:9], rows[:3], rows[9:], rows[3:7])):
        handler(records(spark, part), micro_batch)
        handler(records(spark, part), micro_batch)  # a replay adds nothing
    assert everything(spark, split) == everything(spark, whole)


def test_readers_see_the_old_version_until_the_new_one_is_whole(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="dash-")
    assert final_locations(spark, out).count() == batch_log(spark, out).count() == 0
    handler = ClickDashboard(lookup(spark), out)
    handler(records(spark, [(0, "1,10,u1,US,t")]), 0)
    before, newest = everything(spark, out), dashboard_manifest(spark, out).newest
    assert sorted(name for name in os.listdir(newest.removeprefix("file:")) if name[0] != ".") == sorted(
        ["geoData.txt", "website_stat.txt", "usercount.txt"])

    def stop(*_):
        raise RuntimeError("stopped")

    # Stop once after some files are written, and once before the manifest is swapped.
    more = records(spark, [(0, "1,10,u2,US,t"), (1, "1,10,u2,US,t")])
    for step in ("write_log_segment", "swap_manifest"):
        with monkeypatch.context() as patch:
            patch.setattr(f"veilflow.streaming.dashboard.{step}", stop)
            with pytest.raises(RuntimeError):
                handler(more, 1)
        assert everything(spark, out) == before
    handler(more, 1)
    handler(more, 1)
    assert snapshot(spark, out, 0)[("38", "-97")] == 2 and snapshot(spark, out, 1)[("38", "-97")] == 3
    assert [(r.batch_id, r.line) for r in log_lines(spark, out).orderBy("line_no").collect() if not r.line_no % 2] == [
        (0, "Online Users: 2"), (1, "Online Users: 1")]


def test_many_micro_batches_leave_few_parts(spark, monkeypatch):
    monkeypatch.setattr(state, "FAN", 2)
    rows = [(b, v) for b, values in BATCHES.items() for v in values]
    whole, merged = tempfile.mkdtemp(prefix="dash-"), tempfile.mkdtemp(prefix="dash-")
    ClickDashboard(lookup(spark), whole)(records(spark, rows), 0)
    handler = ClickDashboard(lookup(spark), merged)
    for micro_batch, at in enumerate(range(0, 12, 3)):
        handler(records(spark, rows[at:at + 3]), micro_batch)
    assert everything(spark, merged) == everything(spark, whole)
    assert [part.size for part in dashboard_manifest(spark, merged).parts] == [4]


def test_parts_grow_with_the_logarithm():
    parts, written = [], []
    for i in range(5000):
        parts = state.merge_parts([*parts, state.Part(str(i), 1, i, i)], lambda same, into: written.append(len(same)))
        assert len(parts) <= 7 * 5 and sum(part.size for part in parts) == i + 1
    assert set(written) == {state.FAN}
    assert (min(p.low for p in parts), max(p.high for p in parts)) == (0, 4999)


def test_running_totals_over_blocks_of_batches(spark, monkeypatch):
    monkeypatch.setattr("veilflow.operators.geo.BATCHES_PER_BLOCK", 3)
    batches = [-1, 2, 3, 5, 8, 13, 21, 34]
    hits = [(2, "a", "b", 4), (2, "a", "b", 1), (5, "a", "b", 2), (34, "a", "b", 3), (13, "c", "d", 7)]
    before = [("a", "b", 100), ("c", "d", 0), ("e", "f", 9)]
    found = totals_by_batch(spark.createDataFrame(hits, "batch_id long, lat string, lon string, n long"),
                            spark.createDataFrame([(b,) for b in batches], "batch_id long"),
                            spark.createDataFrame(before, "lat string, lon string, n long"), 4)
    assert sorted(map(tuple, found.collect())) == sorted(
        (b, lat, lon, n + sum(h for at, *place, h in hits if at <= b and place == [lat, lon]))
        for b in batches for lat, lon, n in before)


def test_only_changed_locations_travel_to_the_files(spark, monkeypatch):
    monkeypatch.setattr("veilflow.operators.geo.BATCHES_PER_BLOCK", 10)
    given, write = [], streaming_dashboard.write_batch_files

    def counting(lines, *rest):
        given.append(lines.filter("file_name = 'geoData.txt'").count())
        return write(lines, *rest)

    monkeypatch.setattr(streaming_dashboard, "write_batch_files", counting)
    out = tempfile.mkdtemp(prefix="dash-")
    rows = [(b, "1,10,u1,US,t" if b % 4 == 1 else "junk") for b in range(25)]
    ClickDashboard(lookup(spark), out)(records(spark, rows), 0)
    snapshots = location_snapshots(spark, out)
    places = final_locations(spark, out).count()
    assert snapshots.count() == 25 * places
    assert given[0] <= 3 * places + 6  # every location once for each block of batches, and then where it has hits
    written = published_files(spark, out).filter("file_name = 'geoData.txt'").select("batch_id", "line")
    assert sorted(map(tuple, written.collect())) == sorted((r.batch_id, f"{r.lat},{r.lon},{r.hits}") for r in snapshots.collect())


def test_live_topic_rows_without_batch_number(spark, landed):
    out = tempfile.mkdtemp(prefix="dash-")
    live = read_landed_topic(spark, landed, max_files_per_trigger=1).selectExpr(
        "key", "value", "topic", "partition", "offset", "arrived_at as timestamp", "0 as timestampType")
    click_dashboard(live, lookup(spark), out).awaitTermination()
    assert {r.hits for r in final_locations(spark, out).where("lat = '38'").collect()} == {3}


def test_a_later_run_adds_to_files_and_log(spark, small):
    out = tempfile.mkdtemp(prefix="dash-")
    first = dashboard.batch_log_text(spark, small, out).orderBy("line_no").collect()
    assert dashboard.batch_log_text(spark, small, out).orderBy("line_no").collect() == first
    assert [r.line_no for r in first] == list(range(1, len(first) + 1))
    assert all(r.untimed.startswith(" :  Records Processed : ") for r in first[::2])
    files = dashboard.published_batch_files(spark, small, out)
    assert files.columns == ["batch_id", "file_name", "line"]
    assert files.select("batch_id", "file_name").distinct().count() == 3 * len(first) // 2


def test_live_dashboard_over_stored_topic(spark, small):
    panels = dashboard.live_click_dashboard(spark, small)
    assert rows_of(panels.where("panel = 'location'").select("x", "y", "value")) == duck_rows(
        click_sql.LOCATION_HITS_SQL, small)
    assert panels.where("panel = 'website'").agg({"value": "sum"}).first()[0] > 0
