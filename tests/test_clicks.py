import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import duck_rows, plan_text, rows_of
from veilflow.functions.text import split_fields, utf8_text
from veilflow.operators import clicks as ck
from veilflow.operators.geo import load_country_lookup
from veilflow.plans import click_sql, clicks

STATED = [
    ("parse_clicks", click_sql.PARSE_CLICKS_SQL),
    ("message_text", click_sql.MESSAGE_TEXT_SQL),
    ("geo_enrich", click_sql.GEO_ENRICH_SQL),
    ("geo_running_totals", click_sql.GEO_RUNNING_TOTALS_SQL),
    ("location_hits", click_sql.LOCATION_HITS_SQL),
    ("heatmap_cells", click_sql.HEATMAP_CELLS_SQL),
    ("online_users", click_sql.ONLINE_USERS_SQL),
    ("batch_record_count", click_sql.BATCH_RECORD_COUNT_SQL),
    ("unknown_country_codes", click_sql.UNKNOWN_COUNTRY_CODES_SQL),
    ("click_quarantine", click_sql.CLICK_QUARANTINE_SQL),
    ("load_country_lookup", click_sql.LOAD_COUNTRY_LOOKUP_SQL),
    ("country_lookup_conflicts", click_sql.COUNTRY_LOOKUP_CONFLICTS_SQL),
    ("topic_delivery_audit", click_sql.TOPIC_DELIVERY_AUDIT_SQL),
    ("click_sessions", click_sql.CLICK_SESSIONS_SQL),
    ("location_flows", click_sql.LOCATION_FLOWS_SQL),
    ("peak_online_users", click_sql.PEAK_ONLINE_USERS_SQL),
]


@pytest.mark.parametrize("name,sql", STATED)
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_stated_sql(spark, request, name, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert rows_of(getattr(clicks, name)(spark, tables_dir)) == duck_rows(sql, tables_dir)


def records(spark, values, batch=0):
    rows = [(batch, "t", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "batch_id bigint, topic string, partition int, offset bigint, arrived_at timestamp, "
              "key binary, value binary")


def test_field_rules(spark):
    values = [b"1,2,u,US,", b"1,2,u,US,t,,", b"1,2,u,US,t,x", b"1,2,u,US,t\n", b"", b"junk", None,
              b"6,17,u\xff\xfe1,SU,t", b",,,,t"]
    got = {r.offset: r for r in ck.parse_clicks(records(spark, values)).collect()}
    assert set(got) == {1, 3, 7, 8}
    assert got[3].ts == "t\n"
    assert got[7].user_id == "u��1"
    assert (got[8].day, got[8].user_id) == ("", "")
    bad = {r.offset: r.field_count for r in ck.click_quarantine(records(spark, values)).collect()}
    assert bad == {0: 4, 2: 6, 4: 1, 5: 1, 6: None}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=",ab \né", max_size=12), min_size=1, max_size=20))
def test_split_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"))).collect()]
    assert got == [t.rstrip(",").split(",") for t in texts]


def test_utf8_replacement(spark):
    df = spark.createDataFrame([(b"a\xffb\xe2\x82",), (b"\xc3\xa9",)], "v binary")
    got = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    assert got[1] == "é"
    assert got[0].startswith("a�b�")


def test_approx_users_within_bounds(spark, small):
    exact = {r.batch_id: r.online_users for r in clicks.online_users(spark, small).collect()}
    est = {r.batch_id: r.online_users_est for r in clicks.online_users_approx(spark, small).collect()}
    assert set(exact) == set(est)
    for batch, n in exact.items():
        assert abs(est[batch] - n) <= 0.05 * n
    users = ck.valid_user(clicks.records(spark, small)).where("user_id is not null")
    total = users.select("user_id").distinct().count()
    got = clicks.distinct_users_total_approx(spark, small).first().users_est
    assert abs(got - total) <= 0.02 * total


def test_final_totals_do_not_depend_on_batches(spark, small):
    raw = clicks.records(spark, small)
    one = rows_of(clicks.location_hits(spark, small))
    rebatched = raw.withColumn("batch_id", F.col("batch_id") % 7)
    from veilflow.operators import geo
    again = rows_of(geo.location_hits(ck.parse_clicks(rebatched), clicks.lookup(spark, small)))
    assert one == again


def test_lookup_is_broadcast_and_no_python(spark, small):
    plan = plan_text(clicks.geo_enrich(spark, small))
    assert "BroadcastHashJoin" in plan
    for name in ("location_hits", "heatmap_cells", "online_users", "unknown_country_codes"):
        text = plan_text(getattr(clicks, name)(spark, small))
        assert "EvalPython" not in text


def test_heat_points_from_clicks(spark, small):
    from tests.float_text import java_float_text
    got = clicks.heat_points_from_clicks(spark, small).collect()
    hits = {(r.lat, r.lon): r.hits for r in clicks.location_hits(spark, small).collect()}
    assert got
    for r in got:
        assert hits[(r.loc_lat, r.loc_lon)] == r.hits
        assert r.point == (f"{{location:new google.maps.LatLng({java_float_text(r.lat)},"
                           f"{java_float_text(r.lon)}),weight:{r.hits}}}")
    assert ("latitude", "longitude") in hits
    assert all(r.loc_lat != "latitude" for r in got)


def test_approx_counts_empty_user(spark):
    values = [b"1,2,,US,t", b"1,2,u1,US,t", b"1,2,U1,US,t", b"junk"]
    got = ck.online_users_approx(records(spark, values)).first().online_users_est
    assert got == 3.0
    assert ck.online_users_approx(records(spark, [b"junk"])).first().online_users_est == 0.0
    assert ck.distinct_users_total_approx(records(spark, values)).first().users_est == 3.0


def test_topic_delivery_audit(spark):
    rows = [("t", 0, o) for o in (3, 5, 5, 5, 9)] + [("t", 1, 7), ("T", 0, 0), ("T", 0, 1)]
    got = ck.topic_delivery_audit(spark.createDataFrame(rows, "topic string, partition int, offset long"))
    assert {tuple(r) for r in got.collect()} == {("t", 0, 3, 9, 3, 2, 4), ("t", 1, 7, 7, 1, 0, 0), ("T", 0, 0, 1, 2, 0, 0)}


def test_lookup_lines_of_very_many_fields(spark):
    lines = spark.createDataFrame([(1, 'US,"38",-97' + ",x" * 30_000), (2, "FR,46")], "line_no long, value string")
    assert [tuple(r) for r in load_country_lookup(lines).collect()] == [(1, "US", "38", "-97", True)]
