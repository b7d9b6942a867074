import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, rows_of
from tests.float_text import java_float_text
from veilflow.functions.numbers import float_text
from veilflow.operators.points import format_heat_points, parse_geo_points
from veilflow.plans import heat_layer
from veilflow.sources.snapshots import recover_location_totals, scan_latest_snapshot

LINES = [
    ("20,77,0", "{location:new google.maps.LatLng(20.0,77.0),weight:0}"),
    ("37.09024,-95.712891,3", "{location:new google.maps.LatLng(37.09024,-95.71289),weight:3}"),
    ("20,77,", None),
    ("lat,lon,0", None),
    ("", None),
    ("1,2,3,4", None),
    ("1e1, -2.5E-4 ,x", "{location:new google.maps.LatLng(10.0,-2.5E-4),weight:x}"),
    ("NaN,1,2", None),
    ("1,2,5,,", "{location:new google.maps.LatLng(1.0,2.0),weight:5}"),
]


def test_points_golden(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_no int, value string")
    got = {r.line_no: r.point for r in format_heat_points(parse_geo_points(df)).collect()}
    assert got == {i: p for i, (_, p) in enumerate(LINES) if p is not None}


@pytest.mark.parametrize("name,sql", [("scan_latest_snapshot", heat_layer.SCAN_LATEST_SNAPSHOT_SQL),
                                      ("parse_geo_points", heat_layer.PARSE_GEO_POINTS_SQL)])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_stated_sql(spark, request, name, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert rows_of(getattr(heat_layer, name)(spark, tables_dir)) == duck_rows(sql, tables_dir)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_point_text(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    points = heat_layer.export_heat_layer(spark, tables_dir).collect()
    assert points
    for r in points:
        expected = f"{{location:new google.maps.LatLng({java_float_text(r.lat)},{java_float_text(r.lon)}),weight:{r.weight}}}"
        assert r.point == expected
    latest = rows_of(heat_layer.scan_latest_snapshot(spark, tables_dir).select("dir_path", "line_no"))
    assert set(rows_of(spark.createDataFrame([(r.dir_path, r.line_no) for r in points],
                                             "d string, l int"))) <= set(latest)


def test_float_text_many_values(spark):
    import random
    rnd = random.Random(5)
    values = [rnd.uniform(-180, 180) for _ in range(3000)] + [rnd.uniform(-1, 1) * 10 ** rnd.randint(-9, 9)
                                                               for _ in range(3000)]
    values += [148.328125, -139.890625, 0.001, 1e7, 9999999.0, 5e-4, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(F.col("v").cast("float").alias("f"))
    for r in df.select("f", float_text(F.col("f")).alias("t")).collect():
        assert r.t == java_float_text(r.f), r.f


def test_latest_file_of_a_real_folder(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    now = time.time()
    files = {"geoData-1.txt": ("1,2,3\n", -30), "geoData-2.txt": ("4,5,6\n7,8,9\n", -20),
             ".geoData-3.txt.swp": ("x\n", -5), "_committed_1": ("", -4), "geoData-4.txt": ("", -3)}
    for name, (text, age) in files.items():
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (now + age, now + age))
    assert sorted(r.value for r in scan_latest_snapshot(spark, folder).collect()) == ["4,5,6", "7,8,9"]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_recovered_totals_match_stated_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert rows_of(heat_layer.recover_location_totals(spark, tables_dir)) == duck_rows(
        heat_layer.RECOVER_LOCATION_TOTALS_SQL, tables_dir)


def test_totals_survive_restarts(spark):
    snapshots = [["a,b,5", "c,d,1"], ["a,b,7", "c,d,1", "lat,lon,hits"], ["a,b,2", "a,b,3"], ["e,f,0"], ["a,b,1,", "c,d,4"]]
    files = spark.createDataFrame([(i, "dir", f"geoData-{i}.txt", dt.datetime(2026, 3, 2, i), 9) for i in range(5)]
                                  + [(9, "dir", ".hidden", dt.datetime(2026, 3, 2, 1), 9)],
                                  "file_id long, dir_path string, file_name string, modified_at timestamp, size_bytes long")
    lines = spark.createDataFrame([(i, n, v) for i, file in enumerate(snapshots) for n, v in enumerate(file)]
                                  + [(9, 0, "a,b,999")], "file_id long, line_no int, value string")
    # Only the third file has fewer hits than the one directly before it.
    assert {tuple(r)[1:] for r in recover_location_totals(files, lines).collect()} == {
        ("a", "b", 10, 1), ("c", "d", 5, 1), ("e", "f", 0, 1)}
