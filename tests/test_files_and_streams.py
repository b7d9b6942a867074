import datetime as dt
import os
import tempfile
import time

import pytest

from veilflow.plans.customers import anonymize_customer_files
from veilflow.plans.heat_layer import export_heat_layer_folder
from veilflow.schemas import QUEUE_MESSAGE
from veilflow.sources.customers import scan_customer_csv
from veilflow.sources.queues import read_queue_backlog
from veilflow.sources.text import numbered_lines
from veilflow.sources.topic import topic_stream_options
from veilflow.streaming.batches import process_batches, resume_stream
from veilflow.streaming.monitor import preview_batches
from veilflow.operators.geo import load_country_lookup


def test_topic_options_start_at_earliest():
    opts = topic_stream_options("broker:9092", "site-clicks", maxOffsetsPerTrigger=1000)
    assert opts["subscribe"] == "site-clicks"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_lookup_file_keeps_line_order(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "countries.csv")
    with open(path, "w") as fh:
        fh.write('country_code,lat,lon\nUS,38,-97\n"FR","0","0"\nXX,1\nFR,46,2\n')
    lines = numbered_lines(spark, path).select("line_no", "value")
    lookup = {(r.line_no, r.country_code): (r.lat, r.lon, r.is_current)
              for r in load_country_lookup(lines).collect()}
    assert lookup == {(1, "country_code"): ("lat", "lon", True), (2, "US"): ("38", "-97", True),
                      (3, "FR"): ("0", "0", False), (5, "FR"): ("46", "2", True)}


def test_customer_files_pipeline(spark):
    folder = tempfile.mkdtemp()
    src = os.path.join(folder, "in")
    os.makedirs(src)
    # Made-up customer lines for the test, including a doubled quote and a fourth field.
    with open(os.path.join(src, "customers.csv"), "w") as fh:
        fh.write('"222334455553322","9100911101","1970-01-01 00:00:00.013"\n'
                 '"4111-1111-1111-1234","+1 (555) 010-99","2024-01-01 00:00:00.0","x"\n'
                 '"12""34","123",""\n')
    parsed = [tuple(r) for r in scan_customer_csv(spark, src).collect()]
    assert ('12"34', "123", None) in parsed
    dst = os.path.join(folder, "out")
    anonymize_customer_files(spark, src, dst, run_id="test")
    lines = sorted(r.value for r in spark.read.text(dst).collect())
    bodies = sorted(line[34:] for line in lines)
    assert bodies == sorted(["XXXXXXXXXXX3322,XXXXXX1101,1970-01-01 00:00:00.013)",
                             "XXXX-XXXX-XXXX-1234,+X (XXX) XX0-99,2024-01-01 00:00:00.0)",
                             'X2"34,XXX,)'])
    assert all(line.startswith("(") and line[33] == "," for line in lines)
    with pytest.raises(Exception):
        anonymize_customer_files(spark, src, dst)


def test_heat_layer_from_a_folder(spark):
    folder = tempfile.mkdtemp()
    now = time.time()
    for name, text, age in [("geoData-1.txt", "1,2,3\n", -20), ("geoData-2.txt", "lat,lon,0\n20,77,0\n", -10)]:
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (now + age, now + age))
    dst = os.path.join(tempfile.mkdtemp(), "points")
    export_heat_layer_folder(spark, folder, dst)
    assert [r.value for r in spark.read.text(dst).collect()] == [
        "{location:new google.maps.LatLng(20.0,77.0),weight:0}"]


def landed_messages(spark):
    folder = tempfile.mkdtemp()
    rows = [(i, "Q1", i // 2, dt.datetime(2026, 3, 2, 0, 0, i), f"Type {i}", None) for i in range(6)]
    spark.createDataFrame(rows, QUEUE_MESSAGE).write.mode("overwrite").parquet(os.path.join(folder, "q"))
    return os.path.join(folder, "q")


def test_resume_restarts_after_a_failure(spark):
    path = landed_messages(spark)
    out = tempfile.mkdtemp()
    seen = []
    failed = []

    def handler(batch, epoch_id):
        if not failed:
            failed.append(epoch_id)
            raise RuntimeError("first attempt fails")
        seen.extend(r.msg_id for r in batch.collect())

    resume_stream(lambda: process_batches(read_queue_backlog(spark, path), handler, f"{out}/ck"), 2)
    assert sorted(seen) == list(range(6))


def test_console_preview_runs(spark, capsys):
    path = landed_messages(spark)
    query = preview_batches(read_queue_backlog(spark, path).select("msg_id", "body"), 3,
                            os.path.join(tempfile.mkdtemp(), "ck"))
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None
