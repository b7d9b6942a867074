import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, rows_of
from veilflow.functions.tokens import token_count
from veilflow.operators import messages as ms
from veilflow.plans import queue_sql, queues
from veilflow.streaming.monitor import BatchArchive, MessagesOnce, QueuePreview, SlidingCounts, shown_messages

STATED = [
    ("decode_binary_messages", queue_sql.DECODE_BINARY_MESSAGES_SQL),
    ("filter_messages", queue_sql.FILTER_MESSAGES_SQL),
    ("keyword_message_count", queue_sql.KEYWORD_MESSAGE_COUNT_SQL),
    ("count_token", queue_sql.COUNT_TOKEN_SQL),
    ("union_streams", queue_sql.UNION_STREAMS_SQL),
    ("read_queue_backlog", queue_sql.READ_QUEUE_BACKLOG_SQL),
    ("queue_monitor", queue_sql.QUEUE_MONITOR_SQL),
    ("queue_preview", queue_sql.QUEUE_PREVIEW_SQL),
    ("sliding_message_count", queue_sql.SLIDING_MESSAGE_COUNT_SQL),
    ("sliding_keyword_count", queue_sql.SLIDING_KEYWORD_COUNT_SQL),
    ("queue_messages_once", queue_sql.QUEUE_MESSAGES_ONCE_SQL),
    ("message_patterns", queue_sql.MESSAGE_PATTERNS_SQL),
]


@pytest.mark.parametrize("name,sql", STATED)
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_stated_sql(spark, request, name, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert rows_of(getattr(queues, name)(spark, tables_dir)) == duck_rows(sql, tables_dir)


def test_archive_batches(spark, small):
    assert rows_of(queues.archive_batches(spark, small)) == duck_rows(queue_sql.ARCHIVE_BATCHES_SQL, small)


GOLDEN = [("Type A Type", 2, False), ("Type: type  Type", 1, False), ("Type\tType", 0, False),
          ("Transferred Type", 1, True), ("transfer", 0, False), ("", 0, False),
          ("Type Type Type", 1, False), ("Ｔype Type", 1, False)]


def test_token_and_keyword_golden(spark):
    df = spark.createDataFrame([(b, ) for b, _, _ in GOLDEN], "body string")
    got = df.select(token_count(F.col("body")).alias("n"), F.col("body").contains("Transfer").alias("k")).collect()
    assert [(r.n, r.k) for r in got] == [(n, k) for _, n, k in GOLDEN]


def test_latin1_decoding(spark):
    rows = [(1, "q", 0, dt.datetime(2026, 3, 2), None, bytes([0x54, 0xE9, 0xA0, 0x41, 0xFF]))]
    df = spark.createDataFrame(rows, "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, "
                                     "body string, payload binary")
    assert ms.decode_binary_messages(df).first().text == "Té Aÿ"


def test_sliding_windows_brute_force(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    times = [base + dt.timedelta(seconds=s) for s in (0, 1.5, 2.999, 3, 59.9, 61, 61)]
    df = spark.createDataFrame([(t,) for t in times], "arrival_ts timestamp")
    got = {(r.window_start, r.window_end): r.n for r in ms.sliding_message_count(df).collect()}
    expected = {}
    epoch = dt.datetime(1970, 1, 1)
    for t in times:
        secs = (t - epoch).total_seconds()
        start = int(secs // 3) * 3
        for k in range(20):
            ws = epoch + dt.timedelta(seconds=start - 3 * k)
            key = (ws, ws + dt.timedelta(seconds=60))
            expected[key] = expected.get(key, 0) + 1
    assert got == expected
    assert sum(got.values()) == 20 * len(times)


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([("x", 1), ("x", 1)], "v string, id long")
    assert ms.union_streams(a, b).count() == 3
    assert ms.rebalance_stream(a, 3).rdd.getNumPartitions() == 3


def test_archive_splits_a_large_batch(spark):
    rows = [(i, "Q", 0 if i < 50 else 1, dt.datetime(2026, 3, 2), f"m{i}", None) for i in range(60)]
    df = spark.createDataFrame(rows, "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, "
                                     "body string, payload binary")
    out = tempfile.mkdtemp()
    archive = BatchArchive(out, rows_per_file=20)
    archive(df, 0)
    back = archive.read_back(spark)
    assert sorted(r.text for r in back.where("batch_id = 0").collect()) == sorted(f"m{i}" for i in range(50))
    files = lambda batch: [f for _, _, found in os.walk(os.path.join(out, f"batch_id={batch}"))
                           for f in found if f.endswith(".txt")]
    assert 1 < len(files(0)) <= 3
    assert len(files(1)) == 1


def test_archive_of_many_batches_is_found_by_its_index(spark):
    df = spark.range(60).selectExpr("id msg_id", "id batch_id", "concat('m', id) body", "cast(null as binary) payload")
    archive = BatchArchive(tempfile.mkdtemp())
    for _ in range(2):  # the second one is a replay
        archive(df, 0)
    back = archive.read_back(spark)
    assert len(back.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.batch_id, r.text) for r in back.collect()) == [(i, f"m{i}") for i in range(60)]
    assert spark.read.text(archive.out).count() == 60


def test_preview_prints_whole_rows(spark, capsys):
    rows = [(i, "Q", i % 2, dt.datetime(2026, 3, 2, 0, i), "long text " * 50 + str(i), None) for i in range(6)]
    df = spark.createDataFrame(rows, "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, "
                                     "body string, payload binary")
    QueuePreview(tempfile.mkdtemp(), n=2, show=True)(df, 0)
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines() if "long text" in line]
    assert [line[:3] for line in printed] == [["0", "1", "0"], ["0", "2", "2"], ["1", "1", "1"], ["1", "2", "3"]]
    assert printed[3][3] == rows[3][4]


def test_archived_messages_keep_their_line_breaks(spark):
    texts = ["first\nsecond", "a\rb", "a\r\nb\n", "\n", "\x1bn", "\x1b\n\x1be", "C:\\new", "", " Type  "]
    rows = [(i, "Q", 0, dt.datetime(2026, 3, 2), text, None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, "
                                     "body string, payload binary")
    archive = BatchArchive(tempfile.mkdtemp())
    archive(df, 0)
    assert sorted(r.text for r in archive.read_back(spark).collect()) == sorted(texts)
    assert "C:\\new" in [r.value for r in spark.read.text(archive.out).collect()]


def test_archive_keeps_a_batch_that_spans_micro_batches(spark):
    schema = "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, body string, payload binary"
    part = lambda i: spark.createDataFrame([(i, None, 7, dt.datetime(2026, 3, 2), f"m{i}", None)], schema)
    archive = BatchArchive(tempfile.mkdtemp())
    for micro_batch in (0, 1, 1):  # the second one is replayed
        archive(part(micro_batch), micro_batch)
    assert sorted(r.text for r in archive.read_back(spark).collect()) == ["m0", "m1"]


def test_outputs_without_any_message_have_no_rows(spark):
    folder = tempfile.mkdtemp()
    assert SlidingCounts(folder).totals(spark).count() == 0
    assert QueuePreview(folder).preview(spark).count() == 0
    assert shown_messages(spark, folder).count() == 0


def test_messages_once_takes_the_earliest_arrival_in_any_order(spark):
    schema = "msg_id long, queue_name string, batch_id long, arrival_ts timestamp, body string, payload binary"
    at = lambda second: dt.datetime(2026, 3, 2, 0, 0, second)
    once = MessagesOnce(tempfile.mkdtemp())
    assert once.delivered(spark).count() == 0
    batches = [[(1, "a", 0, at(9), "late", None), (1, "b", 0, at(5), None, b"\xe9")],
               [(1, "a", 1, at(2), "first", None), (1, "a", 1, at(2), "first", None), (2, "a", 1, None, None, None)]]
    for epoch in (0, 1, 1):  # the second micro-batch is replayed
        once(spark.createDataFrame(batches[epoch], schema), epoch)
    assert sorted((r.queue_name, r.msg_id, r.text) for r in once.delivered(spark).collect()) == [
        ("a", 1, "first"), ("a", 2, None), ("b", 1, "é")]


def test_archived_batch_lies_in_one_folder(spark):
    # Made-up messages; the second micro-batch brings more of batch 7 and is replayed with another text.
    schema = "msg_id long, batch_id long, body string, payload binary"
    first = spark.createDataFrame([(1, 7, "one", None), (1, 7, "one", None), (2, 8, None, None)], schema)
    out = tempfile.mkdtemp()
    archive = BatchArchive(out)
    archive(first, 0)
    for text in ("two", "three"):
        archive(spark.createDataFrame([(3, 7, text, None)], schema), 1)
    found = {folder: sorted(spark.read.text(f"{out}/{folder}").toPandas()["value"]) for folder in ("batch_id=7", "batch_id=8")}
    assert found == {"batch_id=7": ["one", "one", "three"], "batch_id=8": [""]}
    assert not [name for folder in found for name in os.listdir(f"{out}/{folder}") if os.path.isdir(f"{out}/{folder}/{name}")]
    assert sorted(map(tuple, archive.read_back(spark).collect())) == [(7, "one"), (7, "one"), (7, "three"), (8, "")]


def test_archive_joins_nothing_to_small_batches(spark):
    # Made-up messages: batch 0 is too large for one file, the others are small, and the last message has no batch.
    df = spark.range(90).selectExpr("id msg_id", "nullif(greatest(id - 49, 0), 40) batch_id", "concat('m', id) body",
                                    "cast(null as binary) payload")
    files = Counter(r["name"].partition("/")[0] for r in
                    BatchArchive("unused", rows_per_file=20).named_lines(df, 0).select("name").distinct().collect())
    assert files == {"batch_id=0": 3} | {f"batch_id={i}": 1 for i in range(1, 40)}
    lines = BatchArchive("unused").named_lines(df, 0)
    assert len(lines.collect()) == 89
    assert "Join" not in lines._jdf.queryExecution().executedPlan().executedPlan().toString()
