import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, plan_text, rows_of
from veilflow.plans import store
from veilflow.sinks.store import write_store_table
from veilflow.sources.store import read_store_table


def test_read_range(spark, small):
    assert rows_of(store.read_store_table(spark, small)) == duck_rows(store.READ_STORE_TABLE_SQL, small)
    got = store.read_store_table(spark, small, lo=10, hi=20)
    assert sorted(r.line_id for r in got.collect()) == list(range(10, 21))


def test_read_pushes_filter_and_columns(spark, small):
    df = store.read_store_table(spark, small, lo=10, hi=20)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "line_id" in plan


@pytest.mark.parametrize("ordered", [True, False])
def test_ranges_follow_the_order_of_the_files(spark, ordered):
    folder = f"{tempfile.mkdtemp()}/store"
    rows = spark.range(1000).selectExpr("nullif(id, 7) as line_id", "cast(id as string) as value")
    (rows.repartitionByRange(4, "line_id") if ordered else rows.repartition(4)).write.parquet(folder)
    df = read_store_table(spark, "parquet", {"path": folder}, where="value != '5'", partition_column="line_id",
                          lower_bound=0, upper_bound=999, num_partitions=4)
    assert plan_text(df).count("FileScan") == (4 if ordered else 1)
    assert sorted(int(r.value) for r in df.collect()) == [n for n in range(1000) if n != 5]


def test_write_modes(spark, small):
    target = {"path": os.path.join(tempfile.mkdtemp(), "store")}
    assert rows_of(store.write_store_table(spark, small, target["path"])) == duck_rows(store.WRITE_STORE_TABLE_SQL, small)
    rows = spark.createDataFrame([(10**9, "x")], "line_id long, value string")
    write_store_table(rows, "parquet", target, "append")
    assert read_store_table(spark, "parquet", target).count() == spark.read.parquet(
        os.path.join(small, "customer_lines.parquet")).count() + 1
    write_store_table(rows, "parquet", target, "overwrite")
    assert read_store_table(spark, "parquet", target).count() == 1


def test_anonymize_store_table(spark):
    base = tempfile.mkdtemp()
    # Made-up customer rows for the test.
    src = spark.createDataFrame([(1, "4111-1111-1111-1234", "+1 (555) 010-99", "2024-01-01 00:00:00.0"),
                                 (2, None, "12", None)], "line_id long, card string, cell string, ts string")
    src.write.parquet(f"{base}/src")
    store.anonymize_store_table(spark, "parquet", {"path": f"{base}/src"}, "parquet", {"path": f"{base}/dst"})
    got = {r.line_id: r for r in spark.read.parquet(f"{base}/dst").collect()}
    assert (got[1].card, got[1].cell, got[1].ts) == ("XXXX-XXXX-XXXX-1234", "+X (XXX) XX0-99", "2024-01-01 00:00:00.0")
    assert (got[2].card, got[2].cell) == (None, "XX")
    assert got[1].checksum != got[2].checksum


def test_stream_batches_written_once(spark):
    from veilflow.schemas import QUEUE_MESSAGE
    from veilflow.sinks.store import StoreBatchWriter, write_store_stream
    from veilflow.sources.queues import read_queue_backlog
    import datetime as dt
    base = tempfile.mkdtemp()
    rows = [(i, "Q", i, dt.datetime(2026, 3, 2), f"m{i}", None) for i in range(5)]
    spark.createDataFrame(rows, QUEUE_MESSAGE).write.parquet(f"{base}/landed")
    target = {"path": f"{base}/store"}
    stream = read_queue_backlog(spark, f"{base}/landed").select("msg_id", "body")
    write_store_stream(stream, "parquet", target, f"{base}/ck").awaitTermination()
    written = read_store_table(spark, "parquet", target)
    assert written.count() == 5 and written.columns == ["msg_id", "body", "stream_batch"]
    # A replayed micro-batch (same id), as after a failure behind its write, leaves no second copy.
    writer = StoreBatchWriter("parquet", target, f"{base}/ck/_store_batches")
    writer(spark.read.parquet(f"{base}/landed").select("msg_id", "body"), 0)
    assert read_store_table(spark, "parquet", target).count() == 5


def test_ranges_hold_each_row_once(spark):
    path = os.path.join(tempfile.mkdtemp(), "store")
    ids = [None, -5, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 50]
    spark.createDataFrame([(i,) for i in ids], "k long").write.parquet(path)
    for parts in (1, 3, 20):
        got = read_store_table(spark, "parquet", {"path": path}, partition_column="k", lower_bound=0, upper_bound=9,
                               num_partitions=parts)
        assert sorted((r.k for r in got.collect()), key=str) == sorted(ids, key=str)
        assert plan_text(got).count("FileScan") == min(parts, 10)


def test_skip_empty_batches(spark):
    from veilflow.streaming.batches import skip_empty_batches
    seen = []
    handler = skip_empty_batches(lambda df, epoch: seen.append(epoch))
    handler(spark.range(0), 0)
    handler(spark.range(2), 1)
    assert seen == [1]
