import os
import tempfile

import pytest

from tests.file_topic import store
from tests.test_dashboard import lookup
from veilflow.sources.live_topic import read_live_topic
from veilflow.streaming.dashboard import batch_log, click_dashboard, final_locations


@pytest.fixture
def topic():
    return os.path.join(tempfile.mkdtemp(prefix="topic-"), "clicks.json")


def live(spark, topic, **options):
    return read_live_topic(spark, topic, "clicks", consumer="tests.file_topic:FileConsumer", range_size=5, **options)


def read(spark, topic, out, **options):
    """Everything read so far into ``out``, after reading what is available now."""
    query = (live(spark, topic, **options).writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted((r.partition, r.offset, r.value.decode()) for r in spark.read.parquet(f"{out}/data").collect())


def records(partitions, start=0):
    return sorted((n, i, v) for n, values in enumerate(partitions) for i, v in enumerate(values) if v and i >= start)


def test_restart_goes_on_where_each_partition_stopped(spark, topic):
    out = tempfile.mkdtemp()
    partitions = [[f"a{i}" for i in range(12)], ["b0", None, "b2"]]
    store(topic, partitions)
    assert read(spark, topic, out) == records(partitions)
    partitions[0] += ["a12", "a13"]
    partitions.append(["c0"])  # a partition added since
    store(topic, partitions)
    assert read(spark, topic, out) == records(partitions)
    assert read(spark, topic, out) == records(partitions)


def test_expired_records_stop_the_query_unless_allowed(spark, topic):
    out = tempfile.mkdtemp()
    partitions = [["a0", "a1"]]
    store(topic, partitions)
    read(spark, topic, out)
    partitions[0] += [f"a{i}" for i in range(2, 9)]
    store(topic, partitions, expired=4)
    with pytest.raises(Exception, match="records 2 to 3 of partition 0 of topic clicks expired"):
        read(spark, topic, out)
    found = read(spark, topic, out, fail_on_data_loss=False)
    assert found == records([partitions[0][:2]]) + records(partitions, start=4)


def test_dashboard_on_a_live_topic(spark, topic):
    out = tempfile.mkdtemp()
    store(topic, [["1,10,u1,US,t", "junk"], ["1,10,u2,GB,t"]])
    click_dashboard(live(spark, topic), lookup(spark), out).awaitTermination()
    store(topic, [["1,10,u1,US,t", "junk", "2,11,u1,US,t"], ["1,10,u2,GB,t"]])
    click_dashboard(live(spark, topic), lookup(spark), out).awaitTermination()
    assert {(r.lat, r.hits) for r in final_locations(spark, out).where("hits > 0").collect()} == {("38", 2), ("54", 1)}
    assert [(r.records, r.online_users) for r in batch_log(spark, out).orderBy("batch_id").collect()] == [(3, 2), (1, 1)]
