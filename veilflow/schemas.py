"""Record layouts of the inputs and outputs, as Spark schemas."""

from pyspark.sql import types as T

# A customer row of the export file: headerless CSV "card","cell","ts".
CUSTOMER = T.StructType([
    T.StructField("card", T.StringType(), True),
    T.StructField("cell", T.StringType(), True),
    T.StructField("ts", T.StringType(), True),
])
CUSTOMER_DDL = "card STRING, cell STRING, ts STRING"

# A line of the country lookup file: country_code,lat,lon.
COUNTRY_DDL = "country_code STRING, lat STRING, lon STRING"

# A topic record as a Kafka-style source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# A message browsed from a queue and landed as a row.
QUEUE_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("queue_name", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("payload", T.BinaryType(), True),
])
