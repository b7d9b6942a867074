"""DuckDB statements that state what the queue-message jobs return.

Bytes payloads are decoded as ISO-8859-1 by turning each byte (read from the
payload's hex form) into the character with that code.
"""

# Messages with their text: the body, or the payload decoded as ISO-8859-1.
MESSAGE_TEXT = """
msg AS (
  SELECT *, CASE WHEN body IS NOT NULL THEN body
                 WHEN payload IS NOT NULL THEN array_to_string(list_transform(
                   range(0, octet_length(payload)),
                   lambda i: chr(('0x' || substr(hex(payload), 2 * i + 1, 2))::INTEGER)), '')
            END AS text
  FROM queue_messages)"""

# Windows of 60 s starting every 3 s; each message lies in 20 of them.
WINDOWS = """
win AS (
  SELECT msg.*, (epoch_us(arrival_ts) // 3000000 - k) * 3000000 AS ws
  FROM msg, range(0, 20) AS r(k))"""

DECODE_BINARY_MESSAGES_SQL = "WITH" + MESSAGE_TEXT + "\nSELECT msg_id, batch_id, text FROM msg"

FILTER_MESSAGES_SQL = "WITH" + MESSAGE_TEXT + """
SELECT msg_id, queue_name, batch_id, text FROM msg WHERE contains(text, 'Transfer')"""

KEYWORD_MESSAGE_COUNT_SQL = "WITH" + MESSAGE_TEXT + """
SELECT batch_id, count(*) FILTER (WHERE contains(text, 'Transfer')) AS matches
FROM msg GROUP BY batch_id"""

COUNT_TOKEN_SQL = """
SELECT msg_id, batch_id, body,
       CAST(len(list_filter(string_split(body, ' '), lambda p: p = 'Type')) AS INTEGER) AS token_count
FROM queue_messages WHERE body IS NOT NULL"""

QUEUE_MONITOR_SQL = "WITH" + MESSAGE_TEXT + """
SELECT msg_id, queue_name, batch_id, text,
       CAST(coalesce(len(list_filter(string_split(text, ' '), lambda p: p = 'Type')), 0) AS INTEGER)
         AS token_count
FROM msg"""

UNION_STREAMS_SQL = """
SELECT msg_id, queue_name, batch_id, arrival_ts, body, payload FROM queue_messages"""

READ_QUEUE_BACKLOG_SQL = "SELECT msg_id, queue_name, arrival_ts, body FROM queue_messages"

QUEUE_PREVIEW_SQL = """
SELECT batch_id, rank, msg_id, body FROM (
  SELECT batch_id, msg_id, body,
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY arrival_ts, msg_id) AS INTEGER) AS rank
  FROM queue_messages WHERE body IS NOT NULL)
WHERE rank <= 10"""

SLIDING_MESSAGE_COUNT_SQL = "WITH" + MESSAGE_TEXT + "," + WINDOWS + """
SELECT make_timestamp(ws)::TIMESTAMPTZ AS window_start,
       make_timestamp(ws + 60000000)::TIMESTAMPTZ AS window_end, count(*) AS n
FROM win GROUP BY ws"""

SLIDING_KEYWORD_COUNT_SQL = "WITH" + MESSAGE_TEXT + "," + WINDOWS + """
SELECT make_timestamp(ws)::TIMESTAMPTZ AS window_start,
       make_timestamp(ws + 60000000)::TIMESTAMPTZ AS window_end, count(*) AS n
FROM win WHERE contains(text, 'Transfer') GROUP BY ws"""

ARCHIVE_BATCHES_SQL = "WITH" + MESSAGE_TEXT + "\nSELECT batch_id, coalesce(text, '') AS text FROM msg"

QUEUE_MESSAGES_ONCE_SQL = "WITH" + MESSAGE_TEXT + """
SELECT queue_name, msg_id, arrival_ts, text FROM msg
QUALIFY row_number() OVER (PARTITION BY queue_name, msg_id ORDER BY arrival_ts NULLS LAST, text NULLS FIRST) = 1"""

MESSAGE_PATTERNS_SQL = "WITH" + MESSAGE_TEXT + """,
once AS (SELECT * FROM msg QUALIFY row_number() OVER (PARTITION BY queue_name, msg_id ORDER BY arrival_ts) = 1)
SELECT queue_name, regexp_replace(text, '[0-9]+', '#', 'g') AS pattern, count(*) AS messages,
       min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen, arg_min(text, (arrival_ts, msg_id)) AS example
FROM once WHERE text IS NOT NULL GROUP BY queue_name, pattern"""
