"""DuckDB statements that state what the click jobs return.

They run over the stored tables registered as views under their own names
and serve as independent checks of the Spark jobs.  Blob values are decoded
as UTF-8; a value that is not valid UTF-8 is rendered byte by byte and its
escaped bytes are replaced by U+FFFD.
"""

# The payload as text.
TEXT = """CASE WHEN value IS NULL THEN NULL
              WHEN try(decode(value)) IS NOT NULL THEN decode(value)
              ELSE regexp_replace(CAST(value AS VARCHAR), '\\\\x[0-9A-F]{2}', '�', 'g') END"""

# Click records with the payload as text.
RECORD_TEXT = """
rec AS (
  SELECT batch_id, "partition", "offset", value, """ + TEXT + """ AS body
  FROM click_records)"""

# Records with their fields after dropping trailing commas.
RECORD_FIELDS = RECORD_TEXT + """,
split_rec AS (
  SELECT *, CASE WHEN body IS NOT NULL THEN string_split(rtrim(body, ','), ',') END AS f FROM rec)"""

# Valid clicks: exactly five fields.
CLICKS = RECORD_FIELDS + """,
clicks AS (
  SELECT batch_id, "partition", "offset", f[1] AS day, f[2] AS hour, f[3] AS user_id,
         f[4] AS country_code, f[5] AS ts
  FROM split_rec WHERE len(f) = 5)"""

# Lookup lines (quoted fields hold no commas in the lookup file).
LOOKUP = """
lk_fields AS (
  SELECT line_no, list_transform(string_split(value, ','),
           lambda x: CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM country_lines),
lookup AS (
  SELECT line_no, f[1] AS country_code, f[2] AS lat, f[3] AS lon FROM lk_fields WHERE len(f) >= 3),
cur AS (
  SELECT country_code, lat, lon FROM lookup
  QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY line_no DESC) = 1)"""

PARSE_CLICKS_SQL = "WITH" + CLICKS + "\nSELECT * FROM clicks"

MESSAGE_TEXT_SQL = "WITH" + RECORD_TEXT + '\nSELECT batch_id, "partition", "offset", body FROM rec'

GEO_ENRICH_SQL = "WITH" + CLICKS + "," + LOOKUP + """
SELECT batch_id, "partition", "offset", day, hour, user_id, country_code, lat, lon
FROM clicks JOIN cur USING (country_code)"""

GEO_RUNNING_TOTALS_SQL = "WITH" + CLICKS + "," + LOOKUP + """
SELECT lat, lon, count(*) AS hits FROM clicks JOIN cur USING (country_code) GROUP BY lat, lon"""

LOCATION_HITS_SQL = "WITH" + CLICKS + "," + LOOKUP + """,
totals AS (SELECT lat, lon, count(*) AS hits FROM clicks JOIN cur USING (country_code) GROUP BY lat, lon)
SELECT lat, lon, coalesce(hits, 0) AS hits
FROM (SELECT DISTINCT lat, lon FROM lookup) AS known LEFT JOIN totals USING (lat, lon)"""

HEATMAP_CELLS_SQL = "WITH" + CLICKS + """
SELECT batch_id, day, hour, count(*) AS value FROM clicks GROUP BY batch_id, day, hour"""

ONLINE_USERS_SQL = "WITH" + RECORD_FIELDS + """
SELECT batch_id, count(DISTINCT CASE WHEN len(f) = 5 THEN f[3] END) AS online_users
FROM split_rec GROUP BY batch_id"""

BATCH_RECORD_COUNT_SQL = """
SELECT batch_id, count(*) AS records FROM click_records GROUP BY batch_id"""

UNKNOWN_COUNTRY_CODES_SQL = "WITH" + CLICKS + "," + LOOKUP + """
SELECT country_code, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks WHERE country_code NOT IN (SELECT country_code FROM lookup)
GROUP BY country_code"""

CLICK_QUARANTINE_SQL = "WITH" + RECORD_FIELDS + """
SELECT batch_id, "partition", "offset", value, CAST(len(f) AS INTEGER) AS field_count
FROM split_rec WHERE f IS NULL OR len(f) <> 5"""

LOAD_COUNTRY_LOOKUP_SQL = "WITH" + LOOKUP + """
SELECT line_no, country_code, lat, lon,
       line_no = max(line_no) OVER (PARTITION BY country_code) AS is_current
FROM lookup"""

COUNTRY_LOOKUP_CONFLICTS_SQL = "WITH" + LOOKUP + """
SELECT country_code, count(*) AS lines, count(DISTINCT (lat, lon)) AS locations,
       arg_max(lat, line_no) AS lat, arg_max(lon, line_no) AS lon
FROM lookup GROUP BY country_code HAVING count(*) >= 2"""

PUBLISH_SNAPSHOTS_SQL = "WITH" + CLICKS + "," + LOOKUP + """,
batches AS (SELECT DISTINCT batch_id FROM click_records),
known AS (SELECT DISTINCT lat, lon FROM lookup),
per_batch AS (SELECT batch_id, lat, lon, count(*) AS h
              FROM clicks JOIN cur USING (country_code) GROUP BY batch_id, lat, lon),
grid AS (SELECT batch_id, lat, lon, coalesce(h, 0) AS h
         FROM batches CROSS JOIN known LEFT JOIN per_batch USING (batch_id, lat, lon))
SELECT batch_id, lat, lon,
       CAST(sum(h) OVER (PARTITION BY lat, lon ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hits
FROM grid"""

READ_TOPIC_STREAM_SQL = """
SELECT topic, "partition", "offset", arrived_at, key, value FROM click_records"""

TOPIC_DELIVERY_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeats,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM click_records GROUP BY topic, "partition"
"""

# Valid clicks of distinct records, each as it first landed.
SINGLE_CLICKS = """
once AS (
  SELECT * FROM click_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY batch_id) = 1),
parts AS (
  SELECT topic, "partition", "offset", arrived_at, string_split(rtrim(""" + TEXT + """, ','), ',') AS f FROM once),
single AS (
  SELECT topic, "partition", "offset", arrived_at, f[3] AS user_id, f[4] AS country_code FROM parts WHERE len(f) = 5)"""

CLICK_SESSIONS_SQL = "WITH" + SINGLE_CLICKS + """,
marked AS (
  SELECT *, coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM single WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY arrived_at) AS visit FROM marked)
SELECT user_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS clicks
FROM numbered GROUP BY user_id, visit"""

LOCATION_FLOWS_SQL = "WITH" + SINGLE_CLICKS + "," + LOOKUP + """,
steps AS (
  SELECT user_id, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon, lat, lon
  FROM single JOIN cur USING (country_code)
  WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, topic, "partition", "offset"))
SELECT from_lat, from_lon, lat AS to_lat, lon AS to_lon, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps WHERE from_lat IS NOT NULL AND (from_lat, from_lon) != (lat, lon) GROUP BY ALL"""

# The number of users online can only rise at a click or, seen from within an hour, at its start.
PEAK_ONLINE_USERS_SQL = "WITH" + SINGLE_CLICKS + """,
moments AS (
  SELECT arrived_at AS moment FROM single UNION SELECT date_trunc('hour', arrived_at) + INTERVAL 1 HOUR FROM single),
counts AS (
  SELECT moment, count(DISTINCT user_id) AS users
  FROM moments JOIN single ON arrived_at <= moment AND arrived_at > moment - INTERVAL 5 MINUTE GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, max(users) AS peak_users, arg_min(moment, (-users, moment)) AS peak_at
FROM counts GROUP BY hour_start"""
