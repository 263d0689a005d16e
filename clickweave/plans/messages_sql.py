"""DuckDB SQL stating what the message-log, cell and purchase jobs return,
written from the rules rather than from the Spark code, over views named
after the tables. Tests compare the jobs with these statements."""

MESSAGE_TEXT_ROWS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset" FROM messages
"""

TOPIC_ROW_COUNTS_SQL = """
SELECT topic, count(*) AS rows FROM messages GROUP BY topic
"""

# Course-page clicks with a compact time.
COURSE_CLICKS_SQL = r"""
WITH fields AS (
  SELECT string_split(decode(value), chr(9)) AS f FROM messages WHERE topic = 'course_clicks'
), typed AS (
  SELECT f[1] AS ip, f[5] AS referer,
         try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status_code,
         string_split(f[3], ' ')[2] AS path
  FROM fields WHERE len(f) >= 5
), course AS (
  SELECT *, regexp_extract(string_split(path, '/')[3], '^(.*)\.', 1) AS id_text,
         contains(string_split(path, '/')[3], '.') AS has_dot
  FROM typed WHERE ts IS NOT NULL AND status_code IS NOT NULL AND starts_with(path, '/class')
), ided AS (
  SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS course_id
  FROM course WHERE has_dot
)
SELECT ip, strftime(ts, '%Y%m%d%H%M%S') AS time, course_id, status_code, referer
FROM ided WHERE course_id IS NOT NULL AND course_id <> 0
"""

DAILY_COURSE_CLICKS_SQL = f"""
WITH clicks AS ({COURSE_CLICKS_SQL})
SELECT substr(time, 1, 8) || '_' || CAST(course_id AS VARCHAR) AS day_course, count(*) AS click_count
FROM clicks GROUP BY 1
"""

COURSE_CLICK_LOOKUP_SQL = f"""
WITH clicks AS ({COURSE_CLICKS_SQL}),
days AS (SELECT DISTINCT substr(time, 1, 8) AS day FROM clicks),
courses AS (SELECT DISTINCT course_id FROM clicks),
counts AS (SELECT substr(time, 1, 8) AS day, course_id, count(*) AS n FROM clicks GROUP BY 1, 2)
SELECT d.day, c.course_id, coalesce(n, 0) AS click_count
FROM days d CROSS JOIN courses c LEFT JOIN counts k ON k.day = d.day AND k.course_id = c.course_id
"""

ROUTED_CLICKS_SQL = r"""
WITH fields AS (
  SELECT string_split(decode(value), chr(9)) AS f FROM messages WHERE topic = 'course_clicks'
), typed AS (
  SELECT f, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status_code
  FROM fields WHERE len(f) >= 5
)
SELECT CASE status_code WHEN 200 THEN 'people1' WHEN 404 THEN 'people2' ELSE 'people3' END AS route,
       f[1] AS ip, f[2] AS time, f[3] AS request, status_code, f[5] AS referer
FROM typed WHERE status_code IN (200, 404, 500)
"""

# Page-view beacons as hour, user and site.
PAGEVIEWS_SQL = r"""
WITH fields AS (
  SELECT string_split(decode(value), '|~|') AS f FROM messages WHERE topic = 'pageviews'
), parts AS (
  SELECT f[1] AS f0, regexp_split_to_array(f[3], '[=|&]') AS q FROM fields WHERE len(f) >= 3
)
SELECT replace(substr(f0, 1, 13), 'T', '-') AS hour, q[2] AS user_id, q[4] AS site_id
FROM parts WHERE length(f0) >= 13 AND len(q) >= 4
"""

HOURLY_PAGEVIEWS_SQL = f"""
WITH views AS ({PAGEVIEWS_SQL}) SELECT hour, count(*) AS pv FROM views GROUP BY hour
"""

SITE_HOURLY_PAGEVIEWS_SQL = f"""
WITH views AS ({PAGEVIEWS_SQL}) SELECT site_id, hour, count(*) AS pv FROM views GROUP BY site_id, hour
"""

DAILY_VISITORS_SQL = f"""
WITH views AS ({PAGEVIEWS_SQL})
SELECT substr(hour, 1, 10) AS day, count(DISTINCT user_id) AS visitors FROM views GROUP BY 1
"""

DAILY_VISITORS_APPROX_SQL = f"""
WITH views AS ({PAGEVIEWS_SQL})
SELECT substr(hour, 1, 10) AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_visitors FROM views GROUP BY 1
"""

TRAFFIC_COUNTERS_SQL = f"""
WITH views AS ({PAGEVIEWS_SQL})
SELECT 'pv_' || hour AS metric_key, count(*) AS n FROM views GROUP BY hour
UNION ALL
SELECT 'site_pv_' || site_id || '_' || hour, count(*) FROM views GROUP BY site_id, hour
UNION ALL
SELECT 'uv_' || substr(hour, 1, 10), count(DISTINCT user_id) FROM views GROUP BY substr(hour, 1, 10)
"""

# name:country:age person lines.
PEOPLE_SQL = r"""
WITH fields AS (
  SELECT string_split(decode(value), ':') AS f FROM messages WHERE topic = 'people'
)
SELECT f[1] AS name, f[2] AS country,
       CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age
FROM fields WHERE len(f) >= 3
"""

PEOPLE_CITY_JOIN_SQL = f"""
WITH people AS ({PEOPLE_SQL})
SELECT name, country, age, city_id FROM people JOIN cities ON country = city
"""

OLDEST_PEOPLE_PER_COUNTRY_SQL = f"""
WITH people AS ({PEOPLE_SQL})
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY age DESC, name) AS INTEGER) AS rank,
       name, age
FROM people WHERE age IS NOT NULL QUALIFY rank <= 3
"""

PUBLISHED_PEOPLE_SQL = f"""
WITH people AS ({PEOPLE_SQL})
SELECT name AS key, CAST(json_object('name', name, 'country', country, 'age', age) AS VARCHAR) AS value,
       'people_docs' AS topic
FROM people WHERE age IS NOT NULL
UNION ALL
SELECT name, CAST(json_object('name', name, 'country', country) AS VARCHAR), 'people_docs'
FROM people WHERE age IS NULL
"""

# Tokens of the word topic: pieces between spaces and commas, empties dropped.
WORD_COUNT_SQL = r"""
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(decode(value), '[ ,]')) AS word FROM messages WHERE topic = 'words'
)
SELECT word, count(*) AS count FROM pieces WHERE word <> '' GROUP BY word
"""

FLAG_WATCHED_WORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL})
SELECT word, count AS occurrences, word IN (SELECT term FROM watch_terms) AS watched FROM counts
"""

OBSERVED_WORD_LINES_SQL = """
SELECT decode(value) AS value FROM messages WHERE topic = 'words'
"""

OFFSET_LEDGER_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS rows
FROM messages GROUP BY topic, "partition"
"""

RESUMED_MESSAGES_SQL = """
WITH saved AS (SELECT DISTINCT topic, "partition", until_offset FROM saved_offsets)
SELECT decode(m.key) AS key, decode(m.value) AS value, m.topic, m."partition", m."offset", m."timestamp"
FROM messages m LEFT JOIN saved s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE s.until_offset IS NULL OR m."offset" >= s.until_offset
"""

# Newest version of every cell.
VISIBLE_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cells GROUP BY row_key, family, qualifier
"""

CELLS_GET_SQL = f"""
WITH visible AS ({VISIBLE_CELLS_SQL}) SELECT * FROM visible WHERE row_key LIKE '%7'
"""

CELLS_DELETE_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cells WHERE NOT (family = 'basic' AND qualifier = 'age')
GROUP BY row_key, family, qualifier
"""

CELLS_SCAN_SQL = f"""
WITH visible AS ({VISIBLE_CELLS_SQL})
SELECT row_key,
       max(CASE WHEN qualifier = 'id' AND regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END) AS id,
       max(CASE WHEN qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN qualifier = 'age' AND regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END) AS age
FROM visible WHERE family = 'basic' AND qualifier IN ('id', 'name', 'age')
GROUP BY row_key
"""

# Typed purchase rows from CSV lines with a repeated header.
PURCHASE_ROWS_SQL = """
WITH fields AS (
  SELECT string_split(value, ',') AS f FROM purchase_log
  WHERE value <> 'transaction_id,customer_id,item_id,amount_paid'
)
SELECT f[1] AS transaction_id, f[2] AS customer_id, f[3] AS item_id, TRY_CAST(f[4] AS DOUBLE) AS amount_paid
FROM fields WHERE len(f) >= 4
"""

CUSTOMER_SPEND_SQL = f"""
WITH sales AS ({PURCHASE_ROWS_SQL})
SELECT customer_id, count(*) AS purchases, sum(amount_paid) AS amount_total FROM sales GROUP BY customer_id
"""

# Species index of valid training lines: most frequent first, ties by name.
FLOWER_LABEL_INDEX_SQL = r"""
WITH fields AS (SELECT string_split(value, ',') AS f FROM flower_train),
valid AS (
  SELECT f[5] AS species FROM fields
  WHERE len(f) >= 5 AND f[5] <> '' AND TRY_CAST(f[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL
    AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[4] AS DOUBLE) IS NOT NULL
), counts AS (SELECT species, count(*) AS rows FROM valid GROUP BY species)
SELECT species, CAST(row_number() OVER (ORDER BY rows DESC, species) - 1 AS INTEGER) AS label_index, rows
FROM counts
"""

# City metric lines left-joined to the city dimension; id 0 reads as null.
CITY_METRICS_ENRICHED_SQL = r"""
WITH fields AS (
  SELECT string_split(decode(value), ',') AS f FROM messages WHERE topic = 'city_metrics'
), typed AS (
  SELECT f[1] AS city,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS five,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS four,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS three,
         TRY_CAST(f[5] AS DOUBLE) AS two, TRY_CAST(f[6] AS DOUBLE) AS one
  FROM fields WHERE len(f) >= 6
)
SELECT t.city, CASE WHEN c.city_id = 0 THEN NULL ELSE c.city_id END AS city_id, five, four, three, two, one
FROM typed t LEFT JOIN cities c ON t.city = c.city
WHERE five IS NOT NULL AND four IS NOT NULL AND three IS NOT NULL AND two IS NOT NULL AND one IS NOT NULL
"""

# First '{' through the first '}' after it, for gateway log lines.
DEVICE_LOG_JSON_SQL = r"""
SELECT regexp_extract(decode(value), '\{[^}]*\}') AS json FROM messages
WHERE topic = 'device_log' AND regexp_extract(decode(value), '\{[^}]*\}') <> ''
"""

DEVICE_JSON_PATHS_SQL = r"""
WITH valid AS (SELECT id, CASE WHEN json_valid(device) THEN device END AS d FROM devices),
objects AS (SELECT id, CASE WHEN json_type(d) = 'OBJECT' THEN d END AS d FROM valid)
SELECT id, json_extract_string(d, '$.device_type') AS device_type, json_extract_string(d, '$.ip') AS ip,
       json_extract_string(d, '$.cca3') AS cca3
FROM objects
"""

JSON_EVENTS_SQL = r"""
WITH v AS (SELECT decode(value) AS j FROM messages WHERE topic = 'json_events'),
valid AS (SELECT CASE WHEN json_valid(j) THEN j END AS j FROM v),
objects AS (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM valid)
SELECT json_extract_string(j, '$.a') AS a, json_extract_string(j, '$.b') AS b, json_extract_string(j, '$.c') AS c
FROM objects
"""

PEOPLE_GROUP_COUNTS_SQL = r"""
WITH v AS (SELECT decode(value) AS j FROM messages WHERE topic = 'people_json'),
valid AS (SELECT CASE WHEN json_valid(j) THEN j END AS j FROM v),
objects AS (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM valid),
typed AS (
  SELECT json_extract_string(j, '$.name') AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age
  FROM objects
)
SELECT name, age, count(*) AS cnt FROM typed GROUP BY name, age
"""

# Tokens of the word topic with their message position.
WORD_OCCURRENCES_SQL = r"""
WITH lines AS (
  SELECT "timestamp" AS ts, "partition", "offset", regexp_split_to_array(decode(value), '[ ,]') AS pieces
  FROM messages WHERE topic = 'words'
), kept AS (
  SELECT ts, "partition", "offset", list_filter(pieces, lambda p: p <> '') AS words FROM lines
)
SELECT ts, "partition", "offset", CAST(pos AS INTEGER) AS position, words[pos] AS word
FROM kept, range(1, len(words) + 1) AS r(pos)
"""

ROLLING_WORD_TOTALS_SQL = f"""
WITH occ AS ({WORD_OCCURRENCES_SQL})
SELECT "partition", "offset", position, word,
       row_number() OVER (PARTITION BY word ORDER BY ts, "partition", "offset", position) AS total
FROM occ
"""

WINDOWED_WORD_COUNTS_SQL = f"""
WITH occ AS ({WORD_OCCURRENCES_SQL}),
w AS (SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS ws, word FROM occ)
SELECT CAST(timezone('UTC', ws) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', ws + INTERVAL 5 SECOND) AS TIMESTAMP) AS window_end, word, count(*) AS count
FROM w GROUP BY ws, word
"""

WINDOWED_NUMBER_SUMS_SQL = r"""
WITH pieces AS (
  SELECT "timestamp" AS ts, trim(unnest(string_split(decode(value), ','))) AS p FROM messages WHERE topic = 'numbers'
), nums AS (
  SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AS ws, TRY_CAST(p AS BIGINT) AS n
  FROM pieces WHERE regexp_full_match(p, '[+-]?[0-9]+')
)
SELECT CAST(timezone('UTC', ws) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', ws + INTERVAL 5 SECOND) AS TIMESTAMP) AS window_end, CAST(sum(n) AS BIGINT) AS total
FROM nums WHERE n IS NOT NULL GROUP BY ws
"""

# Typed device readings: JSON integers only for the long fields, epoch seconds for the time.
DEVICE_READINGS_SQL = r"""
WITH valid AS (SELECT id, CASE WHEN json_valid(device) THEN device END AS d FROM devices),
objects AS (SELECT id, d FROM valid WHERE json_type(d) = 'OBJECT')
SELECT id,
  CASE WHEN json_type(d, '$.device_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.device_id') AS BIGINT) END AS device_id,
  json_extract_string(d, '$.device_type') AS device_type, json_extract_string(d, '$.ip') AS ip,
  json_extract_string(d, '$.cca3') AS cca3, json_extract_string(d, '$.cn') AS cn,
  CASE WHEN json_type(d, '$.temp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.temp') AS BIGINT) END AS temp,
  CASE WHEN json_type(d, '$.signal') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.signal') AS BIGINT) END AS signal,
  CASE WHEN json_type(d, '$.battery_level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.battery_level') AS BIGINT) END AS battery_level,
  CASE WHEN json_type(d, '$.c02_level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(d, '$.c02_level') AS BIGINT) END AS c02_level,
  CASE WHEN json_type(d, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN CAST(timezone('UTC', to_timestamp(TRY_CAST(json_extract_string(d, '$.timestamp') AS BIGINT))) AS TIMESTAMP) END AS "timestamp"
FROM objects
"""

DEVICE_ALERTS_SQL = f"""
WITH readings AS ({DEVICE_READINGS_SQL}) SELECT * FROM readings WHERE temp > 10 AND signal > 15
"""

DEVICE_RATIO_RANKING_SQL = f"""
WITH alerts AS ({DEVICE_ALERTS_SQL})
SELECT c02_level, round(CAST(c02_level AS DOUBLE) / temp) AS ratio_c02_temperature FROM alerts
"""

DEVICE_ROWS_TO_JSON_SQL = r"""
SELECT CAST(CASE WHEN device IS NULL THEN json_object('id', id) ELSE json_object('id', id, 'device', device) END AS VARCHAR) AS json
FROM devices
"""

# Person JSON documents with their message time and offset.
PERSON_DOCUMENTS_SQL = r"""
WITH v AS (SELECT decode(value) AS j, "timestamp" AS ts, "offset" AS off FROM messages WHERE topic = 'people_json'),
valid AS (SELECT CASE WHEN json_valid(j) THEN j END AS j, ts, off FROM v),
objects AS (SELECT j, ts, off FROM valid WHERE json_type(j) = 'OBJECT')
SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
       json_extract_string(j, '$.name') AS name,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.age'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
       json_extract_string(j, '$.country') AS country,
       CASE WHEN json_type(j, '$.version') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.version') AS BIGINT) END AS version,
       ts, off
FROM objects
"""

PEOPLE_JSON_DOCUMENTS_SQL = f"""
WITH docs AS ({PERSON_DOCUMENTS_SQL}) SELECT id, name, age, country, version FROM docs
"""

PEOPLE_LATEST_VERSIONS_SQL = f"""
WITH docs AS ({PERSON_DOCUMENTS_SQL})
SELECT id, name, age, country, version FROM docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version IS NOT NULL DESC, version DESC, ts DESC, off DESC) = 1
"""

PEOPLE_DOCUMENTS_BY_NAME_SQL = f"""
WITH latest AS ({PEOPLE_LATEST_VERSIONS_SQL}) SELECT * FROM latest WHERE name = 'Ardent Blade'
"""

SEARCH_PEOPLE_DOCUMENTS_SQL = f"""
WITH latest AS ({PEOPLE_LATEST_VERSIONS_SQL})
SELECT id, name, country FROM latest
WHERE coalesce(list_contains(regexp_split_to_array(lower(name), '[^\\p{{L}}\\p{{Nd}}]+'), 'blade'), false)
   OR coalesce(list_contains(regexp_split_to_array(lower(country), '[^\\p{{L}}\\p{{Nd}}]+'), 'blade'), false)
"""

PEOPLE_JSON_NAME_LOOKUP_SQL = r"""
WITH v AS (SELECT decode(value) AS j FROM messages WHERE topic = 'people_json'),
valid AS (SELECT CASE WHEN json_valid(j) THEN j END AS j FROM v),
objects AS (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM valid)
SELECT coalesce(json_extract_string(j, '$.name'), '') AS name FROM objects
"""

ROUTED_PEOPLE_SQL = r"""
WITH v AS (SELECT decode(value) AS j FROM messages WHERE topic = 'people_json'),
valid AS (SELECT j, CASE WHEN json_valid(j) THEN j END AS vj FROM v),
objects AS (SELECT j, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS oj FROM valid),
named AS (SELECT j, CASE WHEN json_type(oj, '$.name') = 'VARCHAR' THEN json_extract_string(oj, '$.name') END AS name FROM objects)
SELECT CASE name WHEN 'Ardent Blade' THEN 'blades' ELSE 'wardens' END AS route, j AS value
FROM named WHERE name IN ('Ardent Blade', 'Troll Warden')
"""

CELLS_PUT_SQL = f"""
WITH docs AS ({PERSON_DOCUMENTS_SQL}), keyed AS (SELECT * FROM docs WHERE id IS NOT NULL)
SELECT CAST(id AS VARCHAR) AS row_key, 'basic' AS family, 'name' AS qualifier, name AS value, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS version
FROM keyed WHERE name IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'basic', 'age', CAST(age AS VARCHAR), CAST(floor(epoch_us(ts) / 1000) AS BIGINT) FROM keyed WHERE age IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'basic', 'country', country, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) FROM keyed WHERE country IS NOT NULL
"""

# One row per sensor of each data-centre snapshot.
SENSOR_ROWS_SQL = r"""
WITH valid AS (SELECT CASE WHEN json_valid(doc) THEN doc END AS d FROM sensor_docs),
objects AS (SELECT d FROM valid WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.source') = 'OBJECT'),
entries AS (SELECT d, unnest(json_keys(d, '$.source')) AS k FROM objects),
sensors AS (SELECT json_extract_string(d, '$.dc_id') AS dc_id, k, json_extract(d, '$.source."' || k || '"') AS e FROM entries)
SELECT dc_id, k AS device_type, json_extract_string(e, '$.ip') AS ip,
  CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS device_id,
  CASE WHEN json_type(e, '$.c02_level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.c02_level') AS BIGINT) END AS c02_level,
  CASE WHEN json_type(e, '$.temp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.temp') AS BIGINT) END AS temp,
  CASE WHEN json_type(e, '$.geo.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.geo.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_type(e, '$.geo.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.geo.long') AS DOUBLE) END AS lon
FROM sensors
"""

# The city dimension, unchanged by its trip through a relational table.
CITIES_ROUND_TRIP_SQL = """
SELECT city, city_id FROM cities
"""

# Messages their topic's parser rejects, with the first failing rule as the reason.
REJECTED_MESSAGES_SQL = r"""
WITH m AS (SELECT topic, "partition", "offset", decode(value) AS value FROM messages),
clicks AS (
  SELECT *, string_split(value, chr(9)) AS f FROM m WHERE topic = 'course_clicks'
), clicks2 AS (
  SELECT *, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status,
         try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts, string_split(f[3], ' ')[2] AS path FROM clicks
), clicks3 AS (
  SELECT *, string_split(path, '/')[3] AS seg FROM clicks2
), clicks4 AS (
  SELECT *, regexp_extract(seg, '^(.*)\.', 1) AS id_text FROM clicks3
), click_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL OR len(f) < 5 THEN 'fewer than 5 fields'
         WHEN status IS NULL THEN 'status not an integer'
         WHEN ts IS NULL THEN 'unreadable time'
         WHEN NOT coalesce(starts_with(path, '/class'), false) THEN 'not a course page'
         WHEN NOT coalesce(contains(seg, '.'), false) THEN 'course segment has no dot'
         WHEN NOT coalesce(regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS INTEGER) IS NOT NULL, false)
              THEN 'course id not an integer'
         WHEN TRY_CAST(id_text AS INTEGER) = 0 THEN 'course id 0' END AS error
  FROM clicks4
), views AS (
  SELECT *, string_split(value, '|~|') AS f FROM m WHERE topic = 'pageviews'
), view_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL OR len(f) < 3 THEN 'fewer than 3 fields'
         WHEN length(f[1]) < 13 THEN 'time shorter than 13 characters'
         WHEN len(regexp_split_to_array(f[3], '[=|&]')) < 4 THEN 'fewer than 4 parameter parts' END AS error
  FROM views
), people_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL OR len(string_split(value, ':')) < 3 THEN 'fewer than 3 fields' END AS error
  FROM m WHERE topic = 'people'
), json_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN NOT coalesce(json_valid(value), false) THEN 'not a complete JSON object'
         WHEN json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT' THEN 'not a complete JSON object' END AS error
  FROM m WHERE topic = 'people_json'
), metrics AS (
  SELECT *, string_split(value, ',') AS f FROM m WHERE topic = 'city_metrics'
), metric_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL OR len(f) < 6 THEN 'fewer than 6 fields'
         WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false) THEN 'five is not an integer'
         WHEN NOT coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false) THEN 'four is not an integer'
         WHEN NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false) THEN 'three is not an integer'
         WHEN TRY_CAST(f[5] AS DOUBLE) IS NULL THEN 'two is not a number'
         WHEN TRY_CAST(f[6] AS DOUBLE) IS NULL THEN 'one is not a number' END AS error
  FROM metrics
), readings AS (
  SELECT *, string_split(value, ',') AS f FROM m WHERE topic = 'flower_readings'
), reading_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL OR len(f) < 4 THEN 'fewer than 4 fields'
         WHEN TRY_CAST(f[1] AS DOUBLE) IS NULL THEN 'c1 is not a number'
         WHEN TRY_CAST(f[2] AS DOUBLE) IS NULL THEN 'c2 is not a number'
         WHEN TRY_CAST(f[3] AS DOUBLE) IS NULL THEN 'c3 is not a number'
         WHEN TRY_CAST(f[4] AS DOUBLE) IS NULL THEN 'c4 is not a number' END AS error
  FROM readings
), log_errors AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN coalesce(regexp_extract(value, '\{[^}]*\}'), '') = '' THEN 'no JSON object in the line' END AS error
  FROM m WHERE topic = 'device_log'
), all_errors AS (
  SELECT * FROM click_errors UNION ALL SELECT * FROM view_errors UNION ALL SELECT * FROM people_errors
  UNION ALL SELECT * FROM json_errors UNION ALL SELECT * FROM metric_errors UNION ALL SELECT * FROM reading_errors
  UNION ALL SELECT * FROM log_errors
)
SELECT topic, "partition", "offset", value, error FROM all_errors WHERE error IS NOT NULL
"""
