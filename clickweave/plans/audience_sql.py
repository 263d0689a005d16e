"""DuckDB statements that state what the jobs on retries, course starts, device alerts,
document versions, visitors' steps and text search return, over views named after the tables."""

from clickweave.plans.messages_sql import COURSE_CLICKS_SQL, DEVICE_READINGS_SQL, PAGEVIEWS_SQL, PERSON_DOCUMENTS_SQL

MESSAGES_ONCE_SQL = """
WITH rows AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM messages)
SELECT topic, partition, "offset", timestamp, decode(key) AS key, decode(value) AS value FROM rows r
WHERE NOT EXISTS (
  SELECT 1 FROM rows e WHERE e.topic = r.topic AND e.key IS NOT DISTINCT FROM r.key AND e.value IS NOT DISTINCT FROM r.value
    AND (e.timestamp, e.partition, e."offset") < (r.timestamp, r.partition, r."offset") AND r.timestamp - e.timestamp <= INTERVAL 60 SECOND)
"""

# Clicks on the way to a course: the list, a course page, or the start of learning.
COURSE_VISITS_SQL = rf"""
SELECT 'view' AS kind, ip, course_id, strptime(time, '%Y%m%d%H%M%S') AS time FROM ({COURSE_CLICKS_SQL})
UNION ALL
SELECT CASE path WHEN '/course/list' THEN 'list' ELSE 'start' END, f[1],
  TRY_CAST(nullif(regexp_extract(path, '^/learn/([0-9]+)$', 1), '') AS INTEGER), try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT string_split(decode(value), chr(9)) AS f, string_split(f[3], ' ')[2] AS path FROM messages WHERE topic = 'course_clicks')
WHERE len(f) >= 5 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(path, '/course/list|/learn/[0-9]+')
"""

COURSE_STARTS_SQL = f"""
WITH visits AS ({COURSE_VISITS_SQL})
SELECT s.ip, s.course_id, strftime(s.time, '%Y%m%d%H%M%S') AS started_at, strftime(max(v.time), '%Y%m%d%H%M%S') AS viewed_at,
  epoch(s.time - max(v.time))::BIGINT AS wait_seconds
FROM (SELECT DISTINCT * FROM visits WHERE kind = 'start') s JOIN visits v ON v.kind = 'view' AND v.ip = s.ip
  AND v.course_id = s.course_id AND v.time BETWEEN s.time - INTERVAL 7 DAY AND s.time
GROUP BY s.ip, s.course_id, s.time
"""

COURSE_FUNNEL_SQL = f"""
WITH visits AS ({COURSE_VISITS_SQL}),
listed AS (SELECT ip, min(time) AS t1 FROM visits WHERE kind = 'list' GROUP BY ip),
viewed AS (SELECT ip, min(time) AS t2 FROM visits JOIN listed USING (ip) WHERE kind = 'view' AND time >= t1 GROUP BY ip),
started AS (SELECT ip, min(time) AS t3 FROM visits JOIN viewed USING (ip) WHERE kind = 'start' AND time >= t2 GROUP BY ip),
counts AS (
  SELECT strftime(t1, '%Y-%m-%d') AS day, count(*) AS a, count(t2) AS b, count(t3) AS c
  FROM listed LEFT JOIN viewed USING (ip) LEFT JOIN started USING (ip) GROUP BY day)
SELECT day, 1 AS step, 'list' AS name, a AS visitors, 1.0 AS share FROM counts
UNION ALL SELECT day, 2, 'course', b, b / a FROM counts
UNION ALL SELECT day, 3, 'learn', c, c / a FROM counts
"""

ALERTS_WITH_LAST_READING_SQL = rf"""
WITH lines AS (
  SELECT DISTINCT partition, "offset", regexp_extract(decode(value), '(?s)\{{.*\}}') AS j FROM messages WHERE topic = 'device_log'),
fields AS (
  SELECT partition, "offset", [CASE WHEN json_type(j, '$.' || k) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.' || k) AS BIGINT) END
    FOR k IN ['device_id', 'temp', 'signal', 'timestamp']] AS v
  FROM lines WHERE json_valid(j) AND json_type(CASE WHEN json_valid(j) THEN j END) = 'OBJECT'),
alerts AS (
  SELECT partition, "offset", v[1] AS device_id, make_timestamp(v[4] * 1000000) AS alerted_at, v[2] AS temp
  FROM fields WHERE v[2] > 10 AND v[3] > 15 AND v[1] IS NOT NULL AND v[4] IS NOT NULL),
readings AS (
  SELECT DISTINCT ON (id) id, device_id, timestamp::TIMESTAMP AS at, temp FROM ({DEVICE_READINGS_SQL})
  WHERE device_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT a.*, r.id AS last_id, r.at AS last_at, r.temp AS last_temp
FROM alerts a LEFT JOIN readings r ON r.device_id = a.device_id AND r.at <= a.alerted_at
QUALIFY row_number() OVER (PARTITION BY a.partition, a."offset" ORDER BY r.at DESC NULLS LAST, r.id DESC) = 1
"""

PEOPLE_HISTORY_SQL = f"""
WITH docs AS ({PERSON_DOCUMENTS_SQL}),
versions AS (
  SELECT id, version, min(ts) AS valid_from, arg_max(struct_pack(name, age, country), (ts, off)) AS d
  FROM docs WHERE id IS NOT NULL AND version IS NOT NULL GROUP BY id, version),
current AS (
  SELECT * FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions g WHERE g.id = v.id AND g.version > v.version AND g.valid_from <= v.valid_from))
SELECT id, version, d.name, d.age, d.country, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to FROM current
"""

COURSE_BUNDLE_PAIRS_SQL = f"""
WITH visits AS (SELECT DISTINCT ip, course_id FROM ({COURSE_CLICKS_SQL}))
SELECT a.course_id || ',' || b.course_id AS courses, 2 AS size, count(*) AS visitors, count(*) / (SELECT count(DISTINCT ip) FROM visits) AS share
FROM visits a JOIN visits b ON a.ip = b.ip AND a.course_id < b.course_id GROUP BY a.course_id, b.course_id HAVING share >= 0.1
"""

ACTIVE_VISITORS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT user_id, TRY_CAST(left(hour, 10) AS DATE) AS day FROM ({PAGEVIEWS_SQL})
  WHERE regexp_full_match(left(hour, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(left(hour, 10) AS DATE) IS NOT NULL)
SELECT d.day::VARCHAR AS day, days, count(DISTINCT user_id)::DOUBLE AS visitors
FROM (SELECT DISTINCT day FROM seen) d CROSS JOIN (SELECT unnest([1, 7, 30]) AS days) s JOIN seen ON seen.day > d.day - days AND seen.day <= d.day
GROUP BY d.day, days
"""

RANKED_CONVERSATIONS_SQL = r"""
WITH tokens AS (
  SELECT conv_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}]+'), lambda t: t <> '')) AS t FROM conversations),
sizes AS (SELECT conv_id, count(t) AS l FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN tokens USING (conv_id) GROUP BY conv_id),
found AS (SELECT conv_id, t, count(*) AS f FROM tokens WHERE t IN ('from', 'this', 'thing') GROUP BY ALL),
known AS (SELECT *, count(*) OVER (PARTITION BY t) AS n, (SELECT count(*) FROM sizes) AS all_n, (SELECT avg(l) FROM sizes) AS a FROM found JOIN sizes USING (conv_id)),
scored AS (
  SELECT conv_id, sum(ln(1 + (all_n - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score FROM known GROUP BY conv_id)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, conv_id) AS rank, conv_id, score FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
