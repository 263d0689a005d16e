"""DuckDB statements that state what the jobs on visitors, traffic, backlogs and
alert episodes return, over views named after the tables."""

from clickweave.plans.access_sql import CLEAN_ACCESS_ROWS_SQL
from clickweave.plans.messages_sql import COURSE_CLICKS_SQL, DEVICE_READINGS_SQL, PAGEVIEWS_SQL

CITY_TRAFFIC_SQL = f"""
SELECT day, city, cms_type, sum(traffic)::BIGINT AS traffics
FROM ({CLEAN_ACCESS_ROWS_SQL}) GROUP BY day, city, cms_type
"""

CLIENT_SESSIONS_SQL = f"""
WITH hits AS ({CLEAN_ACCESS_ROWS_SQL}),
gaps AS (
  SELECT *, epoch(time::TIMESTAMP) - epoch(lag(time::TIMESTAMP) OVER (PARTITION BY ip ORDER BY time)) AS gap FROM hits),
numbered AS (
  SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY time) AS session FROM gaps)
SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*) AS hits,
  count(DISTINCT CASE WHEN cms_type <> '' OR cms_id <> 0 THEN cms_type || '/' || cms_id END) AS contents,
  sum(traffic)::BIGINT AS traffics
FROM numbered GROUP BY ip, session
"""

CONSUMER_BACKLOG_SQL = """
WITH parts AS (SELECT topic, partition FROM messages UNION SELECT topic, partition FROM saved_offsets),
saved AS (SELECT topic, partition, max(until_offset) AS until_offset FROM saved_offsets GROUP BY ALL)
SELECT topic, partition, any_value(until_offset) AS until_offset, count(DISTINCT m."offset") AS waiting,
  min(m.timestamp) AS oldest_waiting
FROM parts LEFT JOIN saved USING (topic, partition)
LEFT JOIN messages m ON m.topic = parts.topic AND m.partition = parts.partition
  AND (until_offset IS NULL OR m."offset" >= until_offset)
GROUP BY topic, partition
"""

ALERT_EPISODES_SQL = f"""
WITH readings AS (
  SELECT DISTINCT ON (id) id, device_id, timestamp, temp, coalesce(temp > 10 AND signal > 15, false) AS alert
  FROM ({DEVICE_READINGS_SQL}) WHERE device_id IS NOT NULL AND timestamp IS NOT NULL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp, id)
    - row_number() OVER (PARTITION BY device_id, alert ORDER BY timestamp, id) AS run FROM readings)
SELECT device_id, arg_min(id, (timestamp, id)) AS start_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
  count(*) AS readings, max(temp) AS max_temp
FROM runs WHERE alert GROUP BY device_id, run
"""

RELATED_COURSES_SQL = f"""
WITH visits AS (SELECT DISTINCT ip, course_id FROM ({COURSE_CLICKS_SQL})),
sizes AS (SELECT course_id, count(*) AS n FROM visits GROUP BY course_id),
pairs AS (
  SELECT a.course_id, b.course_id AS related_id, count(*) AS shared
  FROM visits a JOIN visits b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY ALL),
scored AS (
  SELECT p.course_id, related_id, shared, shared / (s.n + r.n - shared) AS similarity
  FROM pairs p JOIN sizes s ON s.course_id = p.course_id JOIN sizes r ON r.course_id = p.related_id)
SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_id) AS rank,
  related_id, shared, similarity
FROM scored QUALIFY rank <= 5
"""

SEARCH_TERMS_SQL = f"""
WITH terms AS (
  SELECT lower(regexp_extract(referer, '[?&]q=([^&#]*)', 1)) AS term, course_id FROM ({COURSE_CLICKS_SQL})),
counts AS (SELECT term, course_id, count(*) AS clicks FROM terms WHERE term <> '' GROUP BY ALL)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY term) AS share FROM counts
"""

VISITOR_RETENTION_SQL = f"""
WITH seen AS (
  SELECT DISTINCT user_id, try_cast(left(hour, 10) AS DATE) AS day FROM ({PAGEVIEWS_SQL})
  WHERE regexp_full_match(left(hour, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(left(hour, 10) AS DATE) IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first FROM seen GROUP BY user_id),
sizes AS (SELECT first, count(*) AS n FROM firsts GROUP BY first)
SELECT first::VARCHAR AS first_day, day - first AS days_later, n AS new_visitors, count(*) AS returned, count(*) / n AS retention
FROM seen JOIN firsts USING (user_id) JOIN sizes USING (first) GROUP BY first, day, n
"""

RECOMMENDED_COURSES_SQL = f"""
WITH visits AS (SELECT DISTINCT ip, course_id FROM ({COURSE_CLICKS_SQL})),
own AS (SELECT course_id, count(*) AS n FROM visits GROUP BY course_id),
pairs AS (
  SELECT a.course_id, b.course_id AS other, count(*) AS shared
  FROM visits a JOIN visits b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY ALL),
scores AS (
  SELECT v.ip, p.other AS course_id, sum(p.shared / (x.n + y.n - p.shared)) AS score
  FROM visits v JOIN pairs p USING (course_id) JOIN own x USING (course_id) JOIN own y ON y.course_id = p.other
  GROUP BY v.ip, p.other)
SELECT ip, row_number() OVER (PARTITION BY ip ORDER BY round(score, 9) DESC, course_id)::INTEGER AS rank, course_id, score
FROM scores ANTI JOIN visits USING (ip, course_id) QUALIFY rank <= 5
"""
