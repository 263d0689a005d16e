"""DuckDB SQL stating what the access-log jobs return, written from the
rules rather than from the Spark code, over views named after the tables.
Tests compare the jobs with these statements."""

# Good lines of the access log as clean rows, with the city of the covering
# range that has the largest ip_start.
CLEAN_ACCESS_ROWS_SQL = r"""
WITH lines AS (
  SELECT row_number() OVER () AS line_no, value, string_split(value, ' ') AS tok FROM access_log
), fields AS (
  SELECT line_no, tok[1] AS ip, tok[10] AS traffic_text, replace(tok[12], '"', '') AS url,
         len(tok) AS n_tok,
         try_strptime(replace(replace(tok[4] || ' ' || tok[5], '[', ''), ']', ''),
                      '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(traffic_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(traffic_text AS BIGINT) END AS traffic,
            string_split(rtrim(substr(url, 30), '/'), '/') AS parts
  FROM fields
  WHERE n_tok >= 12 AND ts IS NOT NULL
), good AS (
  SELECT line_no, url, ip, traffic,
         CASE WHEN len(parts) >= 2 THEN parts[1] ELSE '' END AS cms_type,
         CASE WHEN len(parts) < 2 THEN 0
              WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS cms_id,
         strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS time,
         strftime(timezone('UTC', ts), '%Y%m%d') AS day
  FROM typed
  WHERE traffic IS NOT NULL AND starts_with(url, 'http://www.coursehub.example/')
), numbered AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)),
                              lambda a, b: a * 256 + b) END AS ipn
  FROM good WHERE cms_id IS NOT NULL
)
SELECT url, cms_type, cms_id, traffic, ip,
       arg_max(r.city, r.ip_start) AS city, time, day
FROM numbered n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
GROUP BY line_no, url, cms_type, cms_id, traffic, ip, time, day
"""

# Tab-separated records of lines with at least 12 tokens and a real time.
FORMATTED_ACCESS_ROWS_SQL = r"""
WITH fields AS (
  SELECT string_split(value, ' ') AS tok FROM access_log
), timed AS (
  SELECT tok, try_strptime(replace(replace(tok[4] || ' ' || tok[5], '[', ''), ']', ''),
                           '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM fields WHERE len(tok) >= 12
)
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS time, replace(tok[12], '"', '') AS url,
       tok[10] AS traffic, tok[1] AS ip
FROM timed WHERE ts IS NOT NULL
"""

# Lines the cleaning rules reject, with the first failing rule as the reason.
ACCESS_BAD_LINES_SQL = r"""
WITH fields AS (
  SELECT value, string_split(value, ' ') AS tok FROM access_log
), checked AS (
  SELECT value, len(tok) >= 12 AS enough,
         try_strptime(replace(replace(tok[4] || ' ' || tok[5], '[', ''), ']', ''),
                      '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AS real_time,
         regexp_full_match(tok[10], '[+-]?[0-9]+') AND TRY_CAST(tok[10] AS BIGINT) IS NOT NULL AS int_traffic,
         starts_with(replace(tok[12], '"', ''), 'http://www.coursehub.example/') AS on_site,
         string_split(rtrim(substr(replace(tok[12], '"', ''), 30), '/'), '/') AS parts
  FROM fields
), reasons AS (
  SELECT value,
         CASE WHEN NOT enough THEN 'too few tokens'
              WHEN NOT real_time THEN 'unreal time'
              WHEN NOT coalesce(int_traffic, false) THEN 'traffic not an integer'
              WHEN NOT coalesce(on_site, false) THEN 'not a page of the site'
              WHEN len(parts) >= 2 AND NOT coalesce(regexp_full_match(parts[2], '[+-]?[0-9]+')
                   AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL, false) THEN 'content id not an integer'
         END AS error
  FROM checked
)
SELECT value, error FROM reasons WHERE error IS NOT NULL
"""

DAILY_CITY_VIDEO_VIEWS_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL})
SELECT day, city, cms_id, count(*) AS times FROM clean WHERE cms_type = 'video'
GROUP BY day, city, cms_id
"""

DAILY_CITY_TOP_VIDEOS_SQL = f"""
WITH views AS ({DAILY_CITY_VIDEO_VIEWS_SQL})
SELECT day, city, cms_id, times,
       CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
FROM views QUALIFY times_rank <= 3
"""

DAILY_VIDEO_VIEWS_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL})
SELECT day, cms_id, count(*) AS times FROM clean WHERE cms_type = 'video' GROUP BY day, cms_id
"""

DAILY_VIDEO_TRAFFIC_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL})
SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM clean WHERE cms_type = 'video'
GROUP BY day, cms_id
"""

DAILY_CONTENT_VIEWS_BY_TYPE_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL})
SELECT day, cms_type, count(*) AS views, count(DISTINCT cms_id) AS contents,
       CAST(sum(traffic) AS BIGINT) AS traffics
FROM clean GROUP BY day, cms_type
"""

# Every distinct first token of a non-empty line with its city.
LOCATED_IPS_SQL = r"""
WITH ips AS (
  SELECT DISTINCT string_split(value, ' ')[1] AS ip FROM access_log WHERE value <> ''
), numbered AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
              THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)),
                               lambda a, b: a * 256 + b) END AS ipn
  FROM ips
)
SELECT ip, arg_max(r.city, r.ip_start) AS city
FROM numbered n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
GROUP BY ip
"""

DAILY_VIDEO_DISTINCT_IPS_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL})
SELECT day, cms_id, CAST(count(DISTINCT ip) AS DOUBLE) AS approx_ips FROM clean WHERE cms_type = 'video'
GROUP BY day, cms_id
"""

# The three reports of every day as one table.
DAILY_REPORTS_SQL = f"""
SELECT 'views' AS report, day, CAST(NULL AS VARCHAR) AS city, cms_id, times AS value, CAST(NULL AS INTEGER) AS value_rank
FROM ({DAILY_VIDEO_VIEWS_SQL})
UNION ALL SELECT 'traffic', day, NULL, cms_id, traffics, NULL FROM ({DAILY_VIDEO_TRAFFIC_SQL})
UNION ALL SELECT 'city_top', day, city, cms_id, times, times_rank FROM ({DAILY_CITY_TOP_VIDEOS_SQL})
"""

# The three reports of 2026-03-15 as one table.
DAILY_REPORTS_20260315_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_ROWS_SQL}),
per_city AS (
  SELECT city, cms_id, count(*) AS times, sum(traffic) AS traffics
  FROM clean WHERE cms_type = 'video' AND day = '20260315' GROUP BY city, cms_id
), ranked AS (
  SELECT city, cms_id, times,
         CAST(row_number() OVER (PARTITION BY city ORDER BY times DESC, cms_id) AS INTEGER) AS value_rank
  FROM per_city
)
SELECT 'views' AS report, '20260315' AS day, CAST(NULL AS VARCHAR) AS city, cms_id,
       CAST(sum(times) AS BIGINT) AS value, CAST(NULL AS INTEGER) AS value_rank
FROM per_city GROUP BY cms_id
UNION ALL
SELECT 'traffic', '20260315', NULL, cms_id, CAST(sum(traffics) AS BIGINT), NULL FROM per_city GROUP BY cms_id
UNION ALL
SELECT 'city_top', '20260315', city, cms_id, times, value_rank FROM ranked WHERE value_rank <= 3
"""
