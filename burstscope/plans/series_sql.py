"""DuckDB reference SQL for the count-series and burst jobs, used by the tests.

The least-cost split is found by brute force: every distinct count of a
series is tried as the threshold and the one of least squared error wins
(ties to the larger threshold).
"""

from burstscope.plans.archive_sql import DECODED_CTE
from burstscope.plans.posts_sql import POSTS_CTE, STOP_CTE, TAGS_CTE, java_tokens, wire_ts


def zero_filled(hourly: str) -> str:
    """CTEs ending in ``bins(series, bin, ts, hour_key, n)`` from ``hourly(series, ts, n)``."""
    return f"""hourly AS ({hourly}),
bounds AS (SELECT series, min(ts) AS lo, max(ts) AS hi FROM hourly GROUP BY 1),
grid AS (SELECT series, lo, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM bounds),
bins AS (
  SELECT g.series, CAST((epoch(g.ts) - epoch(g.lo)) / 3600 AS BIGINT) AS bin, g.ts,
         strftime(g.ts, '%Y%m%d%H') AS hour_key, coalesce(h.n, 0) AS n
  FROM grid g LEFT JOIN hourly h USING (series, ts))"""


SPLIT_CTES = """cand AS (SELECT DISTINCT series, n AS t FROM bins),
sides AS (
  SELECT c.series, c.t,
         count(*) FILTER (WHERE b.n < c.t) AS lc, avg(b.n) FILTER (WHERE b.n < c.t) AS lm,
         count(*) FILTER (WHERE b.n >= c.t) AS hc, avg(b.n) FILTER (WHERE b.n >= c.t) AS hm
  FROM cand c JOIN bins b USING (series) GROUP BY ALL HAVING count(*) FILTER (WHERE b.n < c.t) > 0),
costs AS (
  SELECT s.series, s.t, s.lc, s.lm, s.hc, s.hm,
         sum(CASE WHEN b.n < s.t THEN (b.n - s.lm) ^ 2 ELSE (b.n - s.hm) ^ 2 END) AS cost
  FROM sides s JOIN bins b USING (series) GROUP BY ALL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY round(cost, 6), t DESC) AS r FROM costs)
  WHERE r = 1),
split AS (
  SELECT series, t AS threshold, lm AS low_mean, hm AS high_mean, hc AS high_bins, lc AS low_bins, cost
  FROM best
  UNION ALL
  SELECT series, NULL, avg(n), NULL, 0, count(*), 0.0 FROM bins
  GROUP BY series HAVING count(DISTINCT n) = 1),
labelled AS (
  SELECT b.*, CASE WHEN s.threshold IS NOT NULL AND b.n >= s.threshold THEN 1 ELSE 0 END AS cluster
  FROM bins b JOIN split s USING (series))"""

REPORT_HOURLY = """SELECT series, strptime(hour_key, '%Y%m%d%H') AS ts, sum(n) AS n
  FROM count_reports GROUP BY ALL"""
REPORT_CTES = zero_filled(REPORT_HOURLY) + ",\n" + SPLIT_CTES

REBIN_COUNTS_SQL = f"""WITH {zero_filled(REPORT_HOURLY)}
SELECT series, bin, hour_key, ts AS hour_start, 3600 AS bin_seconds, n FROM bins"""

OPTIMAL_COUNT_SPLIT_SQL = f"""WITH {REPORT_CTES}
SELECT series, threshold, low_mean, high_mean, high_bins, cost FROM split"""

CLUSTER_COUNT_SERIES_SQL = f"""WITH {REPORT_CTES}
SELECT series, bin, hour_key, n, cluster FROM labelled"""

FLAG_BURSTS_SQL = f"""WITH {REPORT_CTES}
SELECT series, bin, hour_key, n, cluster = 1 AS burst FROM labelled"""

PREVIEW_PREDICTIONS_SQL = f"""WITH {REPORT_CTES}
SELECT series, CAST(bin AS DOUBLE) AS label, CAST(n AS DOUBLE) AS count, cluster
FROM labelled WHERE bin < 20"""

CLUSTER_CENTERS_SQL = f"""WITH {REPORT_CTES}
SELECT l.series, l.cluster, avg(l.n) AS center, count(*) AS size, s.cost
FROM labelled l JOIN split s USING (series) GROUP BY l.series, l.cluster, s.cost"""

SPLIT_SILHOUETTE_SQL = f"""WITH {REPORT_CTES},
pairs AS (
  SELECT a.series, a.bin, a.cluster,
         sum(abs(a.n - b.n)) FILTER (WHERE a.cluster = b.cluster AND a.bin <> b.bin) AS own_sum,
         count(*) FILTER (WHERE a.cluster = b.cluster AND a.bin <> b.bin) AS own_cnt,
         avg(abs(a.n - b.n)) FILTER (WHERE a.cluster <> b.cluster) AS b_val
  FROM labelled a JOIN labelled b USING (series) GROUP BY ALL),
s AS (
  SELECT series,
         CASE WHEN own_cnt = 0 THEN 0.0
              WHEN own_sum / own_cnt = 0 AND b_val = 0 THEN 0.0
              ELSE (b_val - own_sum / own_cnt) / greatest(own_sum / own_cnt, b_val) END AS s
  FROM pairs)
SELECT p.series, CASE WHEN max(sp.threshold) IS NOT NULL THEN avg(p.s) END AS silhouette
FROM s p JOIN split sp USING (series) GROUP BY p.series"""

TWEET_HOURLY = f"""WITH {TAGS_CTE}, {POSTS_CTE}, toks AS (
    SELECT date_trunc('hour', ts) AS ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token
    FROM posts)
  SELECT g.series, k.ts, count(*) AS n FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""
TWEET_CTES = zero_filled(TWEET_HOURLY) + ",\n" + SPLIT_CTES

TAG_SERIES_BINS_SQL = f"""WITH {zero_filled(TWEET_HOURLY)}
SELECT series, bin, hour_key, n FROM bins"""

DETECT_TAG_BURSTS_SQL = f"""WITH {TWEET_CTES}
SELECT series, hour_key, n, cluster = 1 AS burst FROM labelled"""

ARCHIVE_HOURLY = f"""WITH {TAGS_CTE}, {DECODED_CTE}, toks AS (
    SELECT date_trunc('hour', ts) AS ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token
    FROM posts)
  SELECT g.series, k.ts, count(*) AS n FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""

ARCHIVE_BURST_REPORT_SQL = f"""WITH {zero_filled(ARCHIVE_HOURLY)},
{SPLIT_CTES}
SELECT series, hour_key, n, cluster = 1 AS burst FROM labelled"""

BURST_TOP_WORDS_SQL = f"""WITH {TWEET_CTES}, {STOP_CTE}, hot AS (
  SELECT series, ts FROM labelled WHERE cluster = 1),
p AS (
  SELECT * FROM (SELECT text, {wire_ts('created_at')} AS ts FROM tweets) x
  WHERE text IS NOT NULL AND ts IS NOT NULL),
toks AS (
  SELECT h.series, unnest({java_tokens('p.text')}) AS token
  FROM p JOIN hot h ON date_trunc('hour', p.ts) = h.ts),
counts AS (
  SELECT series, token AS word, count(*) AS n FROM toks
  WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY n DESC, word ASC) AS rank FROM counts)
SELECT series, rank, word, n FROM ranked WHERE rank <= 10"""

BURST_AUTHORS_SQL = f"""WITH {TWEET_CTES}, {TAGS_CTE}, hot AS (
  SELECT series, ts FROM labelled WHERE cluster = 1),
p AS (
  SELECT * FROM (SELECT text, user_id, {wire_ts('created_at')} AS ts FROM tweets) x
  WHERE text IS NOT NULL AND ts IS NOT NULL),
toks AS (SELECT user_id, date_trunc('hour', ts) AS ts,
                unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM p),
occ AS (SELECT g.series, k.user_id FROM toks k JOIN tags g ON lower(k.token) = g.tag
        JOIN hot h ON h.series = g.series AND h.ts = k.ts),
per AS (SELECT series, user_id, count(*) AS occurrences FROM occ GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY occurrences DESC, user_id) AS rank,
         sum(occurrences) OVER (PARTITION BY series) AS total FROM per)
SELECT series, rank, user_id, occurrences, occurrences / total AS share FROM ranked WHERE rank <= 10"""

BURST_POSTS_SQL = f"""WITH {TWEET_CTES}, {TAGS_CTE}, hot AS (
  SELECT series, ts FROM labelled WHERE cluster = 1),
p AS (
  SELECT *, row_number() OVER () AS rid FROM (
    SELECT tweet_id, timezone('UTC', ingested_at) AS ingested_at, user_id, text,
           {wire_ts('created_at')} AS ts FROM tweets) x
  WHERE text IS NOT NULL AND ts IS NOT NULL),
toks AS (SELECT rid, date_trunc('hour', ts) AS hts,
                unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM p),
hits AS (
  SELECT DISTINCT g.series, k.rid FROM toks k JOIN tags g ON lower(k.token) = g.tag
  JOIN hot h ON h.series = g.series AND h.ts = k.hts)
SELECT h.series, p.tweet_id, p.ingested_at, strftime(p.ts, '%Y%m%d%H') AS hour_key, p.user_id, p.text
FROM hits h JOIN p USING (rid)"""

BURST_EPISODES_SQL = f"""WITH {TWEET_CTES}, hot AS (
  SELECT series, bin, ts, n, bin - row_number() OVER (PARTITION BY series ORDER BY bin) AS island
  FROM labelled WHERE cluster = 1),
runs AS (
  SELECT series, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hours, max(n) AS peak_n,
         sum(n) AS total_n FROM hot GROUP BY series, island)
SELECT series, row_number() OVER (PARTITION BY series ORDER BY first_ts) AS episode,
       strftime(first_ts, '%Y%m%d%H') AS start_hour_key, strftime(last_ts, '%Y%m%d%H') AS end_hour_key,
       hours, peak_n, total_n FROM runs"""
