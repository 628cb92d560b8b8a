"""DuckDB reference SQL for the raw-archive jobs, used by the tests.

Lines are numbered by file then line number; a post is a line that, minus
a leading byte-order mark and trailing CR, is a JSON object with a string
text and a wire-form created_at (and, for landing, an integer id).
"""

from burstscope.plans.posts_sql import (
    DROP_CTE, STOP_CTE, TAGS_CTE, ascii_lower, java_tokens, wire_ts)

NUMBERED_CTE = """numbered AS (
  SELECT file, line_no, value, row_number() OVER (ORDER BY file, line_no) AS ordinal
  FROM tweet_lines)"""

DECODED_CTE = NUMBERED_CTE + """, cleaned AS (
  SELECT *, regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '\\r+$', '') AS v
  FROM numbered), parsed AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT'
              AND regexp_matches(v, '^\\s*\\{') AND regexp_matches(v, '\\}\\s*$') END, false) AS is_obj
  FROM cleaned), typed AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(v, '$.text') = 'VARCHAR' THEN
      replace(replace(replace(json_extract_string(v, '$.text'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
    END AS text,
    CASE WHEN is_obj AND json_type(v, '$.created_at') = 'VARCHAR'
         THEN json_extract_string(v, '$.created_at') END AS created_raw,
    CASE WHEN is_obj AND json_type(v, '$.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS post_id,
    coalesce(CASE WHEN is_obj THEN list_contains(json_keys(v), 'delete') END, false) AS is_delete
  FROM parsed), decoded AS (
  SELECT *, """ + wire_ts("created_raw") + """ AS ts,
         regexp_full_match(v, '[ \\t\\n\\r\\f\\v]*') AS is_blank
  FROM typed), posts AS (
  SELECT *, ordinal // 1000 AS batch_id, ordinal // 300 AS night_batch
  FROM decoded WHERE NOT is_blank AND is_obj AND text IS NOT NULL AND ts IS NOT NULL)"""

HOURLY_TAG_COUNTS_SQL = f"""WITH {TAGS_CTE}, {DECODED_CTE}, toks AS (
  SELECT ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM posts)
SELECT g.series, strftime(k.ts, '%Y%m%d%H') AS hour_key, 3600 AS bin_seconds, count(*) AS n
FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""

COUNT_SERIES_LINES_SQL = f"""SELECT hour_key || ', 3600,' || CAST(n AS VARCHAR) || ',' || series AS line
FROM ({HOURLY_TAG_COUNTS_SQL}) h"""

PER_BATCH_HOUR_COUNTS_SQL = f"""WITH {TAGS_CTE}, {DECODED_CTE}, toks AS (
  SELECT batch_id, ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM posts)
SELECT k.batch_id, g.series, strftime(k.ts, '%Y%m%d%H') AS hour_key, count(*) AS n
FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""

ASSIGN_COUNT_BATCHES_SQL = f"""WITH {NUMBERED_CTE}
SELECT file, line_no, ordinal, ordinal // 1000 AS batch_id FROM numbered"""

SLIDING_WORD_COUNTS_SQL = f"""WITH {DROP_CTE}, {DECODED_CTE}, night AS (
  SELECT night_batch AS b, text FROM posts WHERE hour(ts) < 5),
toks AS (SELECT b, unnest({java_tokens('text')}) AS token FROM night),
kept AS (SELECT b, token FROM toks WHERE lower(token) NOT IN (SELECT word FROM drop_list)),
win AS (SELECT unnest(range(b // 2 + 1, (b + 3) // 2 + 1)) AS window_id, token FROM kept)
SELECT window_id, token AS word, count(*) AS n FROM win GROUP BY ALL"""

NIGHT_TRENDING_WORDS_SQL = f"""WITH c AS ({SLIDING_WORD_COUNTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT window_id, rank, word, n FROM ranked WHERE rank <= 10"""

TOP_WORDS_LINES_SQL = f"""SELECT window_id, rank, '(' || CAST(n AS VARCHAR) || ',' || word || ')' AS line
FROM ({NIGHT_TRENDING_WORDS_SQL}) t"""

TOPIC_MATCH = (f"regexp_matches({ascii_lower('replace(p.text, chr(10), chr(32))')}, "
               f"{ascii_lower('t.pattern')})")

TOPIC_TOP_WORDS_SQL = f"""WITH {STOP_CTE}, {DECODED_CTE}, tp AS (
  SELECT t.topic, p.batch_id, p.ts, p.text FROM posts p JOIN topics t ON {TOPIC_MATCH}),
toks AS (SELECT topic, batch_id, strftime(ts, '%Y%m%d%H') AS hk,
                unnest({java_tokens('text')}) AS token FROM tp),
counts AS (
  SELECT topic, batch_id, token AS word, count(*) AS n, min(hk) AS hour_key FROM toks
  WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, batch_id ORDER BY n DESC, word ASC) AS rank
           FROM counts)
SELECT topic, batch_id, rank, word, n, hour_key FROM ranked WHERE rank <= 10"""

TOPIC_WORDS_LINES_SQL = f"""SELECT topic, batch_id, rank,
       CAST(n AS VARCHAR) || ',  ' || word || ',  ' || hour_key AS line
FROM ({TOPIC_TOP_WORDS_SQL}) t"""

DECODE_POSTS_SQL = f"""WITH {DECODED_CTE}
SELECT file, line_no, post_id, ts AS created_at, text,
       TRY_CAST(json_extract_string(v, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(v, '$.user.name') AS user_name,
       json_extract_string(v, '$.user.screen_name') AS screen_name,
       json_extract_string(v, '$.lang') AS lang
FROM decoded
WHERE NOT is_blank AND is_obj AND NOT is_delete AND post_id IS NOT NULL AND text IS NOT NULL
  AND created_raw IS NOT NULL AND ts IS NOT NULL"""

REJECT_BAD_LINES_SQL = f"""WITH {DECODED_CTE}, r AS (
  SELECT file, line_no, value,
    CASE WHEN is_blank THEN 'blank'
         WHEN NOT is_obj THEN 'malformed'
         WHEN is_delete THEN 'delete'
         WHEN post_id IS NULL OR text IS NULL OR created_raw IS NULL THEN 'missing_field'
         WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM decoded)
SELECT file, line_no, reason, value FROM r WHERE reason IS NOT NULL"""

READ_LISTED_ARCHIVES_SQL = """WITH counts AS (
  SELECT file, count(*) AS n FROM tweet_lines GROUP BY 1),
rep AS (
  SELECT m.file, m.list_order, coalesce(c.n, 0) AS n_lines FROM archive_manifest m
  LEFT JOIN counts c USING (file)),
o AS (
  SELECT *, coalesce(sum(n_lines) OVER (ORDER BY list_order, file
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM rep)
SELECT file, list_order, n_lines > 0 AS present, n_lines,
       CASE WHEN n_lines > 0 THEN before + 1 END AS first_ordinal FROM o"""
