"""DuckDB reference SQL for the landed-posts jobs, used by the tests.

Each constant states, over views named like the tables, what the job of
the same name returns.  Text lists of tokens follow the same rules as the
jobs: LF read as a space, split at every space, trailing empties dropped.
"""

WIRE_TIME_RE = ("(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                "[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9] [+-][0-9][0-9][0-9][0-9] [0-9][0-9][0-9][0-9]")
WIRE_FORMAT = "%a %b %d %H:%M:%S %z %Y"


def wire_ts(col: str) -> str:
    """UTC instant of a wire-form time string, null unless it has that form."""
    return (f"CASE WHEN regexp_full_match({col}, '{WIRE_TIME_RE}') "
            f"THEN timezone('UTC', try_strptime({col}, '{WIRE_FORMAT}')) END")


def java_tokens(col: str) -> str:
    """Tokens of a text: LF as space, split at spaces, trailing empties dropped."""
    t = f"replace({col}, chr(10), ' ')"
    return (f"(CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({t}, ' '), ' ') END)")


STOP_CTE = """stop AS (
  SELECT DISTINCT lower(w) AS word
  FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS w
        FROM word_lists WHERE list_name = 'stop') s
  WHERE w <> '')"""
DROP_CTE = STOP_CTE + """, drop_list AS (
  SELECT word FROM stop
  UNION SELECT lower(line) FROM word_lists WHERE list_name = 'noise')"""
TAGS_CTE = """tags AS (SELECT DISTINCT series, lower(tag) AS tag FROM tracked_tags)"""
TIMED_CTE = f"""timed AS (
  SELECT *, {wire_ts('created_at')} AS ts FROM tweets)"""
POSTS_CTE = TIMED_CTE + """, posts AS (
  SELECT * FROM timed WHERE text IS NOT NULL AND ts IS NOT NULL)"""
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: str) -> str:
    return f"translate({col}, '{ASCII_UPPER}', '{ASCII_LOWER}')"


TOPIC_MATCH = (f"regexp_matches({ascii_lower('replace(p.text, chr(10), chr(32))')}, "
               f"{ascii_lower('t.pattern')})")

WORD_COUNTS_SQL = f"""WITH {STOP_CTE}, toks AS (
  SELECT unnest({java_tokens('text')}) AS token FROM tweets WHERE text IS NOT NULL)
SELECT token AS word, count(*) AS n FROM toks
WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY 1"""

WORDS_WITH_FIRST_HOUR_SQL = f"""WITH {STOP_CTE}, {POSTS_CTE}, toks AS (
  SELECT strftime(ts, '%Y%m%d%H') AS hk, unnest({java_tokens('text')}) AS token FROM posts)
SELECT token AS word, count(*) AS n, min(hk) AS first_hour_key FROM toks
WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY 1"""

TWEETS_HOURLY_TAG_COUNTS_SQL = f"""WITH {TAGS_CTE}, {POSTS_CTE}, toks AS (
  SELECT ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM posts)
SELECT g.series, strftime(k.ts, '%Y%m%d%H') AS hour_key, 3600 AS bin_seconds, count(*) AS n
FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""

TAG_COUNTS_BY_SPELLING_SQL = f"""WITH {TAGS_CTE}, {POSTS_CTE}, toks AS (
  SELECT ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM posts)
SELECT g.series, strftime(k.ts, '%Y%m%d%H') AS hour_key, k.token AS spelling, count(*) AS n
FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL"""


def _top_words(group_expr: str, group_name: str, source: str, drop: str = "stop",
               cte: str = STOP_CTE, where: str = "TRUE") -> str:
    return f"""WITH {cte}, {POSTS_CTE}, toks AS (
  SELECT {group_expr} AS {group_name}, unnest({java_tokens('text')}) AS token
  FROM {source} WHERE {where}),
counts AS (
  SELECT {group_name}, token AS word, count(*) AS n FROM toks
  WHERE lower(token) NOT IN (SELECT word FROM {drop}) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {group_name} ORDER BY n DESC, word ASC) AS rank
  FROM counts)
SELECT {group_name}, rank, word, n FROM ranked WHERE rank <= 10"""


TOP_WORDS_PER_DAY_SQL = _top_words("CAST(ts AS DATE)", "day", "posts")
NIGHT_TOP_WORDS_PER_DAY_SQL = _top_words("CAST(ts AS DATE)", "day", "posts", drop="drop_list",
                                         cte=DROP_CTE, where="hour(ts) < 5")
TOP_WORDS_PER_LANG_SQL = _top_words("lang", "lang", "tweets", where="text IS NOT NULL")

EVENT_TIME_TOP_WORDS_SQL = f"""WITH {STOP_CTE}, {POSTS_CTE}, starts AS (
  SELECT text, epoch(ts) AS e, floor(epoch(ts) / 7200) * 7200 AS s0 FROM posts),
wins AS (
  SELECT text, unnest(CASE WHEN e - s0 < 3600 THEN [s0 - 7200, s0] ELSE [s0] END) AS s FROM starts),
toks AS (SELECT s, unnest({java_tokens('text')}) AS token FROM wins),
counts AS (
  SELECT s, token AS word, count(*) AS n FROM toks
  WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, word ASC) AS rank FROM counts)
SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((s + 10800) * 1000000 AS BIGINT)) AS window_end, rank, word, n
FROM ranked WHERE rank <= 10"""

HOURLY_POST_VOLUME_SQL = f"""WITH {POSTS_CTE}
SELECT strftime(ts, '%Y%m%d%H') AS hour_key, count(*) AS posts, count(DISTINCT user_id) AS authors,
       sum(len({java_tokens('text')})) AS tokens
FROM posts GROUP BY 1"""

ARRIVAL_LATENESS_SQL = f"""WITH {TIMED_CTE}, d AS (
  SELECT ts, epoch_us(ingested_at) - epoch_us(ts) AS delay_us FROM timed WHERE ts IS NOT NULL)
SELECT strftime(ts, '%Y%m%d%H') AS hour_key, count(*) AS posts,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_posts,
       max(CAST(floor(delay_us / 1000000.0) AS BIGINT)) AS max_delay_s
FROM d GROUP BY 1"""

ANY_HASHTAG_COUNTS_SQL = f"""WITH {STOP_CTE}, {POSTS_CTE}, toks AS (
  SELECT ts, unnest({java_tokens('text')}) AS token FROM posts)
SELECT strftime(ts, '%Y%m%d%H') AS hour_key, token AS hashtag, count(*) AS n FROM toks
WHERE starts_with(token, '#') AND lower(token) NOT IN (SELECT word FROM stop) GROUP BY ALL"""

PARSE_CREATED_AT_SQL = f"""WITH d AS (SELECT DISTINCT tweet_id, created_at AS created_raw FROM tweets),
p AS (SELECT *, {wire_ts('created_raw')} AS created_at FROM d)
SELECT tweet_id, created_raw, created_at, strftime(created_at, '%Y%m%d%H') AS hour_key,
       CAST(hour(created_at) AS INTEGER) AS hour_of_day FROM p"""

NIGHT_POSTS_SQL = f"""WITH {TIMED_CTE}
SELECT tweet_id, ts AS created_at, user_id, text FROM timed
WHERE ts IS NOT NULL AND hour(ts) < 5"""

POST_TOKENS_SQL = f"""WITH t AS (
  SELECT tweet_id, timezone('UTC', ingested_at) AS ingested_at, {java_tokens('text')} AS toks
  FROM tweets WHERE text IS NOT NULL)
SELECT tweet_id, ingested_at, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
       unnest(toks) AS token FROM t"""

CONTENT_TOKENS_SQL = f"""WITH {STOP_CTE}, t AS ({POST_TOKENS_SQL})
SELECT * FROM t WHERE lower(token) NOT IN (SELECT word FROM stop)"""

DESCRIBE_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT tweet_id, timezone('UTC', ingested_at) AS ingested_at,
       user_name || ' says at ' || strftime(ts, '%-d %b %Y %H:%M:%S GMT') || ' the following: '
       || replace(text, chr(10), ' ') AS line
FROM posts WHERE user_name IS NOT NULL"""

TRACKED_TAG_OCCURRENCES_SQL = f"""WITH {TAGS_CTE}, {POSTS_CTE}, t AS (
  SELECT tweet_id, ts, {java_tokens('text')} AS toks FROM posts),
k AS (SELECT tweet_id, ts, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
             unnest(toks) AS token FROM t)
SELECT g.series, k.tweet_id, k.pos, k.token, strftime(k.ts, '%Y%m%d%H') AS hour_key
FROM k JOIN tags g ON lower(k.token) = g.tag"""

TOPIC_POSTS_SQL = f"""SELECT t.topic, p.tweet_id, timezone('UTC', p.ingested_at) AS ingested_at
FROM tweets p JOIN topics t ON {TOPIC_MATCH}
WHERE p.text IS NOT NULL"""

TOPIC_HOURLY_POST_COUNTS_SQL = f"""WITH {POSTS_CTE}
SELECT t.topic, strftime(p.ts, '%Y%m%d%H') AS hour_key, count(*) AS posts,
       count(DISTINCT p.user_id) AS authors
FROM posts p JOIN topics t ON {TOPIC_MATCH} GROUP BY ALL"""

TOPIC_TOP_WORDS_OVERALL_SQL = f"""WITH {STOP_CTE}, {POSTS_CTE}, tp AS (
  SELECT t.topic, p.ts, p.text FROM posts p JOIN topics t ON {TOPIC_MATCH}),
toks AS (SELECT topic, strftime(ts, '%Y%m%d%H') AS hk, unnest({java_tokens('text')}) AS token FROM tp),
counts AS (
  SELECT topic, token AS word, count(*) AS n, min(hk) AS hour_key FROM toks
  WHERE lower(token) NOT IN (SELECT word FROM stop) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, word ASC) AS rank FROM counts)
SELECT topic, rank, word, n, hour_key FROM ranked WHERE rank <= 10"""

APPROX_TOP_WORDS_SQL = f"""WITH c AS ({WORD_COUNTS_SQL})
SELECT word, n AS est FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)"""

LOAD_WORD_LISTS_SQL = """SELECT DISTINCT list_name, lower(w) AS word
FROM (SELECT list_name, unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS w
      FROM word_lists WHERE list_name = 'stop') s WHERE w <> ''
UNION
SELECT DISTINCT list_name, lower(line) AS word FROM word_lists WHERE list_name = 'noise'"""

NIGHT_DROP_WORDS_SQL = f"""WITH {DROP_CTE}
SELECT DISTINCT word FROM drop_list"""

DISTINCT_POSTS_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at, text) AS k,
         count(*) OVER (PARTITION BY tweet_id) AS deliveries,
         min(ingested_at) OVER (PARTITION BY tweet_id) AS first_at
  FROM tweets)
SELECT tweet_id, created_at, text, user_id, user_name, lang,
       timezone('UTC', first_at) AS first_ingested_at, deliveries
FROM r WHERE k = 1"""

HOURLY_TOP_AUTHOR_SHARE_SQL = f"""WITH {TIMED_CTE}, a AS (
  SELECT strftime(ts, '%Y%m%d%H') AS hour_key, user_id, count(*) AS n
  FROM timed WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_key ORDER BY n DESC, user_id ASC) AS k,
             sum(n) OVER (PARTITION BY hour_key) AS posts FROM a)
SELECT hour_key, posts, user_id AS top_user_id, n AS top_user_posts, n / posts AS top_share
FROM r WHERE k = 1"""
