"""Reference SQL of the graph-wide analyses, for DuckDB over the raw graph tables.

Each constant states in plain SQL what one analysis returns; the tests compare the Spark
results with it. Recursive chains use a recursive CTE bounded by the number of links.
"""

from __future__ import annotations

from echoscope.operators.detector_sql import parsed_time_sql, time_status_sql, valid_time_sql

LOAD_ACCOUNTS_SQL = f"""
SELECT *, CASE WHEN {time_status_sql('created_at')} = 'ok' THEN {parsed_time_sql('created_at')} END AS created_ts,
       {time_status_sql('created_at')} AS created_status
FROM accounts
"""

LOAD_POSTS_SQL = f"""
WITH typed AS (
  SELECT post_id, account_id, created_at, is_retweet, reply_count, retweet_count, favorite_count,
         timezone('UTC', ingested_at) AS ingested_at,
         CASE WHEN {time_status_sql('created_at')} = 'ok' THEN {parsed_time_sql('created_at')} END AS created_ts,
         {time_status_sql('created_at')} AS created_status
  FROM posts
)
SELECT *, CASE WHEN created_ts IS NOT NULL THEN strftime(created_ts, '%Y-%m-%dT%H:%M:%SZ') END AS created_text,
       CAST(created_ts AS DATE) AS created_day
FROM typed
"""

_ARCS = """
WITH links AS (SELECT DISTINCT retweet_id, original_id FROM post_retweets),
arcs AS (
  SELECT r.account_id AS src, o.account_id AS dst, count(*) AS weight
  FROM links l JOIN posts r ON r.post_id = l.retweet_id JOIN posts o ON o.post_id = l.original_id
  WHERE r.account_id IS NOT NULL AND o.account_id IS NOT NULL AND r.account_id <> o.account_id
  GROUP BY 1, 2
),
nodes AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
"""

ACCOUNT_DEGREE_CENTRALITY_SQL = _ARCS + """
, deg AS (
  SELECT n.id AS account_id,
         (SELECT count(*) FROM arcs a WHERE a.dst = n.id) AS in_degree,
         (SELECT count(*) FROM arcs a WHERE a.src = n.id) AS out_degree
  FROM nodes n
)
SELECT account_id, in_degree, out_degree,
       in_degree / CAST((SELECT count(*) FROM nodes) - 1 AS DOUBLE) AS in_centrality,
       out_degree / CAST((SELECT count(*) FROM nodes) - 1 AS DOUBLE) AS out_centrality
FROM deg
"""

_CASCADE = """
WITH RECURSIVE links AS (SELECT DISTINCT retweet_id, original_id FROM post_retweets),
bound AS (SELECT count(*) AS n FROM links),
walk(start, cur, depth) AS (
  SELECT retweet_id, original_id, 1 FROM links
  UNION ALL
  SELECT w.start, l.original_id, w.depth + 1
  FROM walk w JOIN links l ON l.retweet_id = w.cur, bound
  WHERE w.depth <= bound.n
),
ends AS (
  SELECT start, cur AS root_id, depth FROM walk
  WHERE cur NOT IN (SELECT retweet_id FROM links)
),
roots AS (
  SELECT l.retweet_id, e.root_id, CAST(e.depth AS INTEGER) AS depth,
         coalesce(e.root_id IN (SELECT post_id FROM posts), false) AS root_exists
  FROM (SELECT DISTINCT retweet_id FROM links) l LEFT JOIN ends e ON e.start = l.retweet_id
)
"""

RETWEET_CASCADE_ROOTS_SQL = _CASCADE + "SELECT * FROM roots"

CASCADE_SIZES_SQL = _CASCADE + """
SELECT r.root_id, count(*) AS n_retweets, max(r.depth) AS max_depth,
       count(DISTINCT p.account_id) AS n_accounts,
       (SELECT q.account_id FROM posts q WHERE q.post_id = r.root_id) AS root_account_id
FROM roots r LEFT JOIN posts p ON p.post_id = r.retweet_id
WHERE r.root_id IS NOT NULL GROUP BY r.root_id
"""

KEYWORD_COOCCURRENCE_SQL = """
WITH links AS (
  SELECT DISTINCT post_id, definition_id FROM post_definitions
  WHERE definition_id IN (SELECT definition_id FROM definitions)
),
single AS (SELECT definition_id, count(*) AS n FROM links GROUP BY 1),
pairs AS (
  SELECT a.definition_id AS definition_a, b.definition_id AS definition_b, count(*) AS n_both
  FROM links a JOIN links b ON a.post_id = b.post_id AND a.definition_id < b.definition_id
  GROUP BY 1, 2
)
SELECT p.definition_a, p.definition_b, p.n_both, sa.n AS n_a, sb.n AS n_b,
       p.n_both / CAST(sa.n + sb.n - p.n_both AS DOUBLE) AS jaccard
FROM pairs p JOIN single sa ON sa.definition_id = p.definition_a JOIN single sb ON sb.definition_id = p.definition_b
"""

DAILY_TOP_RETWEETED_SQL = f"""
WITH counts AS (
  SELECT CAST({valid_time_sql('p.created_at')} AS DATE) AS day, l.original_id, count(*) AS n_retweets
  FROM (SELECT DISTINCT retweet_id, original_id FROM post_retweets) l
  JOIN posts p ON p.post_id = l.retweet_id
  WHERE {valid_time_sql('p.created_at')} IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_retweets DESC, original_id) AS INTEGER) AS rank,
         original_id, n_retweets
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

_STATUS_A = time_status_sql("a.created_at")
_STATUS_P = time_status_sql("p.created_at")

VALIDATE_GRAPH_SQL = f"""
SELECT 'accounts' AS table_name, c.check_name, c.bad_rows, (SELECT count(*) FROM accounts) AS total_rows
FROM (
  SELECT 'created_sentinel' AS check_name, count(*) FILTER (WHERE {_STATUS_A} = 'sentinel') AS bad_rows FROM accounts a
  UNION ALL SELECT 'created_missing', count(*) FILTER (WHERE {_STATUS_A} = 'missing') FROM accounts a
  UNION ALL SELECT 'created_malformed', count(*) FILTER (WHERE {_STATUS_A} = 'malformed') FROM accounts a
  UNION ALL SELECT 'blacklist_null', count(*) FILTER (WHERE is_blacklisted IS NULL) FROM accounts a
  UNION ALL SELECT 'platform_variant', count(*) FILTER (WHERE account_type <> 'Twitter'
                   AND lower(trim(account_type)) = 'twitter') FROM accounts a
) c
UNION ALL
SELECT 'posts', c.check_name, c.bad_rows, (SELECT count(*) FROM posts)
FROM (
  SELECT 'created_sentinel' AS check_name, count(*) FILTER (WHERE {_STATUS_P} = 'sentinel') AS bad_rows FROM posts p
  UNION ALL SELECT 'created_missing', count(*) FILTER (WHERE {_STATUS_P} = 'missing') FROM posts p
  UNION ALL SELECT 'created_malformed', count(*) FILTER (WHERE {_STATUS_P} = 'malformed') FROM posts p
  UNION ALL SELECT 'flag_null', count(*) FILTER (WHERE is_retweet IS NULL) FROM posts p
  UNION ALL SELECT 'author_missing', count(*) FILTER (WHERE account_id IS NULL
                   OR account_id NOT IN (SELECT account_id FROM accounts)) FROM posts p
) c
UNION ALL
SELECT 'post_definitions', c.check_name, c.bad_rows, (SELECT count(*) FROM post_definitions)
FROM (
  SELECT 'repeated' AS check_name,
         (SELECT count(*) FROM post_definitions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM post_definitions)) AS bad_rows
  UNION ALL SELECT 'definition_missing', count(*) FILTER (WHERE definition_id NOT IN (SELECT definition_id FROM definitions)) FROM post_definitions
  UNION ALL SELECT 'post_missing', count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM posts)) FROM post_definitions
) c
UNION ALL
SELECT 'post_retweets', c.check_name, c.bad_rows, (SELECT count(*) FROM post_retweets)
FROM (
  SELECT 'repeated' AS check_name,
         (SELECT count(*) FROM post_retweets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM post_retweets)) AS bad_rows
  UNION ALL SELECT 'retweet_missing', count(*) FILTER (WHERE retweet_id NOT IN (SELECT post_id FROM posts)) FROM post_retweets
  UNION ALL SELECT 'original_missing', count(*) FILTER (WHERE original_id NOT IN (SELECT post_id FROM posts)) FROM post_retweets
) c
"""

QUARANTINE_BAD_POSTS_SQL = f"""
SELECT post_id, account_id, created_at, is_retweet, reply_count, retweet_count, favorite_count,
       timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN account_id IS NULL THEN 'missing_author'
            WHEN {time_status_sql('created_at')} <> 'ok' THEN 'bad_time'
            WHEN is_retweet IS NULL THEN 'missing_flag' END AS reason
FROM posts
WHERE account_id IS NULL OR {time_status_sql('created_at')} <> 'ok' OR is_retweet IS NULL
"""

NAMESAKE_ACCOUNTS_SQL = """
WITH keyed AS (
  SELECT lower(regexp_replace(user_name, '^\\s+|\\s+$', '', 'g')) AS name_key, account_id, user_name
  FROM accounts
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY name_key) AS group_size FROM keyed
  WHERE name_key IS NOT NULL AND name_key <> ''
)
SELECT * FROM sized WHERE group_size >= 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH timed AS (
  SELECT {valid_time_sql('created_at')} AS ts, timezone('UTC', ingested_at) AS ing FROM posts
), lagged AS (
  SELECT CAST(ts AS DATE) AS day, epoch_us(ing) - epoch_us(ts) AS lag FROM timed WHERE ts IS NOT NULL
)
SELECT day, count(*) AS n_posts, count(*) FILTER (WHERE lag > 48 * 3600000000) AS n_late,
       count(*) FILTER (WHERE lag < 0) AS n_early, CAST(floor(max(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM lagged GROUP BY day
"""

KEYWORD_DAILY_VOLUME_SQL = f"""
WITH p AS (
  SELECT post_id, account_id, is_retweet, {valid_time_sql('created_at')} AS ts FROM posts
  WHERE is_retweet IS NOT NULL
), rows AS (
  SELECT l.definition_id, CAST(p.ts AS DATE) AS day, p.post_id, p.account_id, p.is_retweet
  FROM (SELECT DISTINCT post_id, definition_id FROM post_definitions) l JOIN p USING (post_id)
  WHERE p.ts IS NOT NULL
)
SELECT r.definition_id, r.day, d.value, d.definition_type, count(*) AS n_posts,
       count(*) FILTER (WHERE NOT is_retweet) AS n_originals, count(*) FILTER (WHERE is_retweet) AS n_retweets,
       count(DISTINCT account_id) AS n_authors
FROM rows r JOIN definitions d USING (definition_id)
GROUP BY r.definition_id, r.day, d.value, d.definition_type
"""

UPSERT_POST_COUNTERS_SQL = """
WITH obs AS (SELECT post_id, timezone('UTC', observed_at) AS observed_at, reply_count, retweet_count, favorite_count
             FROM post_counters),
latest AS (
  SELECT post_id,
         arg_max(reply_count, observed_at) FILTER (WHERE reply_count IS NOT NULL) AS reply_count,
         arg_max(retweet_count, observed_at) FILTER (WHERE retweet_count IS NOT NULL) AS retweet_count,
         arg_max(favorite_count, observed_at) FILTER (WHERE favorite_count IS NOT NULL) AS favorite_count,
         max(observed_at) AS counters_as_of
  FROM obs GROUP BY post_id
)
SELECT p.post_id, p.account_id, p.created_at, p.is_retweet,
       coalesce(l.reply_count, p.reply_count) AS reply_count,
       coalesce(l.retweet_count, p.retweet_count) AS retweet_count,
       coalesce(l.favorite_count, p.favorite_count) AS favorite_count,
       timezone('UTC', p.ingested_at) AS ingested_at, l.counters_as_of
FROM posts p LEFT JOIN latest l USING (post_id)
"""

_PROFILE_LATEST = """
WITH caps AS (SELECT * REPLACE (timezone('UTC', captured_at) AS captured_at) FROM account_updates),
latest AS (
  SELECT account_id,
         arg_max(user_name, captured_at) FILTER (WHERE user_name IS NOT NULL) AS user_name,
         arg_max(location, captured_at) FILTER (WHERE location IS NOT NULL) AS location,
         arg_max(follower_count, captured_at) FILTER (WHERE follower_count IS NOT NULL) AS follower_count,
         arg_max(following_count, captured_at) FILTER (WHERE following_count IS NOT NULL) AS following_count,
         arg_max(statuses_count, captured_at) FILTER (WHERE statuses_count IS NOT NULL) AS statuses_count,
         arg_max(likes_given, captured_at) FILTER (WHERE likes_given IS NOT NULL) AS likes_given,
         arg_max(listed_count, captured_at) FILTER (WHERE listed_count IS NOT NULL) AS listed_count,
         arg_max(verified, captured_at) FILTER (WHERE verified IS NOT NULL) AS verified,
         arg_max(is_blacklisted, captured_at) FILTER (WHERE is_blacklisted IS NOT NULL) AS is_blacklisted,
         max(captured_at) AS profile_as_of
  FROM caps GROUP BY account_id
)
"""

UPSERT_ACCOUNT_PROFILES_SQL = _PROFILE_LATEST + """
SELECT coalesce(a.account_id, l.account_id) AS account_id,
       coalesce(l.user_name, a.user_name) AS user_name, a.country,
       coalesce(l.location, a.location) AS location,
       coalesce(l.statuses_count, a.statuses_count) AS statuses_count,
       coalesce(l.follower_count, a.follower_count) AS follower_count,
       coalesce(l.following_count, a.following_count) AS following_count,
       coalesce(l.likes_given, a.likes_given) AS likes_given,
       coalesce(l.listed_count, a.listed_count) AS listed_count,
       coalesce(l.verified, a.verified) AS verified, a.created_at, a.image_url,
       coalesce(l.is_blacklisted, a.is_blacklisted) AS is_blacklisted, a.account_type,
       a.account_id IS NULL AS is_new, l.profile_as_of
FROM accounts a FULL OUTER JOIN latest l ON a.account_id = l.account_id
"""

FOLLOWER_GROWTH_SQL = """
WITH c AS (SELECT account_id, timezone('UTC', captured_at) AS captured_at, follower_count
           FROM account_updates WHERE follower_count IS NOT NULL)
SELECT account_id, min(captured_at) AS first_at, max(captured_at) AS last_at,
       arg_min(follower_count, captured_at) AS first_followers, arg_max(follower_count, captured_at) AS last_followers,
       arg_max(follower_count, captured_at) - arg_min(follower_count, captured_at) AS growth,
       count(DISTINCT captured_at) AS n_captures
FROM c GROUP BY account_id
"""

COUNTER_VELOCITY_SQL = """
WITH c AS (SELECT post_id, timezone('UTC', observed_at) AS observed_at, retweet_count
           FROM post_counters WHERE retweet_count IS NOT NULL),
s AS (
  SELECT post_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
         arg_min(retweet_count, observed_at) AS first_retweets, arg_max(retweet_count, observed_at) AS last_retweets
  FROM c GROUP BY post_id
)
SELECT *, (last_retweets - first_retweets) / ((epoch_us(last_at) - epoch_us(first_at)) / 3600000000.0) AS per_hour
FROM s WHERE last_at > first_at
"""

LATEST_COUNTERS_SQL = """
WITH obs AS (SELECT DISTINCT post_id, timezone('UTC', observed_at) AS observed_at, reply_count, retweet_count,
                    favorite_count FROM post_counters)
SELECT post_id,
       arg_max(reply_count, observed_at) FILTER (WHERE reply_count IS NOT NULL) AS reply_count,
       arg_max(retweet_count, observed_at) FILTER (WHERE retweet_count IS NOT NULL) AS retweet_count,
       arg_max(favorite_count, observed_at) FILTER (WHERE favorite_count IS NOT NULL) AS favorite_count,
       max(observed_at) AS last_observed_at, count(DISTINCT observed_at) AS n_observations
FROM obs GROUP BY post_id
"""

KEYWORD_HOURLY_COUNTS_SQL = f"""
WITH p AS (
  SELECT post_id, is_retweet, {valid_time_sql('created_at')} AS ts, timezone('UTC', ingested_at) AS ing FROM posts
), counted AS (
  SELECT * FROM p WHERE ts IS NOT NULL AND epoch_us(ing) - epoch_us(ts) <= 48 * 3600000000
)
SELECT l.definition_id, date_trunc('hour', c.ts) AS window_start, count(*) AS n_posts,
       count(*) FILTER (WHERE c.is_retweet) AS n_retweets
FROM counted c JOIN (SELECT DISTINCT post_id, definition_id FROM post_definitions) l USING (post_id)
GROUP BY 1, 2
"""

COORDINATED_RETWEETERS_SQL = f"""
WITH p AS (SELECT post_id, account_id, {valid_time_sql('created_at')} AS ts FROM posts WHERE account_id IS NOT NULL),
s AS (SELECT DISTINCT l.original_id, p.account_id, p.ts FROM post_retweets l JOIN p ON p.post_id = l.retweet_id
      WHERE p.ts IS NOT NULL)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(DISTINCT a.original_id) AS n_shared
FROM s a JOIN s b ON a.original_id = b.original_id AND a.account_id < b.account_id
WHERE abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000
GROUP BY 1, 2 HAVING count(DISTINCT a.original_id) >= 2
"""

KEYWORD_BURSTS_SQL = f"""
WITH p AS (SELECT post_id, date_trunc('hour', {valid_time_sql('created_at')}) AS hour_start FROM posts),
c AS (
  SELECT d.definition_id, p.hour_start, d.value, count(DISTINCT p.post_id) AS n_posts
  FROM p JOIN post_definitions l USING (post_id) JOIN definitions d USING (definition_id)
  WHERE p.hour_start IS NOT NULL GROUP BY ALL
), b AS (
  SELECT c.*, c.hour_start >= (SELECT min(hour_start) FROM p) + INTERVAL 168 HOUR AS full_week,
         coalesce(sum(n_posts) OVER w, 0) / 168 AS mean, coalesce(sum(n_posts * n_posts) OVER w, 0) / 168 AS mean_square
  FROM c WINDOW w AS (PARTITION BY definition_id ORDER BY hour_start
                      RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
), s AS (
  SELECT *, sqrt(greatest(mean_square - mean * mean, 0)) AS spread FROM b
)
SELECT definition_id, hour_start, value, n_posts, CASE WHEN full_week THEN mean END AS mean_posts,
       CASE WHEN full_week THEN spread END AS deviation,
       full_week AND n_posts > mean + 3 * greatest(spread, 1) AS is_burst
FROM s
"""
