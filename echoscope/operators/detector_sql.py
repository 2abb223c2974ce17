"""Reference SQL of the detector's queries, for DuckDB over the raw graph tables.

Each constant states, in plain SQL over views named like the graph tables, what one query
returns for the default run: keyword ``#lanternfest``, ``as_of`` 2026-12-01T00:00:00Z and one
day. The tests run these with DuckDB and compare the Spark results row by row. Timestamps
are naive UTC values.
"""

from __future__ import annotations

# Accepted layout of raw time text, as in echoscope.functions.times.
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z"


def parsed_time_sql(column: str) -> str:
    """DuckDB expression: the instant of well-formed time text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({column}, '{_TIME_RE}') THEN "
        f"try_strptime(substr({column}, 1, 19), '%Y-%m-%dT%H:%M:%S') + "
        f"to_microseconds(CAST(rpad(regexp_extract({column}, '\\.([0-9]+)Z$', 1), 6, '0') AS BIGINT)) END)"
    )


def time_status_sql(column: str) -> str:
    """DuckDB expression: ok, sentinel, missing or malformed."""
    return (
        f"(CASE WHEN {column} IS NULL OR {column} = '' THEN 'missing' "
        f"WHEN {column} = '0001-01-01T00:00:00Z' THEN 'sentinel' "
        f"WHEN {parsed_time_sql(column)} IS NOT NULL THEN 'ok' ELSE 'malformed' END)"
    )


def valid_time_sql(column: str) -> str:
    """DuckDB expression: the instant of a valid time other than the sentinel, else NULL."""
    return f"(CASE WHEN {column} <> '0001-01-01T00:00:00Z' THEN {parsed_time_sql(column)} END)"


KEYWORD = "#lanternfest"
AS_OF = "TIMESTAMP '2026-12-01 00:00:00'"
START = "TIMESTAMP '2026-11-30 00:00:00'"

PIPELINE_CTES = f"""
WITH eligible AS (
  SELECT account_id, {valid_time_sql('created_at')} AS created_ts, user_name, country, location,
         image_url, verified, statuses_count, follower_count, following_count, likes_given, listed_count
  FROM accounts
  WHERE is_blacklisted = false AND account_type = 'Twitter' AND {valid_time_sql('created_at')} IS NOT NULL
),
timed AS (
  SELECT post_id, account_id, {valid_time_sql('created_at')} AS created_ts, is_retweet,
         reply_count, retweet_count, favorite_count
  FROM posts WHERE is_retweet IS NOT NULL
),
in_window AS (
  SELECT * FROM timed WHERE created_ts >= {START} AND created_ts < {AS_OF}
),
keyword_defs AS (
  SELECT definition_id FROM definitions WHERE value = '{KEYWORD}' AND definition_type = 'Keyword'
),
any_type_defs AS (
  SELECT definition_id FROM definitions WHERE value = '{KEYWORD}'
),
topic_posts AS (
  SELECT w.post_id, l.definition_id, w.account_id, w.created_ts, w.is_retweet, w.reply_count,
         w.retweet_count, w.favorite_count, 1 AS date_filter
  FROM in_window w
  JOIN (SELECT DISTINCT post_id, definition_id FROM post_definitions
        WHERE definition_id IN (SELECT definition_id FROM keyword_defs)) l USING (post_id)
  WHERE w.account_id IN (SELECT account_id FROM eligible)
),
by_kind AS (
  SELECT account_id, is_retweet,
         CAST(sum(reply_count) AS BIGINT) AS reply_sum,
         CASE WHEN is_retweet THEN count(retweet_count) ELSE CAST(sum(retweet_count) AS BIGINT) END AS retweet_value,
         CAST(sum(favorite_count) AS BIGINT) AS favorite_sum,
         count(*) AS n_rows
  FROM topic_posts GROUP BY account_id, is_retweet
),
sides AS (
  SELECT a.account_id,
         coalesce(o.retweet_value, 0) AS retweets_received,
         coalesce(r.retweet_value, 0) AS retweets_made,
         o.account_id IS NOT NULL AS has_o, r.account_id IS NOT NULL AS has_r,
         o.reply_sum AS ro, o.favorite_sum AS lo, r.reply_sum AS rr, r.favorite_sum AS lr
  FROM (SELECT DISTINCT account_id FROM by_kind) a
  LEFT JOIN by_kind o ON o.account_id = a.account_id AND NOT o.is_retweet
  LEFT JOIN by_kind r ON r.account_id = a.account_id AND r.is_retweet
),
engagement AS (
  SELECT e.account_id, e.user_name, e.country, e.location, e.image_url, e.verified,
         coalesce(e.statuses_count, 0) AS statuses_count, coalesce(e.follower_count, 0) AS follower_count,
         coalesce(e.following_count, 0) AS following_count, coalesce(e.likes_given, 0) AS likes_given,
         coalesce(e.listed_count, 0) AS listed_count,
         p.retweets_received, p.retweets_made,
         CASE WHEN p.has_o AND p.has_r AND p.ro IS NOT DISTINCT FROM p.rr AND p.lo IS NOT DISTINCT FROM p.lr
              THEN coalesce(p.lo, 0) ELSE coalesce(p.lo, 0) + coalesce(p.lr, 0) END AS likes_received,
         coalesce(p.lo, 0) + coalesce(p.lr, 0) AS likes_added,
         e.created_ts
  FROM sides p JOIN eligible e USING (account_id)
),
qualifying AS (
  SELECT DISTINCT w.post_id AS original_id, l.definition_id, w.account_id, e.follower_count AS author_followers
  FROM in_window w
  JOIN (SELECT DISTINCT post_id, definition_id FROM post_definitions
        WHERE definition_id IN (SELECT definition_id FROM any_type_defs)) l USING (post_id)
  JOIN eligible e ON e.account_id = w.account_id
  WHERE NOT w.is_retweet
),
edges AS (
  SELECT q.original_id, k.retweet_id, q.definition_id, q.account_id, q.author_followers,
         rp.account_id AS retweeter_id, ra.follower_count AS retweeter_followers
  FROM (SELECT DISTINCT retweet_id, original_id FROM post_retweets) k
  JOIN qualifying q ON q.original_id = k.original_id
  JOIN posts rp ON rp.post_id = k.retweet_id
  JOIN accounts ra ON ra.account_id = rp.account_id
),
post_reach AS (
  SELECT original_id, max(account_id) AS account_id, CAST(sum(retweeter_followers) AS BIGINT) AS audience,
         max(author_followers) AS author_followers,
         max(author_followers) + CAST(sum(retweeter_followers) AS BIGINT) AS post_reach
  FROM edges GROUP BY original_id
),
account_reach AS (
  SELECT account_id, count(*) AS n_posts, CAST(sum(post_reach) AS DOUBLE) / count(*) AS reach
  FROM post_reach GROUP BY account_id
),
features AS (
  SELECT g.*, r.reach, r.n_posts, abs(g.follower_count - g.following_count) AS follow_gap
  FROM engagement g JOIN account_reach r USING (account_id)
),
rated AS (
  SELECT f.*, CAST(date_diff('day', CAST(f.created_ts AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS age_days
  FROM features f
),
activity0 AS (
  SELECT r.*, CASE WHEN age_days = 0 THEN 0.0
              ELSE CAST(retweets_received + follower_count + following_count AS DOUBLE) / age_days END AS activity
  FROM rated r
),
activity AS (
  SELECT a.*, m.mean_activity,
         CASE WHEN a.activity > m.mean_activity THEN 'active' ELSE 'passive' END AS status
  FROM activity0 a, (SELECT avg(activity) AS mean_activity FROM activity0) m
),
scored AS (
  SELECT a.*,
    ((CAST(retweets_made + 1 AS DOUBLE) * CAST(listed_count + 1 AS DOUBLE) + CAST(likes_given + 1 AS DOUBLE))
      * ((CAST(likes_given + 1 AS DOUBLE) * CAST(following_count + 1 AS DOUBLE)) / CAST(retweets_made + 1 AS DOUBLE)))
      / CAST(following_count + 1 AS DOUBLE) AS interactivity,
    ((CAST(retweets_received + 1 AS DOUBLE) * (reach + 1.0) + CAST(likes_received + 1 AS DOUBLE))
      * ((CAST(likes_received + 1 AS DOUBLE) * CAST(follower_count + 1 AS DOUBLE)) / CAST(retweets_received + 1 AS DOUBLE)))
      / CAST(follower_count + 1 AS DOUBLE) AS effectivity
  FROM activity a WHERE status = 'active'
),
bounded AS (
  SELECT s.*, b.min_interactivity, b.max_interactivity, b.min_effectivity, b.max_effectivity
  FROM scored s, (SELECT min(interactivity) AS min_interactivity, max(interactivity) AS max_interactivity,
                         min(effectivity) AS min_effectivity, max(effectivity) AS max_effectivity FROM scored) b
),
scaled AS (
  SELECT b.*,
    interactivity * 100.0 / nullif(max_interactivity - min_interactivity, 0.0) AS scaled_interactivity,
    effectivity * 100.0 / nullif(max_effectivity - min_effectivity, 0.0) AS scaled_effectivity,
    (interactivity - min_interactivity) * 100.0 / nullif(max_interactivity - min_interactivity, 0.0) AS minmax_interactivity,
    (effectivity - min_effectivity) * 100.0 / nullif(max_effectivity - min_effectivity, 0.0) AS minmax_effectivity
  FROM bounded b
),
classified AS (
  SELECT s.*,
    CASE WHEN scaled_effectivity >= scaled_interactivity THEN '1'
         WHEN scaled_effectivity < scaled_interactivity THEN '2' ELSE '' END AS active_type,
    1 AS date_filter
  FROM scaled s
),
summary AS (
  SELECT user_name AS title, image_url AS "Image", account_id AS "accountId", active_type AS "activeType",
         1 AS "dateFilter", country AS "countryCode", location AS "Location",
         scaled_effectivity AS "rangeInteractive", scaled_interactivity AS "rangeEffective"
  FROM classified
)
"""

TOPIC_POSTS_SQL = PIPELINE_CTES + "SELECT * FROM topic_posts"

ELIGIBLE_ACCOUNTS_SQL = PIPELINE_CTES + "SELECT * FROM eligible"

TOPIC_ORIGINALS_SQL = PIPELINE_CTES + """
SELECT t.post_id, t.definition_id, t.account_id, t.created_ts, t.reply_count, t.retweet_count,
       t.favorite_count, e.user_name, e.country, e.location, e.statuses_count, e.follower_count,
       e.following_count, e.likes_given, e.listed_count, e.verified, e.image_url,
       e.created_ts AS account_created_ts
FROM topic_posts t JOIN eligible e USING (account_id) WHERE NOT t.is_retweet
"""

TOPIC_RETWEETS_SQL = PIPELINE_CTES + """
SELECT t.post_id, t.definition_id, t.account_id, t.created_ts, t.reply_count, t.retweet_count,
       t.favorite_count, e.user_name, e.country, e.location, e.follower_count, e.following_count,
       e.likes_given, e.listed_count, e.verified, e.image_url
FROM topic_posts t JOIN eligible e USING (account_id) WHERE t.is_retweet
"""

ENGAGEMENT_BY_KIND_SQL = PIPELINE_CTES + "SELECT * FROM by_kind"

RETWEET_PIVOT_SQL = PIPELINE_CTES + "SELECT account_id, retweets_received, retweets_made FROM sides"

ACCOUNT_ENGAGEMENT_SQL = PIPELINE_CTES + """
SELECT account_id, user_name, country, location, image_url, verified, statuses_count, follower_count,
       following_count, likes_given, listed_count, retweets_received, retweets_made, likes_received
FROM engagement
"""

ACCOUNT_ENGAGEMENT_SIDES_ADDED_SQL = PIPELINE_CTES + """
SELECT account_id, retweets_received, retweets_made, likes_added AS likes_received FROM engagement
"""

RETWEET_EDGES_SQL = PIPELINE_CTES + "SELECT * FROM edges"

RETWEET_EDGES_STRICT_TOPIC_SQL = PIPELINE_CTES + """
SELECT DISTINCT k.original_id, k.retweet_id, q.account_id, q.author_followers,
       rp.account_id AS retweeter_id, ra.follower_count AS retweeter_followers
FROM (SELECT DISTINCT retweet_id, original_id FROM post_retweets) k
JOIN (SELECT DISTINCT post_id AS original_id, account_id, e.follower_count AS author_followers
      FROM topic_posts JOIN eligible e USING (account_id) WHERE NOT is_retweet) q ON q.original_id = k.original_id
JOIN posts rp ON rp.post_id = k.retweet_id
JOIN accounts ra ON ra.account_id = rp.account_id
"""

DISTINCT_AUDIENCE_REACH_SQL = PIPELINE_CTES + """
, spreaders AS (
  SELECT original_id, account_id, account_id AS followed_id FROM edges
  UNION SELECT original_id, account_id, retweeter_id FROM edges
)
SELECT s.original_id, s.account_id, count(DISTINCT s.followed_id) AS n_spreaders,
       count(DISTINCT (f.follower_id, f.followed_id)) FILTER (WHERE f.follower_id IS NOT NULL) AS n_follows,
       count(DISTINCT f.follower_id) AS distinct_audience
FROM spreaders s LEFT JOIN account_follows f USING (followed_id) GROUP BY 1, 2
"""

POST_REACH_SQL = PIPELINE_CTES + "SELECT * FROM post_reach"

RETWEET_EDGE_LISTING_SQL = PIPELINE_CTES + """
SELECT row_number() OVER (ORDER BY a.user_name ASC NULLS LAST, e.original_id DESC, e.retweet_id,
                          e.definition_id) AS position,
       e.account_id, a.user_name, e.original_id, e.retweet_id, e.definition_id,
       r.user_name AS retweeter_name, e.retweeter_followers, e.author_followers
FROM edges e LEFT JOIN accounts a ON a.account_id = e.account_id
LEFT JOIN accounts r ON r.account_id = e.retweeter_id"""

POST_REACH_LISTING_SQL = PIPELINE_CTES + """
SELECT row_number() OVER (ORDER BY a.user_name ASC NULLS FIRST, p.original_id DESC) AS position,
       p.account_id, a.user_name, p.original_id, p.audience, p.author_followers, p.post_reach
FROM post_reach p LEFT JOIN accounts a ON a.account_id = p.account_id"""

ACCOUNT_REACH_SQL = PIPELINE_CTES + "SELECT * FROM account_reach"

ACCOUNT_REACH_BY_NAME_SQL = PIPELINE_CTES + """
SELECT a.user_name, min(p.account_id) AS account_id, count(DISTINCT p.account_id) AS n_accounts,
       count(*) AS n_posts, CAST(sum(p.post_reach) AS DOUBLE) / count(*) AS reach
FROM post_reach p JOIN accounts a USING (account_id) GROUP BY a.user_name
"""

TOP_REACH_POSTS_SQL = PIPELINE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY post_reach DESC, original_id) AS INTEGER) AS rank,
       original_id, account_id, post_reach
FROM post_reach WHERE post_reach IS NOT NULL
ORDER BY post_reach DESC, original_id LIMIT 100
"""

ACCOUNT_FEATURES_SQL = PIPELINE_CTES + """
SELECT account_id, user_name, country, location, image_url, verified, statuses_count, follower_count,
       following_count, likes_given, listed_count, retweets_received, retweets_made, likes_received,
       reach, n_posts, follow_gap
FROM features
"""

ACCOUNT_ACTIVITY_SQL = PIPELINE_CTES + """
SELECT account_id, age_days, activity, mean_activity, status FROM activity
"""

ACCOUNT_ACTIVITY_KEEP_UNREACHED_SQL = PIPELINE_CTES + f"""
, wide AS (
  SELECT g.*, CASE WHEN r.account_id IS NULL THEN 0.0 ELSE r.reach END AS reach,
         coalesce(r.n_posts, 0) AS n_posts,
         CAST(date_diff('day', CAST(g.created_ts AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS age_days
  FROM engagement g LEFT JOIN account_reach r USING (account_id)
), wide_rated AS (
  SELECT w.*, CASE WHEN age_days = 0 THEN 0.0
              ELSE CAST(retweets_received + follower_count + following_count AS DOUBLE) / age_days END AS activity
  FROM wide w
)
SELECT account_id, reach, n_posts, age_days, activity, m.mean_activity,
       CASE WHEN activity > m.mean_activity THEN 'active' ELSE 'passive' END AS status
FROM wide_rated, (SELECT avg(activity) AS mean_activity FROM wide_rated) m
"""

POPULATION_STATS_SQL = PIPELINE_CTES + """
SELECT count(*) AS population, avg(activity) AS mean_activity,
       avg(retweets_received) AS mean_retweets_received,
       count(*) FILTER (WHERE status = 'active') AS active
FROM activity
"""

ACTIVE_SCORES_SQL = PIPELINE_CTES + "SELECT account_id, interactivity, effectivity FROM scored"

SCALED_SCORES_SQL = PIPELINE_CTES + """
SELECT account_id, interactivity, effectivity, min_interactivity, max_interactivity,
       min_effectivity, max_effectivity, scaled_interactivity, scaled_effectivity
FROM scaled
"""

SCALED_SCORES_MIN_SUBTRACTED_SQL = PIPELINE_CTES + """
SELECT account_id, minmax_interactivity AS scaled_interactivity, minmax_effectivity AS scaled_effectivity,
       CASE WHEN minmax_effectivity >= minmax_interactivity THEN '1'
            WHEN minmax_effectivity < minmax_interactivity THEN '2' ELSE '' END AS active_type
FROM scaled
"""

CLASSIFIED_ACCOUNTS_SQL = PIPELINE_CTES + """
SELECT account_id, user_name, country, location, image_url, follower_count, following_count,
       likes_given, listed_count, retweets_received, retweets_made, likes_received, reach, age_days,
       activity, mean_activity, interactivity, effectivity, scaled_interactivity, scaled_effectivity,
       active_type, date_filter
FROM classified
"""

CLASSIFIED_FILL_SCALED_SQL = PIPELINE_CTES + """
SELECT account_id, coalesce(scaled_interactivity, 0.0) AS scaled_interactivity,
       coalesce(scaled_effectivity, 0.0) AS scaled_effectivity,
       CASE WHEN coalesce(scaled_effectivity, 0.0) >= coalesce(scaled_interactivity, 0.0) THEN '1' ELSE '2' END
         AS active_type
FROM scaled
"""

SCORE_SUMMARY_SQL = PIPELINE_CTES + "SELECT * FROM summary"

INTERACTIVE_RANKING_SQL = PIPELINE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY "rangeInteractive" DESC, "accountId") AS INTEGER) AS position,
       title, "Image", "accountId", "activeType", "dateFilter", "countryCode", "Location",
       "rangeEffective", "rangeInteractive"
FROM summary WHERE "activeType" = '2'
"""

INFLUENCER_RANKING_SQL = PIPELINE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY "rangeEffective" DESC, "accountId") AS INTEGER) AS position,
       title, "Image", "accountId", "activeType", "dateFilter", "countryCode", "Location",
       "rangeEffective", "rangeInteractive"
FROM summary WHERE "activeType" = '1'
"""

_FEED_ORDER = """
  ORDER BY "activeType",
           CASE WHEN "activeType" = '1' THEN "rangeEffective" ELSE "rangeInteractive" END DESC,
           "accountId"
"""

RANKED_FEED_SQL = PIPELINE_CTES + f"""
SELECT title, "Image", "accountId", "activeType", "dateFilter", "countryCode", "Location",
       "rangeEffective", "rangeInteractive",
       CAST(row_number() OVER ({_FEED_ORDER}) AS INTEGER) AS position
FROM summary WHERE "activeType" IN ('1', '2')
"""

RANKED_FEED_UNSWAPPED_SQL = PIPELINE_CTES + f"""
, unswapped AS (
  SELECT user_name AS title, image_url AS "Image", account_id AS "accountId", active_type AS "activeType",
         1 AS "dateFilter", country AS "countryCode", location AS "Location",
         scaled_effectivity AS "rangeEffective", scaled_interactivity AS "rangeInteractive"
  FROM classified WHERE active_type IN ('1', '2')
)
SELECT *, CAST(row_number() OVER ({_FEED_ORDER}) AS INTEGER) AS position FROM unswapped
"""

COUNTRY_CLASS_SUMMARY_SQL = PIPELINE_CTES + """
SELECT nullif(upper(trim(country)), '') AS country_code, count(*) AS n_active,
       count(*) FILTER (WHERE active_type = '1') AS n_influencers,
       count(*) FILTER (WHERE active_type = '2') AS n_interactive,
       count(*) FILTER (WHERE active_type = '') AS n_unclassified,
       avg(scaled_effectivity) AS mean_scaled_effectivity,
       avg(scaled_interactivity) AS mean_scaled_interactivity
FROM classified GROUP BY 1
"""


def for_run(sql: str, keyword: str = KEYWORD, as_of: str = "2026-12-01 00:00:00", days: int = 1) -> str:
    """One of the constants above restated for another keyword and interval."""
    import datetime as _dt

    end = _dt.datetime.fromisoformat(as_of)
    start = (end - _dt.timedelta(days=days)).isoformat(sep=" ")
    quoted = keyword.replace("'", "''")
    return (
        sql.replace(f"'{KEYWORD}'", f"'{quoted}'")
        .replace(AS_OF, f"TIMESTAMP '{end.isoformat(sep=' ')}'")
        .replace(START, f"TIMESTAMP '{start}'")
    )
