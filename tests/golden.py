"""A ten-account graph built by hand, with every score worked out on paper.

Topic ``#alpha`` is definition 1 (type Keyword) and 3 (type Campaign); ``#beta`` is 2. The run
is ``#alpha`` on the day before 2024-01-30T12:00:00Z. Accounts are on Twitter, not
blacklisted and created 2024-01-20 (age 10 days) unless a note says otherwise.
"""

from __future__ import annotations

import datetime as dt

from echoscope.runs import TopicWindow
from echoscope.sources.graph import SCHEMAS, Graph

AS_OF = dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc)
WINDOW = TopicWindow(keyword="#alpha", as_of=AS_OF, days=1)

_CREATED = "2024-01-20T00:00:00Z"
_POSTED = "2024-01-30T06:00:00Z"

# account, followers, following, likes_given, listed, created, blacklisted, platform
_ACCOUNTS = [
    (1, 1000, 100, 9, 4, _CREATED, False, "Twitter"),
    (2, 600, 300, 99, 1, _CREATED, False, "Twitter"),
    (3, 800, 50, 19, 0, _CREATED, False, "Twitter"),
    (4, 10, 10, 0, 0, _CREATED, False, "Twitter"),
    (5, 500, 5, 3, 0, "2024-01-30T01:00:00Z", False, "Twitter"),
    (6, 9000, 1, 1, 1, _CREATED, False, "Twitter"),
    (7, 70, 7, 0, 0, _CREATED, True, "Twitter"),
    (8, 80, 8, 0, 0, _CREATED, False, "Other"),
    (9, 90, 9, 0, 0, "0001-01-01T00:00:00Z", False, "Twitter"),
    (10, 40, 4, 0, 0, _CREATED, False, "Twitter"),
]

# post, account, retweet of, replies, retweets, likes, definitions, created
_POSTS = [
    (101, 1, None, 2, 10, 30, [1], "2024-01-29T12:00:00Z"),
    (102, 1, None, 0, 4, 19, [1, 3], _POSTED),
    (103, 1, None, 0, 1, 5, [1], "2024-01-30T12:00:00Z"),
    (104, 1, None, 0, 0, 0, [1], _POSTED),
    (105, 1, None, 0, 1, 5, [2], _POSTED),
    (106, 1, None, 0, 1, 5, [1], "2024-01-29T11:59:59Z"),
    (201, 2, None, 1, 1, 2, [1], _POSTED),
    (202, 2, 101, 0, 10, 1, [1], _POSTED),
    (203, 2, 102, 0, 4, 0, [1], _POSTED),
    (301, 3, None, 0, 3, 30, [1], _POSTED),
    (302, 3, 101, 0, 10, 30, [1], _POSTED),
    (401, 4, None, 0, 1, 0, [1], _POSTED),
    (402, 4, 201, 0, 1, 0, [1], _POSTED),
    (501, 5, None, 0, 1, 0, [1], _POSTED),
    (601, 6, None, 0, 0, 99, [1], _POSTED),
    (701, 7, None, 0, 1, 0, [1], _POSTED),
    (702, 7, 301, 0, 3, 0, [1], _POSTED),
    (801, 8, None, 0, 0, 0, [1], _POSTED),
    (901, 9, None, 0, 0, 0, [1], _POSTED),
    (1001, 10, 401, 0, 1, 0, [1], _POSTED),
    (1002, 10, 501, 0, 1, 0, [1], "2024-01-30T13:00:00Z"),
    (1003, 10, 701, 0, 1, 0, [1], _POSTED),
]

DEFINITIONS = [(1, "#alpha", "Keyword"), (2, "#beta", "Keyword"), (3, "#alpha", "Campaign")]


def account_rows(overrides: dict[int, dict] | None = None):
    rows = []
    for acc, followers, following, likes, listed, created, black, platform in _ACCOUNTS:
        row = {
            "account_id": acc,
            "user_name": f"user{acc}",
            "country": "TR" if acc % 2 else None,
            "location": f"city {acc}",
            "statuses_count": 10 * acc,
            "follower_count": followers,
            "following_count": following,
            "likes_given": likes,
            "listed_count": listed,
            "verified": acc == 1,
            "created_at": created,
            "image_url": f"https://img.example.invalid/{acc}.png",
            "is_blacklisted": black,
            "account_type": platform,
        }
        row.update((overrides or {}).get(acc, {}))
        rows.append(row)
    return rows


def post_rows():
    ingested = dt.datetime(2024, 1, 30, 14, tzinfo=dt.timezone.utc)
    return [
        {
            "post_id": post,
            "account_id": acc,
            "created_at": created,
            "is_retweet": original is not None,
            "reply_count": replies,
            "retweet_count": retweets,
            "favorite_count": likes,
            "ingested_at": ingested,
        }
        for post, acc, original, replies, retweets, likes, _, created in _POSTS
    ]


def build_graph(spark, accounts=None, posts=None, post_definitions=None, post_retweets=None) -> Graph:
    """The golden graph; any table can be replaced by other rows."""

    def frame(name, rows):
        fields = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r[f] for f in fields) if isinstance(r, dict) else r for r in rows], SCHEMAS[name])

    links = post_definitions or [
        (post, definition) for post, *_rest in _POSTS for definition in _rest[5]
    ]
    retweets = post_retweets or [(post, orig) for post, _, orig, *_ in _POSTS if orig is not None]
    return Graph(
        accounts=frame("accounts", accounts or account_rows()),
        posts=frame("posts", posts or post_rows()),
        definitions=frame("definitions", DEFINITIONS),
        post_definitions=frame("post_definitions", links),
        post_retweets=frame("post_retweets", retweets),
    )
