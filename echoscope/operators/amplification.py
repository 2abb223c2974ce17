"""Signs of amplification: accounts that retweet together, topics that burst, audiences that overlap.

All three work on the whole tables. A post that everybody retweets, a topic that holds most posts
and an account that most people follow are the usual case here, so no step gathers all rows of one
of them in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.functions.times import utc_hour_start, valid_time
from echoscope.operators.components import stored
from echoscope.operators.reach import retweet_edges
from echoscope.runs import TopicWindow
from echoscope.sources.graph import Graph

HOUR = 3600
BASELINE_HOURS = 168
FOLLOWER_CELLS = 32


def coordinated_retweeters(
    posts: DataFrame, post_retweets: DataFrame, window_minutes: int = 10, min_shared: int = 2
) -> DataFrame:
    """Pairs of accounts that retweeted the same originals within minutes, and how many originals.

    Retweets are joined by original and time slot, a slot being as long as the window: two retweets
    that are close enough lie in the same slot or in neighbouring ones. So a viral post is split by
    time, and only retweets that may be close meet. Accounts with fewer than ``min_shared``
    originals can be in no pair and are left out first.
    """
    span = window_minutes * 60 * 1_000_000
    made = posts.select(
        F.col("post_id").alias("retweet_id"), "account_id", F.unix_micros(valid_time("created_at")).alias("at")
    ).where("account_id is not null and at is not null")
    shares = post_retweets.join(made, "retweet_id").select("original_id", "account_id", "at").distinct()
    active = (
        shares.select("account_id", "original_id").distinct()
        .groupBy("account_id").count().where(F.col("count") >= min_shared)
    )
    shares = shares.join(active, "account_id", "left_semi")
    shares = shares.withColumn("slot", F.floor(F.col("at") / F.lit(span)))
    later = shares.select(
        "original_id",
        F.col("account_id").alias("other"),
        F.col("at").alias("other_at"),
        F.explode(F.array(F.col("slot") - 1, F.col("slot"))).alias("slot"),
    )
    near = shares.join(later, ["original_id", "slot"]).where(
        (F.col("account_id") != F.col("other")) & F.col("other_at").between(F.col("at"), F.col("at") + span)
    )
    return (
        near.select(
            F.least("account_id", "other").alias("account_a"),
            F.greatest("account_id", "other").alias("account_b"),
            "original_id",
        )
        .distinct()
        .groupBy("account_a", "account_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
        .where(F.col("n_shared") >= min_shared)
    )


def keyword_bursts(
    posts: DataFrame, post_definitions: DataFrame, definitions: DataFrame, z: float = 3.0
) -> DataFrame:
    """Posts of every topic and UTC hour, compared with the topic's week before.

    ``mean_posts`` and ``deviation`` are taken over the 168 hours before; an hour without posts
    counts as 0. An hour is a burst when it has more than ``z`` deviations (of at least one post)
    above the mean. Hours in the first week of the data have no full baseline and are no bursts.
    """
    dated = posts.select("post_id", valid_time("created_at").alias("at")).where("at is not null")
    dated = dated.select("post_id", utc_hour_start("at").alias("hour_start"))
    counts = (
        dated.join(post_definitions.select("post_id", "definition_id").distinct(), "post_id")
        .groupBy("definition_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .join(definitions.select("definition_id", "value"), "definition_id")
    )
    first = dated.agg(F.unix_seconds(F.min("hour_start"))).scalar()
    second = F.unix_seconds("hour_start")
    week = Window.partitionBy("definition_id").orderBy(second).rangeBetween(-BASELINE_HOURS * HOUR, -1)
    posted = F.coalesce(F.sum("n_posts").over(week), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n_posts") * F.col("n_posts")).over(week), F.lit(0))
    full = second - first >= BASELINE_HOURS * HOUR
    # Whole numbers up to the last step, so that equal counts give a deviation of exactly 0.
    spread = F.sqrt((squares * BASELINE_HOURS - posted * posted).cast("double")) / BASELINE_HOURS
    found = counts.select(
        "definition_id",
        "hour_start",
        "value",
        "n_posts",
        F.when(full, posted / F.lit(float(BASELINE_HOURS))).alias("mean_posts"),
        F.when(full, spread).alias("deviation"),
    )
    limit = F.col("mean_posts") + z * F.greatest("deviation", F.lit(1.0))
    return found.withColumn("is_burst", F.coalesce(F.col("n_posts") > limit, F.lit(False)))


def distinct_audience_reach(
    graph: Graph, account_follows: DataFrame, window: TopicWindow | None = None
) -> DataFrame:
    """How many different accounts follow the author or a retweeter of each retweeted original.

    ``n_follows`` counts a follower once for each spreader followed, ``distinct_audience`` once.

    An account that half the network follows may spread thousands of posts. So the followers of each
    original's most followed spreader are only counted, and those of the others are looked up in them.
    """
    edges = retweet_edges(graph, window).select("original_id", "account_id", "retweeter_id")
    spreaders = stored(
        edges.select(
            "original_id", "account_id", F.explode(F.array("account_id", "retweeter_id")).alias("followed_id")
        ).distinct(),
        "spreaders",
    )
    follows = stored(
        account_follows.select("follower_id", "followed_id").join(spreaders, "followed_id", "left_semi").distinct(),
        "spreaders-followers",
    )
    n_followers = follows.groupBy("followed_id").agg(F.count(F.lit(1)).alias("n"))
    sized = spreaders.join(n_followers, "followed_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    most = stored(
        sized.groupBy("original_id").agg(F.sum("n").alias("n_follows"), F.max(F.struct("n", "followed_id")).alias("most")),
        "most-followed-spreaders",
    ).select("original_id", "n_follows", F.col("most.n").alias("n_most"), F.col("most.followed_id").alias("most_id"))

    # The followers of one account are dealt over cells, so that no task gets all of them.
    cell = F.pmod(F.xxhash64("follower_id"), F.lit(FOLLOWER_CELLS)).cast("int")
    others = (
        spreaders.join(most, "original_id")
        .where("followed_id != most_id")
        .select("original_id", "most_id", "followed_id", F.explode(F.sequence(F.lit(0), F.lit(FOLLOWER_CELLS - 1))).alias("cell"))
    )
    reached = others.join(follows.withColumn("cell", cell), ["followed_id", "cell"]).select("original_id", "most_id", "follower_id").distinct()
    known = follows.select(F.col("follower_id").alias("known_id"), F.col("followed_id").alias("known_most"))
    is_known = F.col("follower_id").eqNullSafe(F.col("known_id")) & (F.col("most_id") == F.col("known_most"))
    added = reached.join(known, is_known, "left_anti").groupBy("original_id").agg(F.count(F.lit(1)).alias("n_added"))

    sizes = spreaders.groupBy("original_id", "account_id").agg(F.count(F.lit(1)).alias("n_spreaders"))
    return sizes.join(most, "original_id").join(added, "original_id", "left").select(
        "original_id",
        "account_id",
        "n_spreaders",
        "n_follows",
        (F.col("n_most") + F.coalesce("n_added", F.lit(0))).alias("distinct_audience"),
    )
