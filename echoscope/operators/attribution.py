"""Who showed a post to those who retweeted it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.functions.times import valid_time
from echoscope.operators.components import stored
from echoscope.operators.spread import following_posts


def _followed_members(members: DataFrame, account_follows: DataFrame) -> DataFrame:
    """``(root_id, account_id, source_account_id)``: others in the cascade whom a retweeter follows.

    They are looked up among the accounts of the cascade or among those that the retweeter follows,
    whichever are fewer. So neither a viral cascade nor an account that follows everybody
    makes more rows than the other side has.
    """
    follows = stored(
        account_follows.where("follower_id != followed_id")
        .select(F.col("follower_id").alias("account_id"), F.col("followed_id").alias("source_account_id"))
        .distinct(),
        "follows",
    )
    people = stored(members.groupBy("root_id", "account_id").agg(F.bool_or("is_retweet").alias("retweeted")), "cascade-accounts")
    sources = people.select("root_id", F.col("account_id").alias("source_account_id"))
    retweeters = stored(
        people.where("retweeted")
        .join(people.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_people")), "root_id")
        .join(follows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_followed")), "account_id")
        .select("root_id", "account_id", (F.col("n_people") < F.col("n_followed")).alias("small_cascade")),
        "retweeters",
    )
    from_cascade = retweeters.where("small_cascade").join(sources, "root_id")
    from_follows = retweeters.where("not small_cascade").join(follows, "account_id")
    columns = ["root_id", "account_id", "source_account_id"]
    return (
        from_cascade.join(follows, ["account_id", "source_account_id"], "left_semi")
        .select(*columns)
        .union(from_follows.join(sources, ["root_id", "source_account_id"], "left_semi").select(*columns))
    )


def retweet_attribution(
    roots: DataFrame, posts: DataFrame, account_follows: DataFrame
) -> DataFrame:
    """Each retweet's source, and the retweets that came about through it.

    The source is the cascade's latest earlier post by another account that the retweeter follows; of posts
    made at the same time, the one with the greatest id. ``n_downstream`` counts the retweets whose chain
    of sources passes through this one. ``roots`` maps retweets to the root of their chain (see
    ``network.retweet_cascade_roots``). Posts without an author or a valid time are left out.
    """
    made = posts.select("post_id", "account_id", F.unix_micros(valid_time("created_at")).alias("at")).dropna()
    roots = stored(roots.where("root_id is not null").select(F.col("retweet_id").alias("post_id"), "root_id"), "cascade-roots")
    first = roots.select(F.col("root_id").alias("post_id"), "root_id").distinct()
    members = roots.withColumn("is_retweet", F.lit(True)).union(first.withColumn("is_retweet", F.lit(False)))
    members = stored(members.join(made, "post_id"), "cascade-posts")

    shown = members.select("root_id", "at", "post_id", F.col("account_id").alias("source_account_id"))
    shown = shown.join(_followed_members(members, account_follows), ["root_id", "source_account_id"])
    post = F.struct("at", "post_id", "source_account_id")
    events = members.where("is_retweet").select(
        "root_id", "account_id", "at", F.col("post_id").alias("retweet_id"), F.lit(None).cast(shown.select(post).schema[0].dataType).alias("shown")
    )
    events = events.union(shown.select("root_id", "account_id", "at", F.lit(None).cast("long"), post))
    earlier = Window.partitionBy("root_id", "account_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = stored(
        events.withColumn("source", F.max("shown").over(earlier))
        .where("retweet_id is not null")
        .select(
            "retweet_id",
            "root_id",
            "account_id",
            F.col("source.post_id").alias("source_post_id"),
            F.col("source.source_account_id").alias("source_account_id"),
        ),
        "retweet-sources",
    )
    sizes = following_posts(found.select(F.col("retweet_id").alias("node"), F.col("source_post_id").alias("parent")))
    return found.join(sizes.withColumnRenamed("node", "retweet_id"), "retweet_id").select(
        *found.columns, (F.col("size") - 1).alias("n_downstream")
    )
