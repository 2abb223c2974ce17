"""echoscope: find the influential and the highly interactive accounts of a topic on Spark.

The library reads a social graph (accounts, posts, topic definitions, post-topic links and
retweet links), selects a keyword's posts over a trailing interval, totals each account's
engagement, measures its reach through retweets, scores the accounts with above-average
activity and publishes a ranked feed. Every step is a DataFrame-to-DataFrame function, so
the steps compose with ``DataFrame.transform`` and Catalyst plans them as one job.
"""

from echoscope.runs import RunPlan, TopicWindow

__all__ = ["RunPlan", "TopicWindow"]
