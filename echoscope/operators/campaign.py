"""Choosing accounts for a campaign by how many new people each would reach.

Each pick is the account whose followers hold the most people not reached yet (greedy coverage). An
account's gain can only fall as others are picked, so an old gain bounds the new one: a round
recounts only accounts whose last known gain could still win. Follower sets stay in Spark; the
session's process holds one number for each account it has had counted.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.operators.components import stored
from echoscope.operators.reach import account_reach
from echoscope.runs import TopicWindow
from echoscope.sources.graph import Graph

PICK_SCHEMA = "position int, account_id long, audience long, new_audience long, total_covered long"
PAGE = 256  # accounts counted at once


def audiences(follows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct ``(account_id, follower_id)`` of the candidates."""
    links = follows.select(F.col("followed_id").alias("account_id"), "follower_id")
    return links.join(candidates.select("account_id"), "account_id", "left_semi").distinct()


class _BySize:
    """Candidates with their audience sizes, largest first, read a page at a time."""

    def __init__(self, sizes: DataFrame, page: int):
        self.sizes, self.page = sizes, page
        self.last: tuple[int, int] | None = None  # (-size, account_id) of the last one read
        self.done = False

    def read(self) -> list[tuple[int, int]]:
        rows = self.sizes
        if self.last is not None:
            size, account = -self.last[0], self.last[1]
            rows = rows.where((F.col("size") < size) | ((F.col("size") == size) & (F.col("account_id") > account)))
        found = rows.orderBy(F.desc("size"), "account_id").limit(self.page).collect()
        self.done = len(found) < self.page
        if found:
            self.last = (-found[-1].size, found[-1].account_id)
        return [(-row.size, row.account_id) for row in found]

    def may_precede(self, entry: tuple[int, int]) -> bool:
        """Whether a candidate not read yet could come before ``entry``."""
        return not self.done and (self.last is None or self.last < entry)


def greedy_cover(reached: DataFrame, budget: int, page: int = PAGE) -> list[tuple[int, int, int, int, int]]:
    """Up to ``budget`` picks ``(position, account_id, audience, new_audience, total_covered)``.

    ``reached`` has distinct ``(account_id, follower_id)`` rows. Ties go to the smaller id. Picking stops
    early when nobody would reach anyone new.
    """
    reached = stored(reached.repartitionByRange("account_id", "follower_id").sortWithinPartitions("account_id"), "audiences")
    candidates = _BySize(stored(reached.groupBy("account_id").agg(F.count(F.lit(1)).alias("size")), "audience-sizes"), page)
    waiting: list[tuple[int, int]] = []  # (-last known gain, account_id)
    sizes: dict[int, int] = {}
    picks: list[tuple[int, int, int, int, int]] = []
    current: set[int] = set()  # accounts whose gain is up to date

    def read_on() -> None:
        for entry in candidates.read():
            heapq.heappush(waiting, entry)
            sizes[entry[1]] = -entry[0]
            if not picks:
                current.add(entry[1])

    def recount(accounts: list[int]) -> None:
        picked = reached.where(F.col("account_id").isin([p[1] for p in picks])).select("follower_id")
        left = reached.where(F.col("account_id").isin(accounts)).join(picked, "follower_id", "left_anti")
        gains = {row.account_id: row.gain for row in left.groupBy("account_id").agg(F.count(F.lit(1)).alias("gain")).collect()}
        for account in accounts:
            if account in gains:  # the others have nobody new, now or later
                heapq.heappush(waiting, (-gains[account], account))
                current.add(account)

    while len(picks) < budget:
        while not waiting and not candidates.done or waiting and candidates.may_precede(waiting[0]):
            read_on()
        if not waiting:
            break
        if waiting[0][1] in current:
            gain, account = heapq.heappop(waiting)
            total = (picks[-1][4] if picks else 0) - gain
            picks.append((len(picks) + 1, account, sizes[account], -gain, total))
            current.clear()
        else:
            stale: list[int] = []
            kept: list[tuple[int, int]] = []
            while waiting and len(stale) < page:
                entry = heapq.heappop(waiting)
                if entry[1] in current:
                    kept.append(entry)
                    break  # what follows can't beat an up-to-date gain
                stale.append(entry[1])
            for entry in kept:
                heapq.heappush(waiting, entry)
            recount(stale)
    return picks


def campaign_accounts(
    graph: Graph, follows: DataFrame, window: TopicWindow | None = None, budget: int = 20
) -> DataFrame:
    """The accounts to pay for a keyword's campaign, in the order of picking.

    Candidates are the authors of retweeted keyword originals in the interval.
    """
    picks = greedy_cover(audiences(follows, account_reach(graph, window)), budget)
    return graph.posts.sparkSession.createDataFrame(picks, PICK_SCHEMA)
