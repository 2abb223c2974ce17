"""Detector runs: which keyword and which trailing interval a score belongs to.

The detector answers "of the accounts that posted on keyword K in the ``days`` before
``as_of``, which are influencers and which are interactive users?". One such question is a
*run*. Every operator carries the run key columns ``keyword`` and ``as_of`` and groups by
them, so that many runs (every day of a month, every tracked keyword) are computed by one
distributed job instead of a driver-side loop, each run keeping its own population, mean and
score bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoscope.functions.times import SECONDS_PER_DAY, as_utc, text_range_prefilter

RUN_COLS = ["keyword", "as_of"]

# The keyword type that counts for engagement, and the platform that is scored.
KEYWORD_TYPE = "Keyword"
DEFAULT_PLATFORM = "Twitter"

DEFAULT_KEYWORD = "#lanternfest"
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunPlan:
    """A set of detector runs computed together.

    ``keywords`` lists the keywords to score, compared exactly; ``None`` means every
    distinct value that the definitions table holds with type ``Keyword``. ``as_of`` lists
    the run instants; when there are several they must lie a whole number of days apart.
    Each run covers the half-open interval ``[as_of - days, as_of)``.
    """

    keywords: tuple[str, ...] | None = (DEFAULT_KEYWORD,)
    as_of: tuple[datetime, ...] = (DEFAULT_AS_OF,)
    days: int = 1
    platform: str = DEFAULT_PLATFORM

    def __post_init__(self) -> None:
        if not self.as_of:
            raise ValueError("a run plan needs at least one as_of instant")
        if self.days < 1:
            raise ValueError("days must be at least 1")
        stamps = tuple(sorted({as_utc(t) for t in self.as_of}))
        object.__setattr__(self, "as_of", stamps)
        if self.keywords is not None:
            object.__setattr__(self, "keywords", tuple(dict.fromkeys(self.keywords)))
        base = stamps[0]
        for stamp in stamps:
            if (stamp - base).total_seconds() % SECONDS_PER_DAY:
                raise ValueError("as_of instants of one plan must be whole days apart")

    @property
    def start(self) -> datetime:
        return self.as_of[0] - timedelta(days=self.days)

    @property
    def end(self) -> datetime:
        return self.as_of[-1]

    def run_indices(self) -> list[int]:
        base = self.as_of[0]
        return [int((t - base).total_seconds() // SECONDS_PER_DAY) for t in self.as_of]

    def prefilter(self, text: Column | str) -> Column:
        """Pushdown-friendly superset filter on raw post time text."""
        return text_range_prefilter(text, self.start, self.end)

    def assign_runs(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Attach ``as_of`` to rows whose timestamp lies in a run's interval.

        A single run is a range test. Several runs, a whole number of days apart, are
        assigned arithmetically: a row at day offset ``q`` from the first run belongs to runs
        ``q + 1`` to ``q + days``; no join against the run list is needed, and each row is
        copied at most ``days`` times (not at all for one-day runs).

        Each test refers to the timestamp once (``floor((t - lower) / span) == 0`` rather than
        two comparisons): predicate pushdown copies the timestamp's expression into every
        reference, and parsing raw text is the costliest step of a scan.
        """
        micros = F.unix_micros(F.col(ts_col))
        day_us = SECONDS_PER_DAY * 1_000_000
        if len(self.as_of) == 1:
            (stamp,) = self.as_of
            lower_us = int((stamp - timedelta(days=self.days)).timestamp()) * 1_000_000
            inside = F.floor((micros - F.lit(lower_us)) / F.lit(float(self.days * day_us))) == 0
            return df.where(inside).withColumn("as_of", F.lit(stamp))
        base = self.as_of[0]
        base_seconds = int(base.timestamp())
        offset = F.floor((micros - F.lit(base_seconds * 1_000_000)) / F.lit(float(day_us)))
        wanted = self.run_indices()
        if self.days == 1:
            runs = df.withColumn("_run", offset + 1).where(F.col("_run").isin(wanted))
        else:
            start_us = int(self.start.timestamp()) * 1_000_000
            span = float(int((self.end - self.start).total_seconds()) * 1_000_000)
            inside = F.floor((micros - F.lit(start_us)) / F.lit(span)) == 0
            run_index = F.explode(F.sequence(offset + 1, offset + self.days)).alias("_run")
            runs = df.where(inside).select("*", run_index).where(F.col("_run").isin(wanted))
        return runs.withColumn(
            "as_of", F.timestamp_seconds(F.lit(base_seconds) + F.col("_run") * SECONDS_PER_DAY)
        ).drop("_run")

    def match_topics(self, definitions: DataFrame, keyword_type_only: bool) -> DataFrame:
        """Definitions matching a run keyword, as ``(definition_id, keyword, keyword_type)``.

        With ``keyword_type_only`` the definition must have type ``Keyword``; otherwise any
        type matches the text. Values compare exactly: case, spaces and Unicode forms count.
        """
        defs = definitions.select("definition_id", "value", "definition_type").where(
            F.col("value").isNotNull()
        )
        if self.keywords is not None:
            defs = defs.where(F.col("value").isin(list(self.keywords)))
        else:
            keyword_values = (
                definitions.where(F.col("definition_type") == KEYWORD_TYPE)
                .select("value")
                .distinct()
            )
            defs = defs.join(keyword_values, "value", "left_semi")
        if keyword_type_only:
            defs = defs.where(F.col("definition_type") == KEYWORD_TYPE)
        return defs.select(
            "definition_id",
            F.col("value").alias("keyword"),
            F.coalesce(F.col("definition_type") == KEYWORD_TYPE, F.lit(False)).alias("keyword_type"),
        )


@dataclass(frozen=True)
class TopicWindow:
    """One detector run: a keyword and the ``days`` before ``as_of``."""

    keyword: str = DEFAULT_KEYWORD
    as_of: datetime = DEFAULT_AS_OF
    days: int = 1
    platform: str = DEFAULT_PLATFORM

    def plan(self) -> RunPlan:
        return RunPlan(
            keywords=(self.keyword,), as_of=(as_utc(self.as_of),), days=self.days, platform=self.platform
        )


def as_plan(runs: RunPlan | TopicWindow | None) -> RunPlan:
    if runs is None:
        return RunPlan()
    if isinstance(runs, TopicWindow):
        return runs.plan()
    return runs


def daily_plan(keyword: str | None, first: datetime, last: datetime, days: int = 1) -> RunPlan:
    """Runs at every UTC midnight from ``first`` through ``last``, inclusive."""
    first, last = as_utc(first), as_utc(last)
    count = int((last - first).total_seconds() // SECONDS_PER_DAY) + 1
    stamps = tuple(first + timedelta(days=i) for i in range(count))
    keywords = None if keyword is None else (keyword,)
    return RunPlan(keywords=keywords, as_of=stamps, days=days)
