"""The detector's closed-form scores, scaling and class labels, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFLUENCER = "1"
INTERACTIVE = "2"
UNCLASSIFIED = ""


def _double(c: Column) -> Column:
    return c.cast("double")


def closed_score(a: Column, b: Column, c: Column, d: Column) -> Column:
    """``((a*b + c) * (c*d / a)) / d`` in double arithmetic, evaluated in that order.

    Algebraically this is ``b*c + c*c/a``, so ``d`` cancels; the unsimplified order is kept
    so that results match the published scores to the last bit.
    """
    a, b, c, d = _double(a), _double(b), _double(c), _double(d)
    return ((a * b + c) * ((c * d) / a)) / d


def interactivity(
    retweets_made: Column, listed_count: Column, likes_given: Column, following_count: Column
) -> Column:
    """How much an account interacts: retweets made, lists, likes given, accounts followed."""
    one = F.lit(1)
    return closed_score(retweets_made + one, listed_count + one, likes_given + one, following_count + one)


def effectivity(
    retweets_received: Column, reach: Column, likes_received: Column, follower_count: Column
) -> Column:
    """How far an account's posts carry: retweets received, reach, likes received, followers."""
    one = F.lit(1)
    return closed_score(
        retweets_received + one, reach + F.lit(1.0), likes_received + one, follower_count + one
    )


def scaled(score: Column, low: Column, high: Column, subtract_min: bool = False) -> Column:
    """Scale by the range: ``x * 100 / (max - min)``, or min-max to 0..100.

    A zero or unknown range, or an unknown score, gives null.
    """
    numerator = (score - low) if subtract_min else score
    return F.try_divide(numerator * F.lit(100.0), high - low)


def active_type(scaled_effectivity: Column, scaled_interactivity: Column) -> Column:
    """``'1'`` influencer when effectivity is at least interactivity, ``'2'`` when smaller,
    ``''`` when either is unknown."""
    return (
        F.when(scaled_effectivity >= scaled_interactivity, F.lit(INFLUENCER))
        .when(scaled_effectivity < scaled_interactivity, F.lit(INTERACTIVE))
        .otherwise(F.lit(UNCLASSIFIED))
    )
