"""Quality rules for text: fixed limits first, then robust outliers among texts of one kind.

Each text is described by a few counts. Texts of one language and source form a group, and their
typical counts are estimated by the minimum covariance determinant: the mean and covariance of
the half of the group that lies closest together. Concentration steps look for it from several
starts, and the half whose covariance has the smallest determinant is taken. A text
far from its group by Mahalanobis distance is rejected. A group of few texts tells too little: its
texts are judged among all of their language, or among all texts if those are few too. Extreme texts can't hide by inflating the
estimates, because they are not in the subset that makes them.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.session import fresh_folder

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: The statistics that make the vector, each with the least deviation that a group is taken to
#: have: most texts have no symbol and no repeated line, so the measured one can be zero.
FEATURES = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.15, "repeats": 0.15}

SUBSET = 0.5
STEPS = 4
MIN_GROUP = 30
#: Squared distances above this are outliers; of a normal group, about 5 texts in a million.
CUTOFF = 30.0
MEDIAN_CHI2 = 3.357  # median of the squared distance of a normal vector of four features


def text_statistics(texts: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words in 3-word windows that occur twice or more in the text.
    A null text counts as empty; all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[\x20\x09-\x0D]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = texts.select(
        *keep,
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    n_windows = F.greatest(F.size("words") - 2, F.lit(0))
    shifted = [F.slice("words", k, n_windows) for k in (1, 2, 3)]
    windows = F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w["0"], w["1"], w["2"]))
    counted = split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    repeated = F.when(has_repeats, _repeated_places(F.col("windows")))
    placed = counted.withColumn("places", repeated).drop("windows")
    return placed.select(*placed.columns[:-1], _covered(F.col("places")).alias("n_repeat_words"))


def _repeated_places(windows: Column) -> Column:
    """Places of the windows that occur twice or more, in order."""
    placed = F.sort_array(F.transform(windows, lambda w, k: F.struct(w.alias("w"), k.alias("k"))))
    pairs = F.transform(
        F.array(placed),  # binds the sorted array once
        lambda s: F.zip_with(
            s,
            F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["w"] == b["w"], F.array(a["k"], b["k"])),
        ),
    )[0]
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(places: Column) -> Column:
    """Number of words in the 3-word windows that start at the places."""
    steps = F.zip_with(
        places,
        F.slice(places, 2, F.size(places)),
        lambda here, following: F.least(F.lit(3), F.coalesce(following - here, F.lit(3))),
    )
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return F.coalesce(total, F.lit(0).cast("long"))


def base_rules() -> Column:
    """Too short (under 50 words), or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _with_features(statistics: DataFrame) -> DataFrame:
    """The transformed statistics; shares are spread out near zero by their square root."""
    n_words = F.greatest("n_words", F.lit(1))
    return statistics.withColumns(
        {
            "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n_words),
            "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", "n_symbols", F.lit(1))),
            "dup_lines": F.sqrt(F.least(F.col("n_dup_lines") * 10 / n_words, F.lit(1.0))),
            "repeats": F.sqrt(F.col("n_repeat_words") / n_words),
        }
    )


def _squared_distance() -> Column:
    """Squared Mahalanobis distance to the joined group, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, done in enumerate(solved):
            rest = rest - F.col(f"root_{i}{j}") * done
        solved.append(rest / F.col(f"root_{i}{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _estimate(rows: DataFrame, group: list[str]) -> DataFrame:
    """Means and the Cholesky root of the covariance of each group's rows."""
    names = list(FEATURES)
    sums = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)]
    for i, j in itertools.combinations_with_replacement(range(len(names)), 2):
        sums.append(F.covar_pop(names[j], names[i]).alias(f"cov_{j}{i}"))
    found = rows.groupBy(*group).agg(*sums)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}")
            if i == j:
                root = F.sqrt(F.greatest(rest, F.lit(0.0)) + FEATURES[name] ** 2)
            else:
                root = rest / F.col(f"root_{j}{j}")
            found = found.withColumn(f"root_{i}{j}", root)
    return found.select(*group, *(c for c in found.columns if c[:5] in ("mean_", "root_")))


def _starts(rows: DataFrame, group: list[str]) -> DataFrame:
    """Estimates to begin with, numbered by ``start``: from all rows of a group, from the half with
    the fewest symbols and repeats, and from the medians with the least deviations."""
    total = sum((F.col(name) / least for name, least in FEATURES.items()), F.lit(0.0))
    medians = rows.withColumn("total", total).groupBy(*group).agg(
        *(F.percentile_approx(name, F.lit(0.5), F.lit(1000)).alias(f"mean_{i}") for i, name in enumerate(FEATURES)),
        F.percentile_approx("total", F.lit(0.5), F.lit(1000)).alias("half"),
    )
    lower = _join_groups(rows, medians.select(*group, "half"), group).where(total <= F.col("half"))
    roots = [
        F.lit(least if i == j else 0.0).alias(f"root_{i}{j}")
        for i, least in enumerate(FEATURES.values()) for j in range(i + 1)
    ]
    found = [_estimate(rows, group), _estimate(lower, group), medians.drop("half").select("*", *roots)]
    found = [estimates.withColumn("start", F.lit(k)) for k, estimates in enumerate(found)]
    return found[0].unionByName(found[1]).unionByName(found[2])


def _smallest(estimates: DataFrame, group: list[str]) -> DataFrame:
    """The estimate of each group whose covariance has the smallest determinant."""
    size = sum((F.log(f"root_{i}{i}") for i in range(len(FEATURES))), F.lit(0.0))
    values = [c for c in estimates.columns if c not in (*group, "start")]
    best = F.min_by(F.struct(*values), F.struct(size, "start")).alias("best")
    return estimates.groupBy(*group).agg(best).select(*group, "best.*")


def _join_groups(rows: DataFrame, groups: DataFrame, group: list[str]) -> DataFrame:
    """Add each row's group columns; a null language or source is a value like any other."""
    right = groups.withColumnsRenamed({c: f"of_{c}" for c in group})
    same = [rows[c].eqNullSafe(right[f"of_{c}"]) for c in group]
    return rows.join(right, same, "left").drop(*(f"of_{c}" for c in group))


def _with_wider_groups(rows: DataFrame, group: list[str], *others: str) -> DataFrame:
    """Each row once for its group and once for each wider one, which has fewer of the columns.

    ``n_named`` is the number of columns that make the group; the others are null.
    """
    levels = [
        F.struct(
            F.lit(n).alias("n_named"),
            *((F.col(c) if i < n else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for i, c in enumerate(group)),
        )
        for n in range(len(group) + 1)
    ]
    return rows.select(F.explode(F.array(*levels)).alias("wider"), *others).select("wider.*", *others)


def _kept(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def judge_texts(
    statistics: DataFrame, group: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF
) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared) and ``kept`` to rows of :func:`text_statistics`.

    Texts that fail the base rules don't take part in the estimates and are not kept. Texts of
    groups with fewer than ``MIN_GROUP`` others are judged by the group without its last column, and
    so on up to all texts; ``distance`` is null only if every text fails the base rules. Only texts with more symbols or repetition than usual, or with unusual word lengths,
    can be far out; a text of any length can be close.
    """
    spark, group = statistics.sparkSession, list(group)
    rows = _with_features(statistics.withColumn("base_failed", base_rules()))
    rows = _kept(spark, rows, "text-statistics")
    own, group = group, ["n_named", *group]
    judged = _with_wider_groups(rows.where(~F.col("base_failed")), own, *FEATURES)

    estimates, tried = _kept(spark, _starts(judged, group), "estimates"), [*group, "start"]
    for _ in range(STEPS):
        near = _join_groups(judged, estimates, group).withColumn("d", _squared_distance())
        limits = near.groupBy(*tried).agg(F.percentile_approx("d", F.lit(SUBSET), F.lit(1000)).alias("most"))
        closest = _join_groups(near.select(*tried, *FEATURES, "d"), limits, tried).where("d <= most")
        estimates = _kept(spark, _estimate(closest, tried), "estimates")
    estimates = _kept(spark, _smallest(estimates, group), "estimates")
    # The subset is narrower than the group: widen it until half of a normal group lies within
    # the median distance.
    near = _join_groups(judged, estimates, group).withColumn("d", _squared_distance())
    widths = near.groupBy(*group).agg(
        F.greatest(F.percentile_approx("d", F.lit(0.5), F.lit(1000)) / MEDIAN_CHI2, F.lit(1.0)).alias("width"),
        F.count("*").alias("n_group"),
    )
    estimates = _kept(spark, _join_groups(estimates, widths, group), "estimates")
    # Each group takes the estimate of the narrowest one around it that is large enough.
    names = {f"own_{c}": F.col(c) for c in own}
    groups = _with_wider_groups(rows.select(*own).distinct().withColumns(names), own, *names)
    large = estimates.where((F.col("n_group") >= MIN_GROUP) | (F.col("n_named") == 0))
    values = [c for c in estimates.columns if c not in group]
    chosen = _join_groups(groups, large, group).where("n_group is not null").groupBy(*names).agg(
        F.max_by(F.struct(*values), "n_named").alias("estimate")
    )
    chosen = chosen.select(*(F.col(f"own_{c}").alias(c) for c in own), "estimate.*")
    found = _join_groups(rows, _kept(spark, chosen, "estimates"), own)
    found = found.withColumn("distance", _squared_distance() / F.col("width"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return found.select(*statistics.columns, "base_failed", "distance", kept.alias("kept"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_texts(text_statistics(documents)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance",
    )
