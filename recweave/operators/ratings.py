"""Rating preparation: explicit and implicit interactions, chronological split, reconciliation reports.

Interactions are long tables, one row per (user, item); no matrix is ever
densified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.columns import valid_rating
from recweave.operators.ordering import exclusive_prefix_sums

DEFAULT_RATIOS = (("test", 0.1), ("validation", 0.2), ("train", 0.7))
# Users with more pairs than this are ranked in time ranges of about this many pairs.
HOT_USER_ROWS = 1_000_000
# Most time ranges one hot user is cut into (more rows per range beyond that).
MAX_USER_RANGES = 1024


def explicit_ratings(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", ts: str = "rated_at"
) -> DataFrame:
    """One row per (user, item) of valid ratings (1..5): mean rating and latest time.

    Every occurrence of a repeated row counts. One shuffle computes both
    aggregates, with map-side partial aggregation.
    """
    return (
        ratings.where(valid_rating(rating) & F.col(user).isNotNull() & F.col(item).isNotNull())
        .groupBy(user, item)
        .agg(F.avg(F.col(rating).cast("double")).alias("rating"), F.max(ts).alias("last_ts"))
    )


def implicit_ratings(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    threshold: int = 4,
    high: int = 5,
    within: DataFrame | None = None,
) -> DataFrame:
    """Count positive ratings (threshold..high) per (user, item) as an implicit weight.

    ``within`` optionally restricts the pairs (left-semi join), e.g. to train
    pairs so that later periods do not leak into the weights.
    """
    pos = ratings.where(valid_rating(rating, threshold, high) & F.col(user).isNotNull() & F.col(item).isNotNull())
    out = pos.groupBy(user, item).agg(F.count(F.lit(1)).alias("weight"))
    if within is not None:
        out = out.join(within.select(user, item), [user, item], "left_semi")
    return out


def check_explicit(
    ratings: DataFrame, explicit: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating"
) -> DataFrame:
    """Three-row reconciliation report of an explicit table against its source log."""
    e = explicit.agg(
        F.count("rating").alias("entries_in_ratings"), F.count("last_ts").alias("entries_in_dates")
    )
    s = (
        ratings.where(valid_rating(rating) & F.col(user).isNotNull() & F.col(item).isNotNull())
        .select(user, item)
        .distinct()
        .agg(F.count(F.lit(1)).alias("pairs_in_source"))
    )
    return e.crossJoin(s).select(
        F.expr(
            "stack(3, 'entries_in_ratings', entries_in_ratings, 'entries_in_dates', entries_in_dates, "
            "'pairs_in_source', pairs_in_source) as (check, value)"
        )
    ).select("check", F.col("value").cast("long"))


def check_implicit(
    ratings: DataFrame,
    implicit: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    threshold: int = 4,
    high: int = 5,
) -> DataFrame:
    """Six-row reconciliation report of implicit weights against their source log."""
    pos = ratings.where(valid_rating(rating, threshold, high) & F.col(user).isNotNull() & F.col(item).isNotNull())
    s = pos.agg(
        F.count(F.lit(1)).alias("positive_reviews"),
        F.count_distinct(user).alias("users_in_source"),
        F.count_distinct(item).alias("items_in_source"),
    )
    i = implicit.agg(
        F.sum("weight").alias("interactions"),
        F.count_distinct(user).alias("users_in_implicit"),
        F.count_distinct(item).alias("items_in_implicit"),
    )
    return s.crossJoin(i).select(
        F.expr(
            "stack(6, 'positive_reviews', positive_reviews, 'interactions', interactions, "
            "'users_in_source', users_in_source, 'users_in_implicit', users_in_implicit, "
            "'items_in_source', items_in_source, 'items_in_implicit', items_in_implicit) as (check, value)"
        )
    ).select("check", F.coalesce(F.col("value").cast("long"), F.lit(0)).alias("value"))


def _check_ratios(ratios: Sequence[tuple[str, float]]) -> None:
    if len(ratios) < 2:
        raise ValueError("a split needs at least two parts")
    if abs(sum(r for _, r in ratios) - 1.0) > 1e-9:
        raise ValueError(f"split ratios must sum to 1, got {sum(r for _, r in ratios)}")
    if any(r < 0 for _, r in ratios):
        raise ValueError("split ratios must not be negative")
    if len(ratios) > 3:
        raise ValueError("the closed-form split supports at most three parts")


def split_sizes(
    explicit: DataFrame,
    user: str = "user_id",
    ratios: Sequence[tuple[str, float]] = DEFAULT_RATIOS,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Per user: number of pairs n and the size of each non-final part (see ``_split_sizes``)."""
    return _split_sizes(explicit, user, ratios, rows_per_bucket)[0]


def _split_sizes(
    explicit: DataFrame,
    user: str,
    ratios: Sequence[tuple[str, float]],
    rows_per_bucket: int | None,
) -> tuple[DataFrame, int]:
    """Per user: number of pairs n and the size of each non-final part.

    Users are taken in ascending id. A part's cut is floor(n*r) while the
    part's running size over earlier users stays below nnz*r*r, and n*r rounded
    half to even afterwards. Because the running size only grows, the switch
    happens once, and the running size before it equals the prefix sum of the
    floors, so the rule is evaluated with one distributed exclusive prefix sum.
    """
    _check_ratios(ratios)
    stats = explicit.groupBy(user).agg(F.count(F.lit(1)).alias("n"))
    head = list(ratios[:-1])
    for j, (_, r) in enumerate(head):
        stats = stats.withColumn(f"_fl{j}", F.floor(F.col("n") * F.lit(r)).cast("long"))
    cnt = stats.agg(F.count(F.lit(1)).alias("u"), F.sum("n").alias("nnz"), F.max("n").alias("top")).first()
    n_users, nnz = int(cnt["u"]), int(cnt["nnz"] or 0)
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    stats = exclusive_prefix_sums(stats, user, [f"_fl{j}" for j in range(len(head))], n_rows=n_users, **kw)
    left = F.col("n")
    sizes = []
    for j, (_, r) in enumerate(head):
        threshold = (nnz * r) * r
        cut = F.when(
            F.col(f"_fl{j}_before") >= F.lit(threshold), F.bround(F.col("n") * F.lit(r), 0).cast("long")
        ).otherwise(F.col(f"_fl{j}"))
        size = F.least(cut, left)
        sizes.append(size.alias(f"size{j}"))
        left = left - size
    return stats.select(user, "n", *sizes), int(cnt["top"] or 0)


def newest_first_rank(
    rows: DataFrame, counts: DataFrame, user: str, item: str, ts: str, hot_rows: int = HOT_USER_ROWS,
    top: int | None = None,
) -> DataFrame:
    """Add ``_rn``: row number per user over ``ts`` descending, then ``item`` descending.

    ``counts(user, n)`` gives each user's row count and ``top`` the largest
    (computed when not given). A user with more than
    ``hot_rows`` rows is cut into ranges of ``ts`` at approximate quantiles
    (a partial aggregate, so the hot user is never gathered in one task);
    each range is ranked in its own window and shifted by the sizes of the
    newer ranges. Rows with equal ``ts`` share a range, so the ranks equal
    those of one window over the whole user.
    """
    if top is None:
        top = counts.agg(F.max("n").alias("m")).first()["m"] or 0
    hot = counts.where(F.col("n") > hot_rows)
    pieces = min(MAX_USER_RANGES, -(-int(top) // hot_rows)) if top > hot_rows else 1
    if pieces <= 1:
        w = Window.partitionBy(user).orderBy(F.col(ts).desc(), F.col(item).desc())
        return rows.withColumn("_rn", F.row_number().over(w))
    probs = [k / pieces for k in range(1, pieces)]
    cuts = rows.join(hot.select(user), user, "left_semi").groupBy(user).agg(
        F.percentile_approx(F.col(ts), probs, 10_000).alias("_cuts")
    )
    ranged = rows.join(cuts, user, "left").withColumn(
        "_rg", F.coalesce(F.size(F.filter("_cuts", lambda c: c > F.col(ts))), F.lit(0))
    ).drop("_cuts")
    w = Window.partitionBy(user, "_rg").orderBy(F.col(ts).desc(), F.col(item).desc())
    local = ranged.withColumn("_lr", F.row_number().over(w))
    sizes = ranged.groupBy(user, "_rg").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(user).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(user, "_rg", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, [user, "_rg"]).withColumn("_rn", F.col("_off") + F.col("_lr")).drop(
        "_rg", "_lr", "_off"
    )


def chronological_split(
    explicit: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    ts: str = "last_ts",
    ratios: Sequence[tuple[str, float]] = DEFAULT_RATIOS,
    rows_per_bucket: int | None = None,
    hot_rows: int = HOT_USER_ROWS,
) -> DataFrame:
    """Split each user's pairs newest first into parts by ratio (see ``split_sizes``).

    Within a user, pairs are ordered by ``ts`` descending, then ``item``
    descending. Output: the explicit rows plus ``part``.
    """
    sizes, top = _split_sizes(explicit, user, ratios, rows_per_bucket)
    ranked = newest_first_rank(explicit.join(sizes, user), sizes.select(user, "n"), user, item, ts, hot_rows, top)
    names = [n for n, _ in ratios]
    bound = F.lit(0)
    part = None
    for j, name in enumerate(names[:-1]):
        bound = bound + F.col(f"size{j}")
        cond = F.col("_rn") <= bound
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    part = part.otherwise(F.lit(names[-1]))
    return ranked.select(*explicit.columns, part.alias("part"))


def check_split(split: DataFrame, parts: Sequence[str] = ("test", "validation", "train")) -> DataFrame:
    """Pairs and percent (2 decimals, half up) per part, plus the total row."""
    counts = split.groupBy("part").agg(F.count(F.lit(1)).alias("pairs"))
    total = split.agg(F.count(F.lit(1)).alias("total"))
    names = split.sparkSession.createDataFrame([(p, i) for i, p in enumerate(parts)], "part string, _o int")
    per = (
        names.join(counts, "part", "left")
        .crossJoin(total)
        .select(
            "part",
            "_o",
            F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
            F.when(F.col("total") > 0, F.round(100.0 * F.coalesce(F.col("pairs"), F.lit(0)) / F.col("total"), 2))
            .otherwise(F.lit(0.0))
            .alias("percent"),
        )
    )
    tot = total.select(
        F.lit("total").alias("part"), F.lit(len(parts)).alias("_o"), F.col("total").cast("long").alias("pairs"),
        F.lit(100.0).alias("percent"),
    )
    return per.unionByName(tot).orderBy("_o").drop("_o")


def part(split: DataFrame, name: str) -> DataFrame:
    """Rows of one split part, without the part column."""
    return split.where(F.col("part") == name).drop("part")
