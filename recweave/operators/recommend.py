"""Top-N list building without a user-by-item product.

Scores exist only for candidate pairs produced by joins. Items without a
score share one default value per user, so a list needs at most the ``n``
unscored items of lowest id as padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recweave.operators.ordering import dense_index, ordered_index
from recweave.session import cut_lineage

# Scores that agree to so many decimals are ties; sums of the same terms in another order differ by less.
TIE_DECIMALS = 9


def _keys(user: str | list[str]) -> list[str]:
    return [user] if isinstance(user, str) else list(user)


def rank_top_n(cand: DataFrame, user: str | list[str], item: str, n: int, score: str = "score") -> DataFrame:
    """Keep the n best (score desc, item asc) per user; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*_keys(user)).orderBy(F.desc(F.bround(score, TIE_DECIMALS)), F.col(item))
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _positions(n_hi: Column) -> Column:
    return F.when(n_hi >= 0, F.sequence(F.lit(0).cast("long"), n_hi.cast("long"))).otherwise(
        F.array().cast("array<long>")
    )


def top_n_padded(
    scored: DataFrame,
    users: DataFrame,
    catalog: DataFrame,
    user: str | list[str],
    item: str,
    n: int,
    default: Column | None = None,
) -> DataFrame:
    """Top-n per user over all catalogue items; unscored items score ``default`` (0 unless given).

    ``default`` may refer to columns of ``users`` (e.g. a per-user mean).
    ``user`` may be a list of key columns (e.g. a parameter and the user).
    Scored items belong to the catalogue. Scored users that are not in
    ``users`` get their scored items only. Output: ``user, rank, item, score``.
    """
    keys = _keys(user)
    default = F.lit(0.0) if default is None else default
    idx = cut_lineage(dense_index(catalog, item, "_pos"))
    n_items = idx.count()

    def entry(score: Column) -> Column:
        return F.struct((-F.bround(score, TIE_DECIMALS)).alias("order"), F.col("_pos"), score.alias("score"))

    # Of the scored items a list needs the n best, and those with fewer than n unscored items before them: without these,
    # the first n + taken items are the n lowest unscored ones.
    per_user = Window.partitionBy(*keys)
    placed = scored.select(*keys, item, F.col("score").cast("double").alias("score")).join(F.broadcast(idx), item)
    placed = placed.withColumn("_unscored", F.col("_pos") + 1 - F.row_number().over(per_user.orderBy("_pos")))
    placed = placed.withColumn("_best", F.row_number().over(per_user.orderBy(F.desc(F.bround("score", TIE_DECIMALS)), "_pos")))
    found = placed.where((F.col("_best") <= n) | (F.col("_unscored") < n)).groupBy(*keys).agg(
        F.collect_list(F.when(F.col("_best") <= n, entry(F.col("score")))).alias("_top"),
        F.collect_list(F.when(F.col("_unscored") < n, F.col("_pos"))).alias("_taken"),
    )
    padded = users.select(*keys, default.cast("double").alias("_default"), F.lit(True).alias("_padded")).join(found, keys, "full")
    taken = F.coalesce("_taken", F.array().cast("array<long>"))
    free = F.array_except(_positions(F.least(F.lit(n) + F.size(taken), F.lit(n_items)) - 1), taken)
    order = -F.bround("_default", TIE_DECIMALS)
    pads = F.transform(free, lambda p: F.struct(order.alias("order"), p.alias("_pos"), F.col("_default").alias("score")))
    none = F.array().cast("array<struct<order:double,_pos:bigint,score:double>>")
    entries = F.concat(F.coalesce("_top", none), F.when(F.col("_padded"), pads).otherwise(none))
    lists = padded.select(*keys, F.posexplode(F.slice(F.array_sort(entries), 1, n)).alias("_at", "_entry"))
    lists = lists.select(*keys, (F.col("_at") + 1).alias("rank"), F.col("_entry._pos").alias("_pos"), F.col("_entry.score").alias("score"))
    return lists.join(F.broadcast(idx), "_pos").select(*keys, "rank", item, "score")


# Parts of the split whose pairs a list may not contain, by exclusion mode.
EXCLUDED_PARTS = {"test": ["test"], "train": ["train"], "all": ["train", "validation", "test"]}


def popular_unseen(
    split: DataFrame, n: int = 10, user: str = "user_id", item: str = "movie_id", exclude: str = "test",
) -> DataFrame:
    """Most popular train items per user (distinct train users), excluding the user's own pairs.

    ``exclude`` names the parts whose pairs are left out: ``test`` (the
    default; test items can then never be hits), ``train`` (already seen
    items) or ``all``. A user with t excluded pairs needs at most the n + t
    most popular items as candidates, so candidates are bounded by the
    excluded pairs plus n per user.
    """
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part").isin(EXCLUDED_PARTS[exclude])).select(user, item)
    pop = train.groupBy(item).agg(F.count_distinct(user).alias("score")).where(F.col("score") > 0)
    pos = ordered_index(pop.withColumn("_neg", -F.col("score")), "_neg", [item], "_pos").select("_pos", item, "score")
    n_pop = pos.count()
    users = split.select(user).distinct()
    t_count = test.groupBy(user).agg(F.count(F.lit(1)).alias("_t"))
    hi = F.least(F.lit(n) + F.coalesce(F.col("_t"), F.lit(0)), F.lit(n_pop)) - 1
    cand = (
        users.join(t_count, user, "left")
        .select(user, F.explode(_positions(hi)).alias("_pos"))
        .join(pos, "_pos")
        .join(test, [user, item], "left_anti")
    )
    w = Window.partitionBy(user).orderBy("_pos")
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        user, "rank", item, F.col("score").cast("long")
    )
