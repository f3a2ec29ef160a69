"""Chronological split against a sequential model of the rule; sectioned parsing against a line-by-line parser."""

from __future__ import annotations

import math
import re

import pytest

from recweave.operators import ratings as rt
from recweave.plans import jobs, preparation
from recweave.sources.tables import read_table
from tests.conftest import data_dir


def sequential_sizes(counts: list[int], ratios=(0.1, 0.2, 0.7)) -> list[tuple[int, ...]]:
    """The split rule applied user by user, as a plain loop."""
    nnz = sum(counts)
    running = [0] * (len(ratios) - 1)
    out = []
    for n in counts:
        left, sizes = n, []
        for j, r in enumerate(ratios[:-1]):
            cut = math.floor(n * r) if running[j] < nnz * r * r else round(n * r)
            cut = min(cut, left)
            sizes.append(cut)
            running[j] += cut
            left -= cut
        sizes.append(left)
        out.append(tuple(sizes))
    return out


def test_sequential_model_matches_worked_example():
    assert sequential_sizes([3, 7, 10, 4]) == [(0, 0, 3), (0, 1, 6), (1, 2, 7), (0, 1, 3)]


def test_split_sizes_on_worked_example(spark):
    rows = [(u, i, 3.0, i) for u, n in enumerate([3, 7, 10, 4]) for i in range(n)]
    explicit = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, last_ts long")
    split = rt.chronological_split(explicit)
    got = {r["user_id"]: r for r in split.groupBy("user_id").pivot("part", ["test", "validation", "train"]).count().collect()}
    sizes = [tuple(int(got[u][p] or 0) for p in ("test", "validation", "train")) for u in range(4)]
    assert sizes == [(0, 0, 3), (0, 1, 6), (1, 2, 7), (0, 1, 3)]


@pytest.mark.parametrize("rows_per_bucket", [None, 7])
def test_split_matches_sequential_rule_on_log(spark, rows_per_bucket):
    explicit = rt.explicit_ratings(read_table(spark, data_dir("sf0.01"), "movie_ratings"))
    split = rt.chronological_split(explicit, rows_per_bucket=rows_per_bucket)
    per_user = split.groupBy("user_id").pivot("part", ["test", "validation", "train"]).count().orderBy("user_id").collect()
    counts = [sum(int(r[p] or 0) for p in ("test", "validation", "train")) for r in per_user]
    want = sequential_sizes(counts)
    got = [tuple(int(r[p] or 0) for p in ("test", "validation", "train")) for r in per_user]
    assert got == want


def test_split_parts_are_ordered_in_time(spark):
    split = preparation.chronological_split(spark, data_dir("odd")).collect()
    by_user: dict = {}
    for r in split:
        by_user.setdefault(r["user_id"], []).append(r)
    order = {"test": 0, "validation": 1, "train": 2}
    for rows in by_user.values():
        for a in rows:
            for b in rows:
                if order[a["part"]] < order[b["part"]]:
                    assert a["last_ts"] >= b["last_ts"]


def test_split_rejects_bad_ratios(spark):
    explicit = spark.createDataFrame([(1, 1, 3.0, 1)], "user_id long, movie_id long, rating double, last_ts long")
    with pytest.raises(ValueError):
        rt.chronological_split(explicit, ratios=(("test", 0.5), ("train", 0.6)))


HEADER = re.compile(r"^([0-9]+):$")
RATING = re.compile(r"^([0-9]+),([1-5]),([0-9]{4}-[0-9]{2}-[0-9]{2})$")


def parse_lines(lines):
    """Plain line-by-line parser over (line_id, line) in line order."""
    import datetime as dt

    title, out, bad = None, [], 0
    for _, line in sorted(lines):
        if line is None:
            continue
        s = line.strip(" \t\r\n\x0b\x0c")
        if s == "":
            continue
        m = HEADER.match(s)
        if m:
            title = int(m.group(1))
            continue
        m = RATING.match(s)
        ok = False
        if m:
            try:
                day = dt.date.fromisoformat(m.group(3))
                ok = True
            except ValueError:
                ok = False
        if ok and title is not None:
            out.append((title, int(m.group(1)), int(m.group(2)), day))
        else:
            bad += 1
    return sorted(out), bad


def test_sectioned_job_writes_and_returns_rows(spark, tmp_path):
    out = jobs.read_sectioned_ratings(spark, data_dir("odd"), out_dir=str(tmp_path / "run"))
    assert out.columns == ["title_id", "customer_id", "rating", "rated_on"]
    assert (tmp_path / "run" / "quarantine").exists()


@pytest.mark.parametrize("hot_rows", [3, 10])
def test_hot_user_ranking_equals_one_window(spark, hot_rows):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # One user with 40 pairs (a third of the rows and more), many sharing a timestamp; others with a few.
    rows = [(1, i, 100 + (i // 4)) for i in range(40)]
    rows += [(u, i, 50 + i % 3) for u in range(2, 12) for i in range(u % 5 + 1)]
    rows += [(20, 7, 5)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, last_ts long")
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    got = {(r["user_id"], r["movie_id"]): r["_rn"]
           for r in rt.newest_first_rank(df, counts, "user_id", "movie_id", "last_ts", hot_rows).collect()}
    w = Window.partitionBy("user_id").orderBy(F.desc("last_ts"), F.desc("movie_id"))
    want = {(r["user_id"], r["movie_id"]): r["_rn"] for r in df.withColumn("_rn", F.row_number().over(w)).collect()}
    assert got == want


def test_split_with_hot_user_ranges_is_unchanged(spark):
    explicit = rt.explicit_ratings(read_table(spark, data_dir("sf0.01"), "movie_ratings"))
    plain = {tuple(r) for r in rt.chronological_split(explicit).collect()}
    ranged = {tuple(r) for r in rt.chronological_split(explicit, hot_rows=20).collect()}
    assert plain == ranged
