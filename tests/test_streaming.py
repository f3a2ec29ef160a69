"""Streaming upsert of explicit ratings: batch results, restarts and snapshot compaction."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from recweave.operators import ratings as rt
from recweave.sources.tables import SCHEMAS
from recweave.streaming import jobs as st


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["movie_ratings"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_upsert_with_restarts_and_compaction_equals_batch(spark, tmp_path, compact_every):
    import datetime as dt

    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up arrivals: repeats, a re-rating, an invalid 0 and 6, a null rating.
    waves = [
        [(1, 10, 4, 100, t), (1, 10, 4, 100, t), (2, 10, 0, 101, t)],
        [(1, 10, 2, 300, t), (2, 11, 5, 120, t), (3, 12, None, 130, t)],
        [(2, 11, 6, 140, t), (4, 13, 3, 150, t)],
        [(4, 13, 5, 90, t), (5, 14, 1, 160, t)],
    ]
    src, tgt, ck = (os.path.join(tmp_path, n) for n in ("source", "target", "checkpoint"))
    for wave in waves:  # one restart of the stream per landed file
        _land(spark, wave, src)
        st.explicit_upsert_stream(spark, src, tgt, ck, compact_every=compact_every)
    got = {(r["user_id"], r["movie_id"]): (r["ratings"], r["rating"], r["last_ts"])
           for r in st.read_explicit_state(spark, tgt).collect()}
    log = spark.createDataFrame([row for w in waves for row in w], SCHEMAS["movie_ratings"])
    want = rt.explicit_ratings(log).collect()
    assert set(got) == {(r["user_id"], r["movie_id"]) for r in want}
    for r in want:
        n, rating, ts = got[(r["user_id"], r["movie_id"])]
        assert math.isclose(rating, r["rating"], abs_tol=1e-12) and ts == r["last_ts"]
    assert got[(1, 10)][0] == 3
    if compact_every:
        assert st._latest_snapshot(spark, tgt) is not None


def test_compaction_is_repeatable(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    src, tgt, ck = (os.path.join(tmp_path, n) for n in ("source", "target", "checkpoint"))
    _land(spark, [(1, 1, 5, 10, t), (1, 2, 3, 11, t)], src)
    st.explicit_upsert_stream(spark, src, tgt, ck, compact_every=0)
    before = sorted(tuple(r) for r in st.read_explicit_state(spark, tgt).collect())
    assert st.compact_explicit_state(spark, tgt) == st.compact_explicit_state(spark, tgt)
    after = sorted(tuple(r) for r in st.read_explicit_state(spark, tgt).collect())
    assert before == after
    assert st.read_explicit_state(spark, tgt).where(F.col("ratings") > 1).count() == 0
