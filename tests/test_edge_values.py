"""Hand-worked rows for cases that the tables hold rarely or not at all."""

from __future__ import annotations

from recweave.operators.explore import rating_gender_crosstab


def test_crosstab_keeps_a_rating_given_only_without_gender(spark):
    log = spark.createDataFrame([(1, 10, 5), (2, 10, 3)], "user_id long, movie_id long, rating int")
    viewers = spark.createDataFrame([(1, "F", 25, 1, "1"), (2, None, 25, 1, "1")], "user_id long, gender string, age int, occupation int, zip_code string")
    assert sorted(map(tuple, rating_gender_crosstab(log, viewers).collect())) == [(3, "f", 0), (5, "f", 1)]
