"""Dictionary encodings: hand-worked vectors, and a vocabulary far larger than a driver list should be."""

from __future__ import annotations

from pyspark.sql import functions as F

from recweave.operators.encoding import dense_vector, sparse_vector, with_positions
from recweave.operators.features import business_feature_vectors, business_sparse_vectors

BUSINESS = ("business_id string, latitude double, longitude double, stars double, review_count int, city string, state string, categories string")


def test_business_vectors_equal_hand_worked_rows(spark):
    rows = [
        ("a", 1.0, 2.0, 3.5, 7, "Bonn", "B", "Tea; Bar;"),
        ("b", 1.5, None, 4.0, 0, "Aachen", "A", None),
        ("c", 0.0, 0.0, 1.0, 1, "Bonn", None, " ;Cafe;Tea;Tea"),
        ("a", 9.0, 2.0, 3.5, 7, None, "B", "Bar"),
    ]
    out = [(r[0], r[1]) for r in business_feature_vectors(spark.createDataFrame(rows, BUSINESS)).collect()]
    # latitude, longitude, stars, review_count | Aachen, Bonn | A, B | Bar, Cafe, Tea
    assert sorted(out) == [
        ("a", [1.0, 2.0, 3.5, 7.0, 0, 1, 0, 1, 1, 0, 1]),
        ("a", [9.0, 2.0, 3.5, 7.0, 0, 0, 0, 1, 1, 0, 0]),
        ("b", [1.5, 0.0, 4.0, 0.0, 1, 0, 1, 0, 0, 0, 0]),
        ("c", [0.0, 0.0, 1.0, 1.0, 0, 1, 0, 0, 0, 1, 1]),
    ]
    assert business_feature_vectors(spark.createDataFrame([], BUSINESS)).count() == 0


def test_vocabulary_may_have_any_size(spark):
    n = 60_000
    rows = spark.range(n).selectExpr(
        "cast(id as string) as business_id", "1D latitude", "1D longitude", "1D stars", "1 review_count", "lpad(id, 6, '0') city", "'X' state", "'Bar' categories"
    )
    out = business_sparse_vectors(rows).where("business_id in ('0', '123', '59999')").collect()
    assert {r[0]: (r[1]["size"], r[1]["indices"][4:]) for r in out} == {
        i: (n + 6, [4 + int(i), n + 4, n + 5]) for i in ("0", "123", "59999")
    }


def test_sparse_vectors_without_entries(spark):
    df = spark.createDataFrame([("x",), (None,)], "t string")
    coded, size = with_positions(df, "t", F.array, "at")
    out = coded.select("t", sparse_vector([], [("at", size)]).alias("v")).select("t", dense_vector("v").alias("v")).collect()
    assert {r["t"]: r["v"] for r in out} == {"x": [1.0], None: [0.0]}

