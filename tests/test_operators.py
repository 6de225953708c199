"""The general operators on small made-up frames."""

from pyspark.sql import functions as F

from aerolume.operators import (
    nest_ordered,
    share_of_group,
)


def test_share_of_group_with_null_and_zero_totals(spark):
    df = spark.createDataFrame([("g", 3), ("g", 1), ("g", None), ("z", 0), ("n", None)], "g string, v bigint")
    got = [(r["g"], r["v"], r["s"]) for r in share_of_group(df, ["g"], "v", "s").collect()]
    assert sorted(got, key=repr) == sorted(
        [("g", 3, 0.75), ("g", 1, 0.25), ("g", None, None), ("z", 0, None), ("n", None, None)], key=repr
    )


def test_nest_ordered_keeps_order(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 1, "z")], "g string, o int, v string")
    got = {r["g"]: r["items"] for r in nest_ordered(df, ["g"], "o", F.col("v"), "items").collect()}
    assert got == {"k": ["a", "b"], "j": ["z"]}
