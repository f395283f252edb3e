"""Hash-first repeated-row operator equals plain grouping, including hash collisions."""

from faresight.operators.dedupe import duplicate_groups


def test_matches_plain_grouping(spark):
    # Made-up rows: NULLs in different columns hash alike, NaN and -0.0, exact repeats.
    nan = float("nan")
    rows = [
        (None, 1, 1.0), (1, None, 1.0), (1, None, 1.0), (None, 1, 1.0), (None, 1, 1.0),
        (2, 2, nan), (2, 2, nan), (3, 3, -0.0), (3, 3, 0.0), (4, 4, 4.0),
    ]
    df = spark.createDataFrame(rows, "a bigint, b bigint, x double")

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    groups = sorted(map(key, duplicate_groups(df).collect()), key=str)
    plain = df.groupBy("a", "b", "x").count().where("count >= 2")
    assert groups == sorted(map(key, plain.collect()), key=str)
