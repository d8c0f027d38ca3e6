import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from featurewright.operators import frames


def test_normalize_and_union(spark):
    a = spark.createDataFrame([(1, 2.0)], "`fixed acidity` int, `pH` double")
    b = spark.createDataFrame([(3,)], "`fixed acidity` int")
    na, nb = frames.normalize_names(a), frames.normalize_names(b)
    assert na.columns == ["fixed_acidity", "pH"]
    u = frames.union_tagged({"red": na, "white": nb, "again": na}, "color")
    got = sorted((r.fixed_acidity, r.pH, r.color) for r in u.collect())
    assert got == [(1, 2.0, "again"), (1, 2.0, "red"), (3, None, "white")]


def test_sql_binds_pandas_frames(spark):
    # Figures made up for the test.
    pigs = pd.DataFrame({"year": [1990, 1997, 2003, 2009, 2014], "pig": [20, 18, 489, 675, 1776]})
    chickens = spark.createDataFrame(pd.DataFrame({"year": [1990, 1997, 2003, 2009, 2014], "chicken": [250, 326, 589, 1241, 2118]}))
    big = frames.sql(spark, "SELECT year FROM {p} WHERE pig > 100", p=pigs)
    assert sorted(r.year for r in big.collect()) == [2003, 2009, 2014]
    joined = frames.sql(spark, "SELECT p.pig, c.chicken FROM {p} p JOIN {c} c ON p.year = c.year ORDER BY p.pig", p=pigs, c=chickens)
    assert [tuple(r) for r in joined.collect()] == [(18, 326), (20, 250), (489, 589), (675, 1241), (1776, 2118)]


def test_time_grid_is_regular(spark):
    g = frames.time_grid(spark, dt.datetime(2018, 4, 9), 3, dt.timedelta(days=1, minutes=1))
    got = [r.us for r in g.select(F.unix_micros("ts").alias("us")).collect()]
    start = int(dt.datetime(2018, 4, 9, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    step = (86400 + 60) * 1_000_000
    assert got == [start, start + step, start + 2 * step]


def test_indexed_round_trip(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k long, v double")
    psdf = frames.to_indexed(df, "k")
    assert float(psdf["v"].sum()) == 30.0
    back = frames.from_indexed(psdf, "k")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 10.0), (2, 20.0)]


def test_user_functions(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "a double, b double")
    sq = frames.apply_columns(df, lambda s: s * s, "double").collect()
    assert [(r.a, r.b) for r in sq] == [(1.0, 4.0), (9.0, None)]
    plus = frames.scalar_udf(lambda x: None if x is None else x + 1, "double")
    assert [r.c for r in df.select(plus("a").alias("c")).collect()] == [2.0, 4.0]
    kept = frames.apply_batch(df, lambda p: p[p["a"] > 2], "a double, b double").collect()
    assert [(r.a, r.b) for r in kept] == [(3.0, None)]
