"""Small graphs for the tests."""


def edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src long, dst long")
