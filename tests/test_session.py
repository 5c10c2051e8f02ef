"""Session helpers: small inputs are spread over the cores, large ones left alone."""

from spatula.session import spread_rows


def test_small_input_is_spread_and_keeps_its_rows(spark, tmp_path):
    path = str(tmp_path / "one_file")
    spark.range(1000).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    spread = spread_rows(df)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_input_with_enough_tasks_is_returned_as_is(spark):
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread_rows(df) is df
