"""Rows are dealt evenly before work that costs much CPU time for each of them."""

from pyspark.sql import functions as F

from plantwatch.operators.parallel import spread_for_cpu


def test_one_row_group_in_many_splits_is_spread(spark, tmp_path):
    path = str(tmp_path / "lines")
    # Made up for the test: texts that don't compress, in one file with one row group.
    spark.range(4000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("line")).write.parquet(path)
    limits = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.files.openCostInBytes": "1k"}
    before = {name: spark.conf.get(name) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        lines = spark.read.parquet(path)
        cores = spark.sparkContext.defaultParallelism
        assert lines.rdd.getNumPartitions() > cores
        rows = [r["count"] for r in spread_for_cpu(lines).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == 4000 and len(rows) >= cores and max(rows) < 4000 / cores * 1.5
