"""When narrow inputs are spread before CPU-heavy work, and when they are left alone."""

from pyspark.sql import functions as F

from sidelined.operators.parallelism import spread_narrow_input


def test_single_file_scan_is_spread_and_others_are_not(spark, small):
    cores = spark.sparkContext.defaultParallelism
    scan = spark.read.parquet(f"{small}/injury_rows.parquet")
    assert scan.rdd.getNumPartitions() < cores
    assert spread_narrow_input(scan).rdd.getNumPartitions() == cores
    grouped = scan.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
    assert spread_narrow_input(grouped) is grouped
    wide = scan.repartition(cores * 2)
    assert spread_narrow_input(wide) is wide
    assert sorted(spread_narrow_input(scan).collect()) == sorted(scan.collect())
