from travel_analytics.session import TARGET_PARTITION_BYTES, cluster_settings


def test_partitions_follow_input_volume():
    small = cluster_settings(10 * 1024**3)
    large = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
