from clickweave.session import DEFAULT_CONF, checkpoint_root, scratch_path


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-") and first != second


def test_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert DEFAULT_CONF["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
