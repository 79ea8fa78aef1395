"""Working folders come from the session's own settings."""

from lakeforge.session import checkpoint_dir, scratch_root


def test_checkpoint_and_scratch_follow_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    used = checkpoint_dir(spark)
    assert configured.rstrip("/") in used
    first, second = scratch_root(spark), scratch_root(spark)
    assert first != second and used.rstrip("/") in first
