"""Where jobs write: the configured output folder, else the checkpoint folder."""

from marketlake import session


def test_locations_follow_the_session(spark, tmp_path):
    root = session.checkpoint_root(spark)
    assert session.new_location(spark, "x").startswith(root + "/marketlake/x/")
    spark.conf.set(session.OUTPUT_DIR_CONF, str(tmp_path))
    try:
        first, second = session.new_location(spark, "y"), session.new_location(spark, "y")
        assert first.startswith(f"{tmp_path}/y/") and first != second
    finally:
        spark.conf.unset(session.OUTPUT_DIR_CONF)
