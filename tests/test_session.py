"""Session helpers: settings are only filled in, the checkpoint folder comes from the session."""

from __future__ import annotations

from storeys.session import DEFAULTS, checkpoint_dir, tune


def test_tune_keeps_existing_settings(spark):
    old = spark.conf.get("spark.sql.adaptive.skewJoin.enabled")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        tune(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
        for key in DEFAULTS:
            assert spark.conf.get(key) is not None
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", old)


def test_checkpoint_folder_is_the_configured_one(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = checkpoint_dir(spark)
    assert folder.startswith(configured) or configured in folder
    assert checkpoint_dir(spark) == folder
