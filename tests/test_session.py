"""Where jobs write their own work."""

import pytest

from charla import session


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch, scratch_dir):
    settings = {"spark.sql.warehouse.dir": scratch_dir}
    monkeypatch.setattr(session, "_conf", lambda _, key: settings.get(key))
    assert session.run_folder(spark, "job").startswith(scratch_dir)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.run_folder(spark, "job")
    settings["spark.checkpoint.dir"] = "hdfs://store/work"
    assert session.run_folder(spark, "job").startswith("hdfs://store/work/")
