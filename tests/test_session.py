"""The shared working folder, materialization and file-system helpers."""

import tempfile

from reviewlens.session import (DEFAULT_CONF, is_directory, list_names, materialize, path_exists,
                                run_path, work_dir)


def test_work_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark) == configured.rstrip("/")
    a, b = run_path(spark, "job"), run_path(spark, "job")
    assert a != b and a.startswith(work_dir(spark))


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    for expensive in (False, True):
        out = materialize(df.filter("id % 3 = 0"), expensive=expensive)
        assert sorted(r.id for r in out.collect()) == list(range(0, 100, 3))
        assert "Filter" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_file_system_helpers(spark):
    base = tempfile.mkdtemp(prefix="fs-test-")
    spark.range(3).write.parquet(f"{base}/t")
    assert path_exists(spark, f"{base}/t/_SUCCESS") and not path_exists(spark, f"{base}/missing")
    assert is_directory(spark, f"{base}/t") and not is_directory(spark, f"{base}/t/_SUCCESS")
    assert "_SUCCESS" in list_names(spark, f"{base}/t") and list_names(spark, f"{base}/missing") == []


def test_default_conf_enables_adaptive_execution():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]
