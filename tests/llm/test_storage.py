from contextlib import ExitStack

import pytest

from scoreloom.llm import storage
from scoreloom.llm.storage import qualify_path, scratch_space, stored
from scoreloom.runtime import path_exists


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    assert qualify_path(spark, tmp_path / "a b") == f"file:{tmp_path}/a b"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    # Simulate a cluster file system with a ViewFs mount table.
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert qualify_path(spark, "/data/out") == "viewfs://cluster/data/out"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_scratch_space_deletes_only_its_own_temporary_tables(spark, tmp_path):
    def files_exist(*dfs) -> list[bool]:
        return [path_exists(spark, df.inputFiles()[0]) for df in dfs]

    existing_df = stored(spark.range(3))
    with pytest.raises(OSError), scratch_space(spark):
        outer_df = stored(existing_df)
        with scratch_space(spark):
            inner_df = stored(outer_df)
            result_df = stored(inner_df, f"{tmp_path}/result")
        assert files_exist(outer_df, inner_df) == [True, False]
        raise OSError
    assert (
        files_exist(existing_df, outer_df, result_df) == [True, False, True]
        and result_df.count() == 3
    )


def test_overlapping_writers_restore_session_config(spark):
    spark.conf.set(storage._SHUFFLE_CLEANUP_CONF, "false")
    with ExitStack() as first_writer, ExitStack() as second_writer:
        for writer in (first_writer, second_writer):
            writer.enter_context(storage._shuffle_cleanup_enabled(spark))
        first_writer.close()
        assert spark.conf.get(storage._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(storage._SHUFFLE_CLEANUP_CONF) == "false"
