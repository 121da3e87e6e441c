from __future__ import annotations

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tablewright import Database
from tablewright.operators.diffs import apply_diff, diff_tables, invert
from tablewright.session import (
    COLLECT_LIMIT,
    collect_bounded,
    clone_session,
    temporary_settings,
)
from tablewright.sources import database as database_module
from tablewright.sources.database import ConcurrentWriteError
from tablewright.sources.files import ParquetFolder, encode_path_segment
from tablewright.sources.scratch import ScratchSpace, get_shared_folder
from tests.support import collect_by_key, create_df, values

JOB_FAILURE = (PySparkException, Py4JJavaError)


def table(spark, text_by_id: dict):
    return create_df(spark, "id bigint, text string", list(text_by_id.items()))


def collect_text_by_id(df) -> dict:
    return collect_by_key(df, "id", "text")


def create_failing_df(spark):
    return spark.range(1).select(
        raise_error("stopped for the test").cast("bigint").alias("id")
    )


def test_publish_is_atomic_across_tables(spark, database):
    database.publish(replace={"a": table(spark, {1: "old"})}, values={"n": 1})
    with pytest.raises(JOB_FAILURE):
        database.publish(
            replace={"a": table(spark, {1: "new"}), "b": create_failing_df(spark)},
            values={"n": 2},
        )

    reopened = Database(spark, database.root)
    assert (
        reopened.table_names,
        collect_text_by_id(reopened.read("a")),
        reopened.value("n"),
    ) == (["a"], {1: "old"}, 1)


def test_earlier_versions_stay_readable(spark, database):
    database.publish(replace={"a": table(spark, {1: "old"})})
    snapshot_df = database.read("a")
    database.publish(replace={"a": snapshot_df.withColumn("text", lit("new"))})
    assert (
        collect_text_by_id(snapshot_df)
        == collect_text_by_id(database.as_of(1).read("a"))
        == {1: "old"}
    )
    database.create_views()
    assert collect_text_by_id(spark.sql("SELECT * FROM a")) == {1: "new"}


def test_database_opens_at_latest_version(spark, database):
    for version in range(1, 19):
        database.publish(values={"n": version})
        assert Database(spark, database.root).value("n") == version


def test_concurrent_publish_rejects_second_writer(spark, database):
    second_writer = Database(spark, database.root)
    database.publish(values={"first": True})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(values={"second": True})
    second_writer.refresh()
    assert (second_writer.value("first"), second_writer.value("second")) == (True, None)


def test_job_retries_on_latest_version_after_write_conflict(spark, database):
    def increment():
        current_value = database.value("n", 0)
        if not current_value:
            Database(spark, database.root).publish(values={"n": 10})
        database.publish(values={"n": current_value + 1})

    database.run_on_latest(increment)
    assert Database(spark, database.root).value("n") == 11


def test_small_folder_compaction_does_not_rewrite_large_folder(
    spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "MAX_FOLDERS", 3)
    large_folder = database.write("t", spark.range(1, 50_000))
    for batch in (
        spark.range(1),
        large_folder,
        spark.range(-1, 0),
        spark.range(-2, -1),
    ):
        database.publish(append={"t": batch})
    assert set(large_folder.read(spark).inputFiles()) < set(
        database.read("t").inputFiles()
    )
    assert database.read("t").distinct().count() == database.read("t").count() == 50_002


def test_appends_and_patches_apply_in_order_across_compactions(
    spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "MAX_FOLDERS", 3)
    rng, state = Random(0), {}
    for step, op in enumerate("aaaappapap"):
        if op == "a":
            new_rows = {
                key: f"step {step}"
                for key in rng.sample(sorted(set(range(20)) - set(state)), 3)
            }
            database.publish(append={"t": table(spark, new_rows)})
            state |= new_rows
        else:
            retained_keys = [key for key in state if rng.random() < 0.7]
            next_state = {
                key: rng.choice([state[key], None, f"step {step}"])
                for key in retained_keys
            }
            database.publish(
                patch={
                    "t": diff_tables(
                        table(spark, state), table(spark, next_state), "id"
                    )
                }
            )
            state = next_state
        assert collect_text_by_id(database.read("t")) == state
    assert collect_text_by_id(database.fetch("t", spark.range(10))) == {
        key: state[key] for key in state if key < 10
    }
    assert (
        len({Path(file_path).parent for file_path in database.read("t").inputFiles()})
        <= 3
    )
    database.compact("t")
    assert collect_text_by_id(database.folder("t").read(spark)) == state


def test_apply_diff_is_idempotent_and_reversible(spark):
    before = {1: "same", 2: "old", 3: None, 4: "gone", 5: None, 7: None}
    after = {1: "same", 2: None, 3: "", 5: None, 6: None}
    diff_df = diff_tables(table(spark, before), table(spark, after), "id")
    patched_df = apply_diff(table(spark, before), diff_df, "id")
    assert values(diff_df, "id") == [2, 3, 4, 6, 7]
    assert (
        collect_text_by_id(patched_df)
        == collect_text_by_id(apply_diff(patched_df, diff_df, "id"))
        == after
    )
    assert collect_text_by_id(apply_diff(patched_df, invert(diff_df), "id")) == before


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    with ScratchSpace(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with ScratchSpace(spark) as inner:
            inner_file = Path(urlparse(inner.keep(spark.range(3)).inputFiles()[0]).path)
            assert inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_path_encoding_prevents_traversal_and_collisions():
    segments = {
        encode_path_segment(text)
        for text in ("..", "a/b", "a_2f_b", "A", "a", "", "*", "a b")
    }
    assert len(segments) == 8
    assert not any(set(segment) & set("./* ") for segment in segments)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), "rows", limit=3)
    with pytest.raises(ValueError, match=f"more than 2 rows; raise {COLLECT_LIMIT}"):
        collect_bounded(clone_session(spark, {COLLECT_LIMIT: "2"}).range(3), "rows")


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        clone = clone_session(spark, {COLLECT_LIMIT: "2"})
    assert (
        clone.conf.get("spark.sql.session.timeZone"),
        spark.conf.get(COLLECT_LIMIT, None),
    ) == ("Asia/Tokyo", None)


def test_table_and_database_can_use_different_filesystems(spark, database, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.link./data", tmp_path.as_uri()
    )
    folder = ParquetFolder.write(spark.range(3), str(tmp_path / "rows"))
    database.publish(
        replace={"t": ParquetFolder("viewfs://elsewhere/data/rows", folder.schema)}
    )
    assert database.read("t").count() == 3 and database.size("t") > 0
