"""Tests for versioned output storage and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadrisk.sources.collision_store import read_collisions
from roadrisk.sources.tables import read_table, write_table
from roadrisk.sources.versions import VersionedFolder
from roadrisk.workspace import materialize, shared_folder


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    df = write_table(spark.range(3), str(tmp_path), "replace")
    write_table(df.withColumn("id", F.col("id") + 10), str(tmp_path), "replace")
    assert sorted(row.id for row in read_table(spark, str(tmp_path)).collect()) == [
        10,
        11,
        12,
    ]


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "replace")
    failing_df = spark.range(1).where(F.raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        write_table(failing_df, str(tmp_path), "replace")
    assert read_table(spark, str(tmp_path)).count() == 3
    assert write_table(spark.range(5), str(tmp_path), "replace").count() == 5


def test_write_rejects_unversioned_tables_and_unknown_modes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "foreign"), "replace")
    with pytest.raises(ValueError, match="mode"):
        write_table(spark.range(1), str(tmp_path / "new"), "merge")


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    for _ in range(2):
        writer = VersionedFolder(spark, str(tmp_path), keep=2)
        for _ in range(4):
            with writer.new_version():
                pass
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [3, 4, 7, 8]


def test_read_collisions_casts_strings_to_numeric_types(spark, tmp_path):
    string_columns_sql = "SELECT '7' AS collision_id, '2' AS number_of_persons_injured, 'n/a' AS latitude, '-73.5' AS longitude"
    spark.sql(string_columns_sql).write.parquet(str(tmp_path / "table"))
    row = read_collisions(spark, str(tmp_path / "table")).first()
    assert (
        row.collision_id,
        row.number_of_persons_injured,
        row.latitude,
        row.longitude,
    ) == (7, 2, None, -73.5)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_session_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
