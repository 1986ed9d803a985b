"""Work folders come from the session's shared checkpoint folder and never repeat."""

from __future__ import annotations

import os

import pytest

from tarmac.workspace import CHECKPOINT_DIR, discard, fresh_dir, shared_dir


def test_fresh_dirs_live_under_the_shared_folder_and_differ(spark):
    base = spark.conf.get(CHECKPOINT_DIR)
    assert shared_dir(spark) == base.rstrip("/")
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base.rstrip('/')}/tarmac/job/") and second.startswith(f"{base.rstrip('/')}/tarmac/job/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_only_own_folders_are_discarded(spark, tmp_path):
    path = fresh_dir(spark, "job")
    spark.range(3).write.parquet(path)
    discard(spark, path)
    assert not os.path.exists(path)
    for other in (path, str(tmp_path), shared_dir(spark)):
        with pytest.raises(ValueError):
            discard(spark, other)
    assert tmp_path.exists()
