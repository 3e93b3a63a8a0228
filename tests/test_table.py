"""Tests for persisted tables and scratch storage."""

from types import SimpleNamespace

import pytest
from tallywharf.scratch import get_checkpoint_dir
from tallywharf.sources.table import Table


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
