from types import SimpleNamespace

import pytest

from fairvalue.session import checkpoint_root


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context))
