"""Objects sent to workers carry their code."""

import subprocess
import sys

import numpy as np

from dabba.llm.near_copies import Prefixes
from dabba.llm.shipping import broadcast_with_code


def test_objects_load_where_the_package_is_missing(spark):
    shared = broadcast_with_code(spark, Prefixes(np.array([5]), np.array([9]), 0, 80))
    # Isolated mode keeps the current folder and PYTHONPATH off the import path.
    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer).needed(10)); assert 'dabba' not in sys.modules"
    result = subprocess.run([sys.executable, "-I", "-c", code], input=shared.value, capture_output=True, check=True)
    assert result.stdout.strip() == b"8"
