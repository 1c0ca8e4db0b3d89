"""The library stands alone and keeps Python out of the per-row path."""

import ast
import pathlib

import caudal

ROOT = pathlib.Path(caudal.__file__).parent


def _modules():
    return sorted(ROOT.rglob("*.py"))


def test_no_row_at_a_time_python_udfs():
    for path in _modules():
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and ".rdd.map" not in text, path
