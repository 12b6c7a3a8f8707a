"""The spark-submit entry point resolves the period and runs the refresh."""

import pytest


def test_module_entry_lists_the_commands():
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run([sys.executable, "-m", "tripmart", "--help"], capture_output=True, text=True, env=env, timeout=120)
    assert out.returncode == 0
    for command in ("refresh", "late-days", "report"):
        assert command in out.stdout
