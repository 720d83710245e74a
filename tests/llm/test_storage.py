"""Intermediate tables last as long as the process that wrote them."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from orderlens.llm.storage import stored
from orderlens.session import build_session

spark = build_session(master="local[1]", **{"spark.checkpoint.dir": sys.argv[1]})
assert stored(stored(spark.range(5), "numbers"), "again").count() == 5
if sys.argv[2] == "stop":
    spark.stop()
"""


def test_tables_are_deleted_at_the_end(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    for how in ("stop", "leave"):
        folder = tmp_path / how
        (folder / "numbers" / "of-another-run").mkdir(parents=True)
        done = subprocess.run([sys.executable, "-c", JOB, str(folder), how], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
        assert done.returncode == 0 and "Traceback" not in done.stderr, done.stderr
        assert [p.name for p in (folder / "numbers").iterdir()] == ["of-another-run"]
        assert list((folder / "again").iterdir()) == []


SHUFFLES = """
import sys
from pathlib import Path
from time import sleep
from orderlens.llm.storage import stored
from orderlens.session import build_session

local = Path(sys.argv[1]) / "local"
spark = build_session(master="local[1]", **{"spark.checkpoint.dir": sys.argv[1], "spark.local.dir": str(local)})
assert stored(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
for _ in range(50):  # files are deleted in the background
    left = [p.name for p in local.rglob("shuffle_0_*.data")]
    if not left:
        break
    sleep(0.2)
assert not left, left
"""


def test_shuffle_files_go_once_the_rows_are_written(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", SHUFFLES, str(tmp_path)], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
