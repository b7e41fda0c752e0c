"""Shared fixtures: one local session for the whole run, and the data folder.

The folder holding the stored extracts (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must import the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), os.environ.get("PYTHONPATH")) if p)
    from apmlake.session import build_session

    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[8]", "apmlake-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.sql.warehouse.dir": str(work / "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for tables a test writes."""
    return str(tmp_path)


def collect(df, order=None):
    """Rows as plain tuples, in a stable order."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr) if order is None else rows
