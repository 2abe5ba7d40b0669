"""Where jobs keep their outputs, state and checkpoints.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder. Each job gets its own sub-folder, and runs that must not see each
other get their own run id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoWorkspace(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise NoWorkspace("set spark.checkpoint.dir to a folder every executor can reach")
    return value.rstrip("/")


# Version of the layout of job outputs and stream state; a change of layout
# or of what a job stores starts from fresh folders instead of old state.
LAYOUT_VERSION = "v7"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """``<checkpoint dir>/funnelkit/<layout version>/<parts...>``."""
    return "/".join([checkpoint_root(spark), "funnelkit", LAYOUT_VERSION, *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex


def key_for(path: str) -> str:
    """A short stable folder name for an input location."""
    return uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]
