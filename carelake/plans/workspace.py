"""Where jobs keep their outputs: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the cluster names one, else the context's
    checkpoint directory; without either, an error that asks for one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


# Version of the folder layout (stream state, deltas, models).  It is part of every path,
# so a release that changes the layout never resumes from state in the old one.
LAYOUT_VERSION = "v6"


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for outputs derived from ``data_dir``.

    ``<shared root>/<namespace>/<layout version>/<data folder digest>/...``; the
    namespace is the session setting ``carelake.workspace`` (default
    ``carelake``), so separate runs can keep separate outputs.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    namespace = spark.conf.get("carelake.workspace", "carelake") or "carelake"
    return "/".join([shared_root(spark), namespace, LAYOUT_VERSION, tag, *parts])
