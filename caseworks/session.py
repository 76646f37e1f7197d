"""Session settings the jobs rely on, and where lineage-cutting checkpoints go."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects. Timestamps are handled as TIMESTAMP_NTZ, so the
# session time zone does not change any result.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "caseworks",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Java runs methods of more than 8000 bytes without compiling them. Row rules of many columns exceed
# that as one method; with this limit Spark splits them.
SPLIT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the work started inside; the session's own values come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared storage). Only
    when the session has none, as in local tests, a fresh local folder is
    created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="caseworks-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    if configured.startswith("file:"):
        configured = configured[len("file:"):]
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for a named intermediate table under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


_SHIPPED_KEY = "spark.caseworks.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per context).

    Steps that run Python in tasks (``mapInPandas``) pickle functions by
    module reference; the package is zipped into the checkpoint folder and
    added with ``addPyFile``, as ``--py-files`` would on submit.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_KEY, "false") == "true" or spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = tempfile.mkdtemp(prefix="pyfiles-", dir=checkpoint_dir(spark)) \
        if checkpoint_dir(spark).startswith("/") else tempfile.mkdtemp(prefix="caseworks-pyfiles-")
    archive = os.path.join(target_dir, "caseworks.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
