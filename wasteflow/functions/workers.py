"""Making this package importable by Python workers.

The few operators that run Python inside tasks (the GB/T 32960 walk,
GB2312 encoding, the streaming state functions) pickle functions of this
package by reference, so each Python worker must be able to import it.
On a cluster, ship the package with ``--py-files`` or install it on the
executors.  In local mode the workers are forked by the JVM, which does not
see the driver's ``sys.path``; ``ensure_importable`` adds the package's
folder to the ``PYTHONPATH`` that Spark passes to the workers it starts.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def ensure_importable(spark: SparkSession) -> None:
    """Add this package's parent folder to the Python workers' path."""
    sc = spark.sparkContext
    env = sc.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])
