"""Makes this library importable for the Python workers of a cluster."""

from __future__ import annotations

import os
import shutil
import tempfile
import weakref

from pyspark.sql import SparkSession

import churnlens

# The contexts that have the library already.
_SHIPPED: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Send the library to the session's executors, once, so they need no installation."""
    context = spark.sparkContext
    if context in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(churnlens.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="churnlens-library-"), "churnlens")
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), "churnlens"))
    _SHIPPED.add(context)
