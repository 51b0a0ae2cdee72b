"""Build a large column expression once per Spark context and reuse it.

The page parsers are column expressions with thousands of nodes, and in a
classic (non-Connect) session every node is created by a call into the JVM.
They name only fixed input columns, so the same expression serves every
query; building it once saves seconds of driver time per query.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def built_once(build):
    """Cache what ``build(*args)`` returns per running Spark context; ``args`` must be hashable."""
    built: dict = {}

    @functools.wraps(build)
    def cached(*args):
        context = SparkContext._active_spark_context
        key = (id(context), args)
        hit = built.get(key)
        # The context is stored with the value, so its id cannot be reused while cached.
        if hit is None or hit[0] is not context:
            hit = (context, build(*args))
            built[key] = hit
        return hit[1]

    return cached
