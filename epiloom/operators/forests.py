"""Root lookup by pointer jumping, for trees of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, struct

from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize_with_metric, working_tables

# Each pass doubles the distance covered, so only a cycle can exceed this limit.
_MAX_ITERATIONS = 40


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Add `root` and `hops` to rows `(node, parent, ...)`, where a root's parent is null.

    Every parent must itself be a node. In each pass an unresolved node jumps to the furthest known
    ancestor of its own furthest known ancestor, so depth d takes about log2(d) passes.
    """
    with working_tables(nodes.sparkSession) as materialize_result:
        return materialize_result(_jump_to_roots(nodes))


def _jump_to_roots(nodes: DataFrame) -> DataFrame:
    is_root = col("parent").isNull()
    paths = nodes.withColumns(
        {
            "root": coalesce("parent", "node"),
            "hops": (~is_root).cast("long"),
            "_done": is_root,
        }
    )
    resolved = None
    for _ in range(_MAX_ITERATIONS):
        paths, unresolved_count = materialize_with_metric(
            paths, count_if(~col("_done"))
        )
        all_paths = paths if resolved is None else resolved.unionByName(paths)
        if not unresolved_count:
            return all_paths.select(*nodes.columns, "root", "hops")
        resolved = all_paths.filter("_done")
        ancestors = all_paths.select(
            col("node").alias("root"), struct("root", "hops", "_done").alias("_next")
        )
        updates = {
            "root": col("_next.root"),
            "hops": col("hops") + col("_next.hops"),
            "_done": col("_next._done"),
        }
        joined = salted_join(
            paths.filter(~col("_done")), ancestors, ["root"], by=["node"]
        )
        paths = joined.withColumns(updates).drop("_next")
    raise ValueError("the parent pointers form a cycle")
