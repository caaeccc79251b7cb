"""Graph algorithms as iterated DataFrame joins.

Graphs here come from incidence relations (an album lists artists, a hit links a
search term to an album). Both algorithms work on the incidence edges directly and
never emit the pairs of nodes that share a group, so a group with a third of all
rows costs a third of the edges, not the square of it. Each iteration's result is
stored in the session's checkpoint folder to keep the lineage short and to survive the
loss of an executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from soundreel.sources.sinks import new_run_dir, write_new_table

#: A graph of this many edges (tens of megabytes) is finished in one task.
FINISH_EDGES = 100_000


def connected_components(edges: DataFrame, max_iterations: int = 200, finish_edges: int = FINISH_EDGES) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Returns ``node,
    label`` for every node that occurs in an edge, where ``label`` is the smallest node
    of its component (strings in binary, that is code point, order). Edges with a null
    end are ignored.

    Contraction: each round ranks the nodes anew by a hash, merges every node into the
    lowest-ranked node among itself and its neighbours, and keeps only the edges
    between different merged nodes. Ranks are random, so a round removes a fixed share
    of the nodes whatever the graph's shape or diameter, and later rounds work on ever
    smaller graphs. Once no more than ``finish_edges`` edges are left, one task merges
    them all, which saves the last ten or more rounds. The merge steps are then followed
    back from the last to the first.

    Each round is written as a table and read back. A checkpoint would keep Spark's size
    estimate of the plan that it cuts, and as every round joins twice, estimates would
    grow to numbers of thousands of digits; a table has its true size, so that Spark can
    also broadcast the small later rounds.
    """
    folder = new_run_dir(edges.sparkSession, "connected_components")
    e = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = e.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    left = write_new_table(_both_ways(e), f"{folder}/edges-0")
    merges: list[DataFrame] = []
    while count := left.count():
        if len(merges) == max_iterations:
            raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
        if count <= 2 * finish_edges:
            merges.append(write_new_table(_merge_in_one_task(left), f"{folder}/merges-{len(merges)}"))
            break
        salt = F.lit(len(merges))
        rank = lambda c: F.struct(F.xxhash64(salt, c).alias("rank"), F.col(c).alias("of"))
        merged = (
            left.groupBy("src").agg(F.min(rank("dst")).alias("low"))
            .select(F.col("src").alias("node"), F.least("low", rank("src"))["of"].alias("into"))
        )
        to = write_new_table(merged, f"{folder}/merges-{len(merges)}")
        merges.append(to)
        left = _both_ways(
            left.join(to.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
            .join(to.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        left = write_new_table(left, f"{folder}/edges-{len(merges)}")
    if not merges:
        return nodes.select("node", F.col("node").alias("label"))
    # A node missing from a later merge had no edge left: it stands for its component.
    final = merges.pop()
    while merges:
        later = final.select(F.col("node").alias("into"), F.col("into").alias("end"))
        final = merges.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
        final = write_new_table(final, f"{folder}/ends-{len(merges)}")
    lowest = final.groupBy("into").agg(F.min("node").alias("label"))
    members = final.join(lowest, "into").select("node", "label")
    return nodes.join(members, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _merge_in_one_task(edges: DataFrame) -> DataFrame:
    """``node, into``: one node of its component for each node of a small graph."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        into: dict = {}

        def top(node):
            while (up := into.setdefault(node, node)) != node:
                into[node] = node = into[up]
            return node

        kind = None
        for batch in batches:
            kind = batch.schema.field("src").type
            for a, b in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
                into[top(a)] = top(b)
        if into:
            nodes = list(into)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], ["node", "into"])

    kind = edges.schema["src"].dataType
    return edges.coalesce(1).mapInArrow(merge, StructType([StructField("node", kind), StructField("into", kind)]))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each edge between different nodes once in either direction."""
    e = edges.filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def co_membership_pagerank(
    incidence: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
) -> DataFrame:
    """PageRank of the weighted co-membership graph of an incidence relation.

    ``incidence`` has columns ``group`` and ``node``. Two nodes are linked with
    weight w(a, b) = number of groups holding both. Returns ``node, rank_value``:
    the vector with sum 1 where
    rank(a) = (1 - d) / N + d * (sum_b rank(b) * w(b, a) / W(b) + D / N),
    W(b) the total weight at b and D the total rank of nodes without neighbours.

    Nodes without neighbours receive no flow, so at the fixed point every node gets
    the same constant c = (1 - d) / N + d * D / N, each such node holds exactly c, and
    summing the equations gives c = (1 - d) / (N - d * n_dangling). What remains is
    the linear system (I - d P^T) rank = c * 1 with P = W / W(row). With rank(a) =
    sqrt(W(a)) * y(a) its matrix becomes symmetric and positive definite, so conjugate
    gradients solve it. The many small components of such graphs share their few
    eigenvalues, and a round settles an eigenvalue wherever it occurs.

    The product P^T v is computed through the groups: with x(b) = v(b) / W(b),
    sum_b x(b) w(b, a) = sum over groups g holding a of (S(g) - x(a)), where S(g) is
    the sum of x over g. With c(a) the number of a's groups, that is
    sum_g S(g) - c(a) x(a): a round is two joins and two aggregations over the
    incidence rows, and pairs of co-members are never listed.
    """
    folder = new_run_dir(incidence.sparkSession, "pagerank")
    inc = write_new_table(incidence.select("group", "node").filter(F.col("node").isNotNull()).distinct(), f"{folder}/incidence")
    sizes = inc.groupBy("group").agg(F.count(F.lit(1)).alias("k"))
    linked = inc.join(sizes, "group").filter(F.col("k") >= 2).select("group", "node", "k")
    linked = write_new_table(linked, f"{folder}/links")
    # w: total edge weight at a node; groups: number of its groups with another member.
    per_node = linked.groupBy("node").agg(F.sum(F.col("k") - 1).alias("w"),
                                          F.count(F.lit(1)).alias("groups"))
    nodes = (inc.select("node").distinct().join(per_node, "node", "left")
             .select("node", F.coalesce("w", F.lit(0)).alias("w"),
                     F.coalesce("groups", F.lit(0)).alias("groups")))
    nodes = write_new_table(nodes, f"{folder}/nodes")
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank_value"))
    n_dangling = nodes.filter(F.col("w") == 0).count()
    c = (1.0 - damping) / (n_nodes - damping * n_dangling)
    links = linked.select("group", "node")
    root = F.sqrt(F.col("w"))

    # Conjugate gradients on the linked nodes; the others hold c.
    state = nodes.filter(F.col("w") > 0).select(
        "node", "w", "groups", F.lit(0.0).alias("y"), (F.lit(c) / root).alias("res"), (F.lit(c) / root).alias("dir"))
    for rank in range(max_iterations):
        share = state.select("node", (F.col("dir") / root).alias("s"))
        group_sum = links.join(share, "node").groupBy("group").agg(F.sum("s").alias("g"))
        through = links.join(group_sum, "group").groupBy("node").agg(F.sum("g").alias("t"))
        along = F.col("dir") - F.lit(damping) * (F.col("t") - F.col("groups") * F.col("dir") / root) / root
        dot = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}_{b}")
        # The products come with the write, so a round reads nothing twice.
        seen = Observation()
        moved = state.join(through, "node").withColumn("along", along).drop("t").observe(
            seen, dot("res", "res"), dot("dir", "along"), dot("res", "along"), dot("along", "along"),
            F.coalesce(F.sum(F.abs("res") * root), F.lit(0.0)).alias("l1"))
        state = write_new_table(moved, f"{folder}/round-{rank}")
        size = seen.get
        if size["l1"] < tolerance:
            ranks = state.select("node", (F.col("y") * root).alias("rank_value"))
            return ranks.unionByName(nodes.filter(F.col("w") == 0).select("node", F.lit(c).alias("rank_value")))
        step = size["res_res"] / size["dir_along"]
        # The next residual's size, from this round's products; the next round measures it anew.
        left = max(size["res_res"] - 2 * step * size["res_along"] + step**2 * size["along_along"], 0.0)
        res = F.col("res") - F.lit(step) * F.col("along")
        state = state.select("node", "w", "groups", (F.col("y") + F.lit(step) * F.col("dir")).alias("y"), res.alias("res"),
                             (res + F.lit(left / size["res_res"]) * F.col("dir")).alias("dir"))
    raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")
