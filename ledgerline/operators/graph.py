"""Address graphs of one day's transfers: connected components and hop reach.

Both are iterative DataFrame joins.  Each round's result is written as a
Parquet table under the session's checkpoint folder and read back, so lineage
stays short however many rounds run, and a lost executor recomputes one
round, not the whole history.  A round's copy is removed once the next
round is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage, remove_staged, stage


def _star_minimum(pairs: DataFrame) -> DataFrame:
    """``(u, v)`` with ``m``, the smallest of ``u`` and all its ``v``.  The minimum is
    aggregated first and joined back, so a hub's neighbours need not meet in one task."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the smallest of the node's neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them.  Edges run
    from the larger end ``u`` to the smaller ``v``."""
    found = _star_minimum(edges)
    return (
        found.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()
    )


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that an
    edge links to a smaller one, directly or not.  Roots themselves have no row.

    Alternates large-star and small-star steps until the edges form one star for each
    component.  Every round at least contracts long chains by a factor, whatever their
    names, so the number of rounds grows with the logarithm of the chain length.  Each
    round is written under the checkpoint folder; its edge count and checksum come
    from that write, so a round is one job."""
    spark = edges.sparkSession
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b")
    present, path = stage(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "graph-edges")
    before = None
    while True:
        seen = Observation()
        step = _small_star(_large_star(present)).observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("sum")
        )
        after, after_path = stage(step, "graph-edges")
        remove_staged(spark, path)
        present, path = after, after_path
        state = (seen.get["n"], seen.get["sum"])
        if state == before:
            return present.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per address touching an edge: ``component`` (smallest address text in its
    component, by code point) and ``size`` (addresses in the component)."""
    nodes = edges.select(F.explode(F.array(src, dst)).alias("node"), F.array(src, dst).alias("_e")).where(
        "_e[0] IS NOT NULL AND _e[1] IS NOT NULL"
    ).select("node").distinct()
    labels = nodes.join(component_roots(edges, src, dst), "node", "left").select(
        "node", F.coalesce("root", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("address"), F.col("label").alias("component"), "size"
    )


def busiest_sender(edges: DataFrame, src: str = "src") -> DataFrame:
    """The one source with the most edges (ties by smallest text), as a one-row frame."""
    return (
        edges.where(F.col(src).isNotNull())
        .groupBy(F.col(src).alias("address"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("address").asc())
        .limit(1)
        .select("address")
    )


def hop_reach(edges: DataFrame, seeds: DataFrame, max_hops: int = 3, src: str = "src", dst: str = "dst") -> DataFrame:
    """Addresses reachable from ``seeds`` by 1 to ``max_hops`` directed edges, with the
    fewest hops needed; seeds themselves are left out.  Breadth-first: each round
    joins only the newest frontier to the (de-duplicated) edges, and the walk
    stops early when a frontier is empty (counted on the frontier's write).  A small frontier (the single seed)
    is broadcast by size, so a hub's edges are never gathered in one task."""
    e = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).where(
        F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    ).distinct()
    e = cut_lineage(e, "graph-edges")
    reached = cut_lineage(seeds.select("address").distinct().withColumn("hops", F.lit(0)), "graph-reach")
    frontier = reached
    for k in range(1, max_hops + 1):
        nxt = (
            frontier.join(e, frontier["address"] == e["_src"])
            .select(F.col("_dst").alias("address"))
            .distinct()
            .join(reached, "address", "left_anti")
            .withColumn("hops", F.lit(k))
        )
        found = Observation()
        nxt = cut_lineage(nxt.observe(found, F.count(F.lit(1)).alias("n")), "graph-reach")
        if found.get["n"] == 0:
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached.where(F.col("hops") > 0).select("address", F.col("hops").cast("int").alias("hops"))


# DuckDB statements for one day's native-transfer graph (``$from_date`` and
# ``$to_date`` bound the day): components by recursive reachability, and
# three-hop reach from the busiest token sender.
def _native_edges_sql() -> str:
    from ledgerline.operators.ledger import TRANSFERS_EXTERNAL_SQL, TRANSFERS_INTERNAL_SQL

    return f"""SELECT from_address AS a, to_address AS b FROM ({TRANSFERS_EXTERNAL_SQL} UNION ALL {TRANSFERS_INTERNAL_SQL})
               WHERE from_address IS NOT NULL AND to_address IS NOT NULL"""


TRANSFER_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({_native_edges_sql()}) UNION SELECT b, a FROM ({_native_edges_sql()})),
reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a)
SELECT node AS address, min(other) AS component, count(DISTINCT other) AS size FROM reach GROUP BY node
"""

ADDRESS_HOP_REACH_SQL = """
WITH RECURSIVE day AS (
  SELECT from_address, to_address FROM token_transfers
  WHERE block_timestamp >= TIMESTAMPTZ '$from_date 00:00:00+00'
    AND block_timestamp < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY),
seed AS (SELECT from_address AS address FROM day GROUP BY from_address ORDER BY count(*) DESC, from_address LIMIT 1),
e AS (SELECT DISTINCT from_address AS a, to_address AS b FROM day),
walk(address, hops) AS (SELECT address, 0 FROM seed
                        UNION SELECT e.b, w.hops + 1 FROM walk w JOIN e ON w.address = e.a WHERE w.hops < 3)
SELECT address, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE address NOT IN (SELECT address FROM seed) GROUP BY address
"""
