"""Connected components of a bipartite graph (entities linked by shared values).

The graph is contracted in rounds.  First every value that several
entities share becomes links to one of them.  In each round an entity
then merges into the first of itself and its neighbours, in an order drawn
anew for the round, and links inside a merged entity vanish.  A fixed
share of the entities is expected to vanish each round, whatever the
shape of the graph, so later rounds are small and all rounds together
move a few times the links.  Following the merges back from the last
round gives each entity its component.

Links hold numbers in place of names.  All steps are grouped minimums and
joins, so no value's or entity's links are gathered in one task.  Results
of a round are checkpointed in the shared folder, so lineage stays short
and a lost executor only repeats a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import durable


def merged_once(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """(node, into) for every node of ``links`` (a, b), and the links left between merged nodes."""

    def place(node: str) -> Column:
        # Different numbers have different hashes here, so there are no ties.
        return F.xxhash64(node, F.lit(turn))

    both = links.union(links.select("b", "a"))
    first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", place("b")).alias("near"))
    merges = durable(first.select("node", F.when(place("near") < place("node"), F.col("near")).otherwise(F.col("node")).alias("into")))
    one, other = merges.toDF("a", "to_a"), merges.toDF("b", "to_b")
    moved = links.join(one, "a").select("to_a", "b").join(other, "b").where("to_a <> to_b")
    return merges, durable(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())


def connected_components(edges: DataFrame, entity: str, value: str, max_rounds: int = 10_000) -> DataFrame:
    """Label each entity with the smallest entity of its component.

    ``edges`` holds ``(entity, value)`` links.  Returns ``(entity,
    component, component_size)``.  Runs until no link is left; the number
    of rounds grows with the logarithm of the number of entities.
    """
    pairs = durable(
        edges.select(F.col(entity).alias("e"), F.col(value).alias("v"))
        .where(F.col("e").isNotNull() & F.col("v").isNotNull())
        .distinct()
    )
    names = durable(pairs.select("e").distinct().withColumn("node", F.monotonically_increasing_id()))
    numbered = pairs.join(names, "e").select("node", "v")
    shared = numbered.groupBy("v").agg(F.min("node").alias("b"), F.max("node").alias("_last")).where("b < _last").drop("_last")
    links = durable(numbered.join(shared, "v").where("node <> b").select(F.col("node").alias("a"), "b").distinct())

    rounds = []
    while not links.isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        merges, links = merged_once(links, len(rounds))
        rounds.append(merges)
    roots = names.select("node", F.col("node").alias("root")).limit(0)
    for merges in reversed(rounds):
        later = roots.toDF("into", "further")
        roots = merges.join(later, "into", "left").select("node", F.coalesce("further", "into").alias("root"))
    found = durable(names.join(roots, "node", "left").select("e", F.coalesce("root", "node").alias("root")))
    groups = found.groupBy("root").agg(F.min("e").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return found.join(groups, "root").select(F.col("e").alias(entity), "component", "component_size")
