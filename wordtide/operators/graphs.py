"""Iterative algorithms on undirected word graphs, given as edge lists with ``word_a`` < ``word_b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.operators.lookup import join_lookup
from wordtide.session import settings
from wordtide.storage import materialize

LINKS_PER_SHARD = 100_000
STEPS_PER_CUT = 5
# Each score row holds three numbers, so this limits the broadcast to a few dozen megabytes.
MAX_BROADCAST_SCORES = 1_000_000


def page_rank(
    edges_df: DataFrame, weight: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted degree (``strength``) and weighted PageRank ``score`` of each ``word``.

    A high-degree node's edges are salted across shards and its score is replicated to each shard, so
    no single word skews a task. Iterations use numeric node IDs instead of words.
    """
    directed_df = _to_directed_edges(materialize(edges_df, "links"), weight)
    nodes_df = directed_df.groupBy("word").agg(
        F.sum(weight).alias("strength"),
        ceil(count("*") / LINKS_PER_SHARD).alias("shards"),
    )
    nodes_df = materialize(
        nodes_df.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    num_nodes, num_shards = nodes_df.agg(
        greatest(count("*"), lit(1)), zeroifnull(F.sum("shards"))
    ).first()
    transitions_df = materialize(
        _compute_transition_weights(directed_df, nodes_df, weight), "shares"
    )
    join_hint = "broadcast" if num_shards <= MAX_BROADCAST_SCORES else "merge"

    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    new_score = (1 - damping) / num_nodes + damping * F.sum(col("score") * col("share"))
    scores_df = nodes_df.select("node", "shards", lit(1 / num_nodes).alias("score"))
    # Omit the stage ID from codegen class names so all iterations reuse one compiled, JIT-warmed class.
    with settings(
        edges_df.sparkSession, {"spark.sql.codegen.useIdInClassName": "false"}
    ):
        for steps_left in reversed(range(steps)):
            messages_df = scores_df.select(
                col("node").alias("source"), shard, "score"
            ).hint(join_hint)
            by_target = transitions_df.join(messages_df, ["source", "shard"]).groupBy(
                "node", "shards"
            )
            scores_df = by_target.agg(new_score.alias("score"))
            if steps_left % STEPS_PER_CUT == 0:
                scores_df = materialize(scores_df, "scores")
    return nodes_df.join(scores_df, "node").select("word", "strength", "score")


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``word`` with the minimum word and the size of its connected component.

    Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each iteration shortens paths by a constant factor.
    """
    edges_df = materialize(edges_df.select("word_a", "word_b"), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    sizes_df = materialize(
        edges_df.groupBy("word_a").agg((count("*") + 1).alias("group_size")), "sizes"
    )
    members_df = edges_df.join(sizes_df, "word_a").unionByName(
        sizes_df.withColumn("word_b", col("word_a"))
    )
    return members_df.select(
        col("word_b").alias("word"), col("word_a").alias("group_word"), "group_size"
    )


def _to_directed_edges(edges_df: DataFrame, *keep: str) -> DataFrame:
    """Expand each undirected edge into two directed ``word, other`` rows."""
    directions = (("word_a", "word_b"), ("word_b", "word_a"))
    endpoints = (
        struct(col(src).alias("word"), col(dst).alias("other"))
        for src, dst in directions
    )
    return edges_df.select(inline(array(*endpoints)), *keep)


def _compute_transition_weights(
    directed_df: DataFrame, nodes_df: DataFrame, weight: str
) -> DataFrame:
    """Compute the transition probability (``share``) and ``shard`` of each edge from ``source`` to ``node``."""
    outgoing_df = directed_df.join(nodes_df, "word").select(
        col("node").alias("source"),
        pmod(xxhash64("other"), col("shards")).alias("shard"),
        (col(weight) / col("strength")).alias("share"),
        col("other").alias("word"),
    )
    transitions_df = outgoing_df.join(nodes_df, "word").select(
        "source", "shard", "share", "node", "shards"
    )
    # Partition by target node so contributions are mostly summed map-side, before each iteration's shuffle.
    return transitions_df.hint("rebalance", "node")


def _with_min_neighbour(directed_df: DataFrame) -> DataFrame:
    return join_lookup(
        directed_df,
        directed_df.groupBy("word").agg(F.min("other").alias("least")),
        ["word"],
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_df = _with_min_neighbour(_to_directed_edges(edges_df)).filter(
        col("other") > col("word")
    )
    return directed_df.select(
        least("word", "least").alias("word_a"), col("other").alias("word_b")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    directed_df = _with_min_neighbour(
        edges_df.select(col("word_b").alias("word"), col("word_a").alias("other"))
    )
    child = when(col("other") == col("least"), col("word")).otherwise(col("other"))
    return directed_df.select(
        col("least").alias("word_a"), child.alias("word_b")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_word = _to_directed_edges(edges_df).groupBy("word")
    degrees_df = by_word.agg(
        count("*").alias("links"), F.max(col("other") < col("word")).alias("hangs")
    )
    return degrees_df.filter(col("hangs") & (col("links") > 1)).isEmpty()
