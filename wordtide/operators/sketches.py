"""Approximate vocabulary statistics using bounded-size sketches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    zeroifnull,
)

from wordtide.operators.ranges import explode_range
from wordtide.operators.running import running_sum
from wordtide.operators.windows import window_aggregate

# Log2 of the sketch sizes, giving standard errors of 0.8% and 0.55% respectively.
HYPERLOGLOG_BITS = 14
THETA_BITS = 15


def estimate_window_vocabulary_size(
    words: DataFrame, by: str, seconds: int
) -> DataFrame:
    """Return exact ``occurrences`` and a ``distinct_estimate`` of words per group and window."""
    # Hash the words first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("word"), HYPERLOGLOG_BITS)
    aggregates = [
        count("*").alias("occurrences"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    ]
    return window_aggregate(words, "arrived_at", [by], aggregates, seconds)


def find_heavy_hitters(
    words: DataFrame, min_share: float, num_counters: int = 20_000
) -> DataFrame:
    """Return words whose ``count_estimate`` is at least ``min_share`` of the exact ``total``.

    A mergeable frequent-items sketch keeps the error below ``3.5 * total / num_counters`` regardless
    of arrival order. For streams, use complete output mode; the state is a single sketch.
    """
    k = min(num_counters, int(2 / min_share))
    top_k = call_function("approx_top_k", col("word"), lit(k), lit(num_counters))
    summary = words.agg(top_k.alias("top"), count("*").alias("total"))
    estimates = summary.select(inline("top").alias("word", "count_estimate"), "total")
    return estimates.filter(col("count_estimate") >= min_share * col("total"))


@dataclass(frozen=True)
class CountMinSketch:
    """Count-min sketches stored as ``cell`` and ``count`` rows, merged by summing per cell.

    Estimates never undercount. With probability ``1 - exp(-depth)``, the overcount is at most
    ``e / width`` times the total number of occurrences.
    """

    depth: int = 5
    width: int = 1 << 16

    def summarize(self, words: DataFrame, by: str) -> DataFrame:
        """Build one sketch of at most ``depth * width`` rows per group."""
        return words.select(by, self._cell()).groupBy(by, "cell").count()

    def estimate(self, sketches: DataFrame, words: DataFrame) -> DataFrame:
        """Return each distinct word's ``count_estimate`` and the exact ``total`` across all sketches."""
        merged = sketches.groupBy("cell").agg(F.sum("count").alias("count"))
        total = (
            sketches.filter(col("cell") < self.width)
            .agg(zeroifnull(F.sum("count")))
            .scalar()
        )
        cells = words.select("word").distinct().select("word", self._cell())
        # Safe to broadcast: the merged sketch has at most depth * width rows.
        return (
            cells.join(broadcast(merged), "cell", "left")
            .groupBy("word")
            .agg(F.min(zeroifnull("count")).alias("count_estimate"))
            .withColumn("total", total)
        )

    def _cell(self) -> Column:
        """Explode each word into one cell index per sketch row."""
        buckets = (
            pmod(xxhash64(lit(row), "word"), lit(self.width))
            for row in range(self.depth)
        )
        cells = (row * self.width + bucket for row, bucket in enumerate(buckets))
        return explode(array(*cells)).alias("cell")


def build_vocabulary_sketches(words: DataFrame, by: str) -> DataFrame:
    """Build a theta ``sketch`` of each group's distinct words."""
    return words.groupBy(by).agg(
        theta_sketch_agg(xxhash64("word"), THETA_BITS).alias("sketch")
    )


def estimate_vocabulary_overlap(sketches: DataFrame, by: str) -> DataFrame:
    """Estimate pairwise vocabulary union (``union_estimate``) and intersection (``shared_estimate``).

    Returns one row per pair of groups with ``<by>_a`` < ``<by>_b``, computed from the sketches alone.
    """
    groups = running_sum(sketches.select(by), [], [by], lit(1), "place")
    pairs = explode_range(
        groups.toDF(f"{by}_b", "place_b"), lit(1), col("place_b") - 1, "place"
    )
    pairs = pairs.join(groups.toDF(f"{by}_a", "place"), "place")
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"{by}_{side}", f"sketch_{side}"), f"{by}_{side}"
        )
    union = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", THETA_BITS))
    intersection = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        f"{by}_a",
        f"{by}_b",
        union.alias("union_estimate"),
        least(intersection, union).alias("shared_estimate"),
    )
