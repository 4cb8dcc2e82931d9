"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. An entry's *virtual finish time* is the
source's cumulative size up to that entry, divided by the source's target. Sorting all entries by
finish time interleaves the sources so that every prefix has the target proportions, and the mix is
the prefix that fits the budget. Both cumulative sums are computed in parallel over ranges of the
sort order, so a skewed source is spread across many tasks.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wordtide.llm.documents import document_key, deduplicate_by_key
from wordtide.llm.tasks import map_texts
from wordtide.llm.words import Words
from wordtide.operators.lookup import join_lookup
from wordtide.operators.running import running_aggregate, running_sum
from wordtide.session import get_parallelism
from wordtide.storage import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of mixing sources.

    ``sized`` is the input table of document sizes. ``targets`` has the ``source_size`` and ``target``
    of each ``source``. ``schedule`` has one row per sampled copy of a document, with its ``key``,
    ``source``, ``size``, ``epoch``, ``finish`` time and ``position`` (total size of preceding rows).
    """

    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's source statistics, sampled ``copies`` and their total size (``taken``)."""
        copies = self.schedule.groupBy("key").agg(count("*").alias("copies"))
        with_copies = self.sized.join(copies, "key", "left").fillna(0, ["copies"])
        sampled_size = (col("size") * col("copies")).alias("taken")
        with_targets = join_lookup(with_copies, self.targets, ["source"])
        return with_targets.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "source",
            "copies",
        )

    def take(self, documents: DataFrame, in_order: bool = False) -> DataFrame:
        """Return one full row per sampled copy, given the documents that ``sized`` was computed from.

        ``in_order`` sorts the rows in schedule order, at the cost of an extra shuffle of the texts.
        """
        sampled = deduplicate_by_key(documents, _dedup_key()).join(self.schedule, "key")
        return (sampled.orderBy("position") if in_order else sampled).select("row.*")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(text, lambda texts: pa.array(Words.of(texts).per_text()), "long")


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Materialize each document's ``key``, ``source`` and ``size`` (word count by default).

    Rows are deduplicated on ``doc_id``, ``source`` and ``text``. A null size is treated as 0.
    """
    size = word_count(col("text")) if size is None else size.cast("long")
    sizes = documents.select(
        _dedup_key().alias("key"), col("source").cast("string"), size.alias("size")
    )
    return materialize(
        sizes.groupBy("key", "source").agg(zeroifnull(F.max("size")).alias("size")),
        "sizes",
    )


def mix_sources(
    document_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample documents up to ``budget`` according to the ``weight`` of each ``source``.

    A document is sampled at most ``max_epochs`` times, so a source's target is capped at that multiple
    of its size and the excess is redistributed to the others by weight. Documents are never split:
    each source ends within one document of its target, and the mix never exceeds the budget.

    A null source is treated like any other. Sources without a positive weight and documents of size 0
    are excluded. Ties in finish time are broken by the seeded shuffle, so the result does not depend
    on partitioning.
    """
    if max_epochs < 1 or budget < 0:
        raise ValueError(
            "max_epochs must be at least 1, and the budget must not be negative"
        )
    targets = materialize(
        _allocate_budget(document_sizes, weights, budget, max_epochs), "targets"
    )
    queue = materialize(
        _compute_finish_times(document_sizes, targets, max_epochs, seed), "queue"
    )
    cumulative = running_sum(queue, [], ["finish", "draw", "key"], col("size"), "end")
    schedule = cumulative.filter(col("end") <= budget).withColumn(
        "position", col("end") - col("size")
    )
    return MixResult(document_sizes, targets, schedule.drop("draw", "end"))


def _dedup_key() -> Column:
    return document_key("source", "text")


def _allocate_budget(
    document_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, capped at each source's limit (water-filling).

    Sources saturate in order of ``limit / weight``. For each source, assuming all earlier ones are
    saturated gives a candidate allocation per unit of weight. The actual allocation is their maximum.
    """
    sizes = document_sizes.select("source", "size", lit(0.0).alias("weight"))
    by_source = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    ).groupBy("source")
    sources = by_source.agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    sources = materialize(sources.filter(col("source_size").isNotNull()), "sources")
    limit = col("source_size") * max_epochs
    weight = col("weight")

    # Sum in reverse saturation order, so each total covers a source and all that saturate after it.
    sort_key = (-limit / weight).alias("turn")
    weighted_sources = sources.filter(weight > 0).select(
        "source", sort_key, limit.alias("room"), weight
    )
    suffix_sums = running_aggregate(
        weighted_sources, [], ["turn", "source"], {"room": F.sum, "weight": F.sum}
    )
    (total_capacity,) = weighted_sources.agg(zeroifnull(F.sum("room"))).first()
    (budget_per_weight,) = suffix_sums.agg(
        zeroifnull(F.max((budget - (total_capacity - col("room"))) / weight))
    ).first()
    return sources.select(
        "source",
        "source_size",
        least(limit, weight * budget_per_weight).alias("target"),
    )


def _compute_finish_times(
    document_sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute virtual finish times for each source's queue, up to the entry that reaches its target."""
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    entries = document_sizes.filter(col("size") > 0).withColumn("epoch", epochs)
    random_key = shiftrightunsigned(xxhash64(lit(seed), "epoch", "key"), 1)
    shuffled = entries.withColumns({"draw": random_key, "queued": col("size")})
    # The random keys are uniform, so equal-width ranges give balanced blocks without sampling.
    num_ranges = get_parallelism(document_sizes.sparkSession)
    block_id = col("epoch") * (num_ranges + 1) + floor(
        col("draw") / 2.0**63 * num_ranges
    )
    cumulative = running_aggregate(
        shuffled, ["source"], ["draw", "key"], {"queued": F.sum}, block_id
    )
    with_targets = join_lookup(
        cumulative, targets.filter(col("target") > 0), ["source"]
    )
    selected = with_targets.filter(col("queued") - col("size") < col("target"))
    finish_time = (col("queued") / col("target")).alias("finish")
    return selected.select("key", "source", "size", "epoch", "draw", finish_time)
