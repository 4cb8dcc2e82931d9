"""Plans for sketch-based estimates and models trained on counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wordtide.functions.text import normalized_words, raw_words
from wordtide.models.classifier import LineClassifier
from wordtide.models.forecast import VolumeForecaster
from wordtide.models.themes import HashedLda
from wordtide.operators.records import POSITION_COLUMNS, decode_payloads
from wordtide.operators.sketches import (
    CountMinSketch,
    find_heavy_hitters,
    estimate_vocabulary_overlap,
    build_vocabulary_sketches,
    estimate_window_vocabulary_size,
)
from wordtide.operators.timeline import CLOCK_COL
from wordtide.operators.traffic import compute_delay_quantiles, compute_topic_throughput
from wordtide.operators.words import explode_words
from wordtide.plans.workspace import Workspace
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays
from wordtide.storage import materialize
from wordtide.streaming.clock import with_clock_watermark
from wordtide.streaming.runtime import drain, for_each_batch, write_stream

# Models are trained on records that arrived before this cutoff and applied to the rest.
TRAINING_END = datetime(2024, 3, 1, tzinfo=UTC)


def approx_window_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per topic and minute without keeping the words in state."""
    workspace = Workspace(spark, "vocabulary-size")
    replay = CaptureReader(spark, data_dir).replay(
        "topic_records", "topic", "arrived_at", "payload"
    )
    lines = decode_payloads(with_clock_watermark(replay.with_final_tick()))
    words = explode_words(lines, raw_words, ["topic", CLOCK_COL])
    vocabulary_sizes = estimate_window_vocabulary_size(words, by="topic", seconds=60)
    run_replays(
        [replay],
        lambda: write_stream(vocabulary_sizes, workspace.output, workspace.checkpoint),
    )
    return workspace.results(
        "topic string, window_start timestamp, occurrences bigint, distinct_estimate bigint"
    )


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the topic stream: all words above 0.2% of occurrences, none below 0.1%."""
    workspace = Workspace(spark, "heavy-hitters")
    words = explode_words(
        decode_payloads(CaptureReader(spark, data_dir).stream("topic_records")),
        raw_words,
    )
    report = KeyedTable(
        workspace.path("report"),
        "word string, count_estimate bigint, total bigint",
        ["word"],
    )
    drain(
        for_each_batch(
            find_heavy_hitters(words, min_share=0.0015),
            report.replace,
            workspace.checkpoint,
            "complete",
        )
    )
    return report.read(spark)


def word_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each socket word's frequency in the topics from a stored count-min sketch per topic."""
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "topic-sketches")
    sketch = CountMinSketch()
    topic_words = explode_words(capture.deliveries(), normalized_words, ["topic"])
    workspace.output.write(sketch.summarize(topic_words, by="topic"))
    query_words = explode_words(capture.text_table("socket_lines"), normalized_words)
    return sketch.estimate(
        workspace.results("topic string, cell bigint, count bigint"), query_words
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per topic to help choose a watermark delay."""
    return compute_delay_quantiles(
        CaptureReader(spark, data_dir).table("topic_records")
    )


def folder_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise vocabulary union and intersection sizes from a stored sketch per folder."""
    workspace = Workspace(spark, "folder-sketches")
    words = explode_words(
        CaptureReader(spark, data_dir).file_texts(), normalized_words, ["folder"]
    )
    workspace.output.write(build_vocabulary_sketches(words, by="folder"))
    return estimate_vocabulary_overlap(
        workspace.results("folder string, sketch binary"), by="folder"
    )


def topic_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Predict each held-out record's topic from its words, for content-based routing."""
    lines = decode_payloads(
        CaptureReader(spark, data_dir).records("arrived_at", "payload")
    )
    is_training = col("arrived_at") < train_until
    classifier = LineClassifier.train(lines.filter(is_training), label="topic")
    predictions = classifier.predict(lines.filter(~is_training), "predicted_topic")
    return predictions.select(*POSITION_COLUMNS, "predicted_topic")


def window_volume_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Return actual and forecast record counts per topic and 5-second window, with 1-minute seasonality."""
    forecaster = VolumeForecaster(window_seconds=5, cycle_windows=12)
    deliveries = CaptureReader(spark, data_dir).table("topic_records")
    cutoff = lit(train_until)
    throughput = compute_topic_throughput(
        deliveries, forecaster.window_seconds, start_by=cutoff
    )
    volumes = materialize(
        throughput.select("topic", "window_start", "records"), "volumes"
    )
    return forecaster.forecast(volumes, cutoff)


def file_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run LDA on the text files and return each file's theme distribution and each theme's top words."""
    return HashedLda().describe(CaptureReader(spark, data_dir).file_texts(), "file_id")
