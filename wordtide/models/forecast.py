"""Forecast each topic's record count one window ahead."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    median,
    min_by,
    pmod,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from wordtide.functions.times import window_index

# Candidate per-window exponential decay factors. Training selects the best one for each topic.
DECAY_CANDIDATES = (0.1, 0.3, 0.5, 0.65, 0.8, 0.9)


@dataclass(frozen=True)
class VolumeForecaster:
    """Forecast a topic's volume as its exponentially smoothed level times a seasonal factor.

    Training fits the seasonal factors and the decay for each topic. The input has one
    ``topic, window_start, records`` row for every window, so it grows with time but not traffic.
    """

    window_seconds: int
    cycle_windows: int
    memory_windows: int = 36

    def forecast(self, volumes_df: DataFrame, train_until: Column) -> DataFrame:
        """Return the windows from ``train_until`` onward with a ``forecast`` based only on earlier windows."""
        window_idx = window_index(col("window_start"), self.window_seconds)
        with_phase_df = volumes_df.withColumn(
            "phase", pmod(window_idx, lit(self.cycle_windows))
        )
        is_training = col("window_start") < train_until

        factors_df = self._cycle_factors(with_phase_df.filter(is_training))
        with_factor_df = with_phase_df.join(
            factors_df, ["topic", "phase"], "left"
        ).fillna(1.0, ["factor"])
        candidates_df = self._candidates(with_factor_df)
        best_decays_df = self._best_decays(candidates_df.filter(is_training))
        return (
            candidates_df.filter(~is_training)
            .join(best_decays_df, "topic", "left")
            .filter(col("decay") == coalesce("best_decay", lit(DECAY_CANDIDATES[-1])))
            .select(*volumes_df.columns, "forecast")
        )

    @staticmethod
    def _cycle_factors(train_df: DataFrame) -> DataFrame:
        """Compute seasonal factors: each phase's mean volume relative to the topic's median phase.

        Factors are shrunk toward 1 to the extent that Poisson noise could explain the deviation, so
        low-volume topics do not overfit.
        """
        phases_df = train_df.groupBy("topic", "phase").agg(
            avg("records").alias("mean"), count("*").alias("windows")
        )
        phases_df = phases_df.withColumn(
            "typical", median("mean").over(Window.partitionBy("topic"))
        )
        deviation = try_divide(col("mean"), col("typical")) - 1
        noise = try_divide(lit(4.0), col("typical") * col("windows"))
        factor = 1 + deviation * try_divide(deviation**2, deviation**2 + noise)
        return phases_df.select("topic", "phase", factor.alias("factor"))

    def _candidates(self, volumes_df: DataFrame) -> DataFrame:
        """Compute one ``forecast`` per window and candidate ``decay``."""
        lookback = (
            Window.partitionBy("topic")
            .orderBy("window_start")
            .rowsBetween(-self.memory_windows, -1)
        )
        levels = collect_list(col("records") / col("factor")).over(lookback)
        grid_df = volumes_df.withColumn("levels", levels).withColumn(
            "decay", explode(lit(list(DECAY_CANDIDATES)))
        )
        decay = col("decay")
        weighted_sum = aggregate(
            "levels", lit(0.0), lambda acc, level: acc * decay + level
        )
        total_weight = (1 - decay ** size("levels")) / (1 - decay)
        return grid_df.withColumn(
            "forecast",
            zeroifnull(try_divide(weighted_sum, total_weight)) * col("factor"),
        )

    @staticmethod
    def _best_decays(train_df: DataFrame) -> DataFrame:
        total_abs_error = F.sum(F.abs(col("forecast") - col("records"))).alias("error")
        errors_df = train_df.groupBy("topic", "decay").agg(total_abs_error)
        return errors_df.groupBy("topic").agg(
            min_by("decay", struct("error", "decay")).alias("best_decay")
        )
