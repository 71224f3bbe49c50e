"""Reports on a model's predictions over the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.times import DAY, WEEK, floor_to, shift, utc_date
from barloom.ingest.cleaning import complete_bars
from barloom.models.ensemble import PREDICTION, TreeEnsemble, score
from barloom.models.evaluation import error
from barloom.models.scoring import predict
from barloom.models.splits import BY_SYMBOL
from barloom.operators.ordering import SortedBlocks
from barloom.operators.skew import max_broadcast_rows
from barloom.schemas import BAR_KEY, LABEL
from barloom.session import checkpoint, create_local_df

_RESIDUAL_RANK_ERROR = 1e-4


def rank_top_stocks_per_day(
    features_df: DataFrame, model: TreeEnsemble, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stocks per UTC day, ranked by the prediction at their last bar, with the realized return."""
    closing_predictions = predict(
        features_df.filter(_is_last_bar_in_period(DAY)), model, [LABEL]
    ).withColumn("bar_day", utc_date("bar_time"))
    rank = F.row_number().over(
        Window.partitionBy("bar_day").orderBy(F.desc(PREDICTION), "stock")
    )
    ranked = closing_predictions.select(
        "bar_day", rank.alias("place"), "stock", PREDICTION, LABEL
    )
    return ranked.filter(F.col("place") <= top_n)


def get_weekly_cutoffs(bars: DataFrame) -> list[int]:
    """Return the end of every week with a complete bar, in epoch microseconds (at most 53 values per year)."""
    cutoffs = complete_bars(bars).select(_week_end_micros("bar_time")).distinct()
    return sorted(micros for (micros,) in cutoffs.collect())


def predict_at_cutoffs(
    features_df: DataFrame, model: TreeEnsemble, cutoffs: list[int]
) -> DataFrame:
    """Return each stock's latest prediction as of each cutoff from :func:`get_weekly_cutoffs`, including stale stocks.

    Only each stock's last bar of a week is scored. Its prediction is forward-filled until the stock's next bar.
    """
    spark = features_df.sparkSession

    def build_cutoff_lookup(index_column: str, micros_column: str) -> DataFrame:
        weeks = create_local_df(
            spark, enumerate(cutoffs), f"{index_column} int, {micros_column} bigint"
        )
        return (
            F.broadcast(weeks) if len(cutoffs) <= max_broadcast_rows(spark) else weeks
        )

    weekly_predictions = (
        predict(features_df.filter(_is_last_bar_in_period(WEEK)), model, ["label_time"])
        .withColumns(
            {
                "own_cutoff": _week_end_micros("bar_time"),
                "next_cutoff": _week_end_micros("label_time"),
            }
        )
        .join(build_cutoff_lookup("first", "own_cutoff"), "own_cutoff")
        .join(build_cutoff_lookup("replaced", "next_cutoff"), "next_cutoff", "left")
    )
    cutoff_indices = F.sequence(
        "first", F.coalesce("replaced", F.lit(len(cutoffs))) - 1
    )
    return (
        weekly_predictions.withColumn("number", F.explode(cutoff_indices))
        .join(build_cutoff_lookup("number", "micros"), "number")
        .select(
            F.timestamp_micros("micros").alias("cutoff"),
            "stock",
            F.col("bar_time").alias("last_timestamp"),
            F.col("close_price").alias("last_close"),
            PREDICTION,
            "predicted_price",
        )
    )


def compute_price_bands(
    features_df: DataFrame, model: TreeEnsemble, coverage: float = 0.9
) -> DataFrame:
    """Return a prediction interval for each stock's latest predicted price, spanning ``coverage`` of past residuals."""
    scored = checkpoint(
        predict(features_df, model, [LABEL, "label_time"]).select(
            "stock",
            F.col("close_price").alias("last_close"),
            "predicted_price",
            (-error()).alias("residual"),
            F.isnull("label_time").alias("is_latest"),
        )
    )
    tail_probability = (1 - coverage) / 2
    low, high = scored.approxQuantile(
        "residual", [tail_probability, 1 - tail_probability], _RESIDUAL_RANK_ERROR
    ) or (None, None)
    residual_bounds = {
        "low": F.lit(low).cast("double"),
        "high": F.lit(high).cast("double"),
    }
    return scored.filter("is_latest").select(
        "stock",
        "last_close",
        "predicted_price",
        *(
            residual.alias(f"residual_{bound}")
            for bound, residual in residual_bounds.items()
        ),
        *(
            (F.col("predicted_price") + F.col("last_close") * residual).alias(
                f"price_{bound}"
            )
            for bound, residual in residual_bounds.items()
        ),
    )


def compute_calibration(
    features_df: DataFrame, model: TreeEnsemble, num_bins: int = 10
) -> DataFrame:
    """Split labelled rows into equal-frequency bins by prediction and compare predicted and realized returns.

    For a useful model, ``mean_return`` increases across bins; for a calibrated one, it matches ``mean_prediction``.
    """
    scored = checkpoint(
        score(
            features_df.filter(F.isnotnull(LABEL)),
            {PREDICTION: model},
            [*BAR_KEY, LABEL],
        )
    )
    ranked = SortedBlocks(scored, [PREDICTION, *BY_SYMBOL])
    return (
        ranked.rows.withColumn("place", ranked.row_number() - 1)
        .groupBy(
            F.expr(f"int(place * {num_bins} div {ranked.total}) + 1").alias("group_no")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(PREDICTION).alias("mean_prediction"),
            F.avg(LABEL).alias("mean_return"),
            F.avg((F.col(LABEL) > 0).cast("double")).alias("up_share"),
        )
    )


def _is_last_bar_in_period(period: int) -> Column:
    """Return true where the stock's next bar is in a later period or does not exist. Needs no extra shuffle."""
    return ~floor_to("bar_time", period).eqNullSafe(floor_to("label_time", period))


def _week_end_micros(time_column: str) -> Column:
    return F.unix_micros(shift(floor_to(time_column, WEEK), WEEK))
