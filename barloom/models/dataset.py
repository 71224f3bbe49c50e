"""Build the training table and encode it as model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import TooFewRowsError
from barloom.features.compute import add_indicators
from barloom.features.frame import FEATURES, feature_frame, get_numeric_feature_columns
from barloom.features.indicators import next_return
from barloom.functions.text import quoted
from barloom.ingest.cleaning import complete_bars
from barloom.models.ensemble import INDICATOR_PREFIX
from barloom.models.registry import FEATURE_LIST_SCHEMA, load_feature_list
from barloom.models.splits import HoldoutSplit
from barloom.operators.ordering import SortedBlocks
from barloom.operators.skew import lookup_join
from barloom.schemas import BAR_KEY, LABEL
from barloom.session import (
    MAX_DENSE_CELLS,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_local_df,
)
from barloom.sources.tables import WIDE_NUMERIC_OPTIONS, write_parquet
from barloom.symbols import DEFAULT_MARKET, MarketSymbols

MIN_TRAINING_ROWS = 10

# All vector values share one Parquet column, where prices repeat as lag features. Zstandard compresses these better.
_VECTOR_WRITE_OPTIONS = {
    **WIDE_NUMERIC_OPTIONS,
    "parquet.enable.dictionary#features.indices.list.element": "true",
    "compression": "zstd",
}


def require_min_training_rows(count: int) -> None:
    """Raise :class:`TooFewRowsError` if ``count`` labelled rows are too few to train on."""
    if count < MIN_TRAINING_ROWS:
        raise TooFewRowsError(
            f"Training needs at least {MIN_TRAINING_ROWS} labelled rows; there are {count}."
        )


def training_labels(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Return the key, ``label_time`` and label of every :func:`training_table` row, without computing features."""
    closes = (
        complete_bars(bars).filter(market.is_tradable()).select(*BAR_KEY, "close_price")
    )
    return (
        add_indicators(closes, next_return())
        .filter(F.isnotnull(LABEL))
        .select(*BAR_KEY, "label_time", LABEL)
    )


def labelled_keys(bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET) -> DataFrame:
    """Return the key and ``label_time`` of every :func:`training_table` row, without computing features."""
    return training_labels(bars, market).drop(LABEL)


def labelled_features(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    symbols: Column | None = None,
) -> DataFrame:
    """Return the labelled feature rows of tradable stocks, optionally filtered by the ``symbols`` predicate."""
    symbol_filter = (
        market.is_tradable() if symbols is None else market.is_tradable() & symbols
    )
    return feature_frame(bars, market, symbols=symbol_filter).filter(F.isnotnull(LABEL))


def training_table(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    symbols: Column | None = None,
) -> DataFrame:
    """Return :func:`labelled_features` with null features filled with 0, so warm-up rows are also used in training."""
    labelled_df = labelled_features(bars, market, symbols)
    feature_columns = set(get_numeric_feature_columns(labelled_df))
    return labelled_df.selectExpr(
        *(
            (
                f"coalesce(double({quoted(n)}), 0) AS {quoted(n)}"
                if n in feature_columns
                else quoted(n)
            )
            for n in labelled_df.columns
        )
    )


def build_table_and_split(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> tuple[DataFrame, HoldoutSplit]:
    """Return the lazy :func:`training_table` and its holdout split by symbol, computed from the labels alone."""
    table, split = run_concurrently(
        bars.sparkSession,
        lambda: training_table(bars, market),
        lambda: HoldoutSplit(labelled_keys(bars, market).select(*BAR_KEY)),
    )
    return table, split


def build_table_and_labels(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`training_table` for boosting and its materialised :func:`training_labels`.

    The features take about 15 times as much space as the bars, so they are materialised only if they are small enough
    for a dense fit. Otherwise they are recomputed on every read.
    """
    spark = bars.sparkSession
    folder = new_scratch_path(spark, "prepared")
    if bars.count() * len(FEATURES) <= MAX_DENSE_CELLS.get(spark):
        table = write_parquet(
            training_table(bars, market), folder, WIDE_NUMERIC_OPTIONS
        )
        return table, table.select(*BAR_KEY, "label_time", LABEL)
    table, labels = run_concurrently(
        spark,
        lambda: training_table(bars, market),
        lambda: write_parquet(
            training_labels(bars, market), folder, {"compression": "zstd"}
        ),
    )
    return table, labels


class InputLayout:
    """The layout of a model's input vector: numeric features, then one-hot stock indicators in code point order.

    ``stocks`` has one row per stock, or is None for a model without stock indicators.
    """

    def __init__(
        self,
        spark: SparkSession,
        numeric_columns: Sequence[str],
        stocks: DataFrame | None = None,
    ) -> None:
        self._spark, self._slots = spark, None
        self.numeric = list(numeric_columns)
        self.width = len(numeric_columns)
        if stocks is not None:
            blocks = SortedBlocks(stocks, ["stock"])
            self._slots = blocks.rows.select(
                "stock",
                (blocks.row_number() + self.width - 1).cast("int").alias("slot"),
            )
            self.width += blocks.total

    def feature_list(self) -> DataFrame:
        """Return the vector index (``slot``) and name (``feature``) of every input."""
        numeric_features = create_local_df(
            self._spark, enumerate(self.numeric), FEATURE_LIST_SCHEMA
        ).coalesce(1)
        if self._slots is None:
            return numeric_features
        return numeric_features.union(
            self._slots.select("slot", F.concat(F.lit(INDICATOR_PREFIX), "stock"))
        )

    def with_slots(self, table: DataFrame) -> DataFrame:
        """Add the ``slot`` of each row's stock indicator, or -1 if the model has none."""
        if self._slots is None:
            return table.withColumn("slot", F.lit(-1))
        return lookup_join(table, self._slots, ["stock"])

    def write_vectors(
        self, table: DataFrame, keep_columns: Sequence[str], folder: str
    ) -> DataFrame:
        """Write a training table's ``keep_columns`` and its inputs as a ``features`` vector, and read them back.

        Each vector stores the numeric features and a single indicator, so its size does not grow with the stock count.
        """
        indices = list(map(str, range(len(self.numeric))))
        values = list(map(quoted, self.numeric))
        if self._slots is not None:
            table = self.with_slots(table)
            indices = [*indices, "slot"]
            values = [*values, "1D"]
        # The underlying struct representation of a sparse MLlib vector.
        vector_expr = (
            f"named_struct('type', 0Y, 'size', {self.width}, "
            f"'indices', array({', '.join(indices)}), 'values', array({', '.join(values)}))"
        )
        table.selectExpr(*keep_columns, f"{vector_expr} AS features").write.options(
            **_VECTOR_WRITE_OPTIONS
        ).parquet(folder)
        return self._spark.read.schema(
            table.select(*keep_columns).schema.add("features", VectorUDT())
        ).parquet(folder)


def write_vectors(
    bars: DataFrame, folder: str, market: MarketSymbols = DEFAULT_MARKET
) -> None:
    """Write each training row as a sparse MLlib vector with its ``bar_id`` and label, and write the feature list."""
    table, stocks = run_concurrently(
        bars.sparkSession,
        lambda: training_table(bars, market),
        lambda: checkpoint(labelled_keys(bars, market).select("stock").distinct()),
    )
    layout = InputLayout(table.sparkSession, get_numeric_feature_columns(table), stocks)
    run_concurrently(
        table.sparkSession,
        lambda: layout.write_vectors(table, ["bar_id", LABEL], f"{folder}/vectors"),
        lambda: layout.feature_list().write.parquet(f"{folder}/features"),
    )


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_vectors`, with ``features`` as an MLlib vector column."""
    schema = StructType.fromDDL(f"bar_id bigint, {LABEL} double").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(f"{folder}/vectors")


def describe_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and maximum absolute value of each slot in the stored vectors."""
    vectors = read_vectors(spark, folder)
    vector_struct = F.unwrap_udt("features")
    abs_value = F.abs("value")
    return (
        vectors.select(
            F.inline(
                F.arrays_zip(vector_struct["indices"], vector_struct["values"])
            ).alias("slot", "value")
        )
        .groupBy("slot")
        .agg(
            F.try_divide(F.sum(abs_value), F.lit(vectors.count())).alias("mean_abs"),
            F.max(abs_value).alias("max_abs"),
        )
        .join(load_feature_list(spark, folder), "slot")
        .select("slot", "feature", "mean_abs", "max_abs")
    )


def align_to_feature_list(df: DataFrame, feature_list: DataFrame) -> DataFrame:
    """Return the inputs for a model with this feature list in long format, with one row per ``df`` row and slot."""
    numeric_columns = get_numeric_feature_columns(df)
    column_positions = create_local_df(
        df.sparkSession, enumerate(numeric_columns), "place int, feature string"
    )
    slots = feature_list.join(F.broadcast(column_positions), "feature", "left")
    exploded = df.selectExpr(
        "stock",
        f"array({', '.join(map(quoted, numeric_columns))}) AS features",
        f"explode(sequence(0, {max(feature_list.count() - 1, 0)})) AS slot",
    )
    matches_stock = F.col("feature") == F.concat(F.lit(INDICATOR_PREFIX), "stock")
    value = F.when(
        F.col("feature").startswith(INDICATOR_PREFIX), matches_stock.cast("double")
    ).otherwise(F.coalesce(F.get("features", "place"), F.lit(0.0)))
    return lookup_join(exploded, slots, ["slot"]).select(
        "stock", "slot", "feature", value.alias("input_value")
    )
