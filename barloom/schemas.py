"""Column names and table schemas shared across the package."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("bar_id", "stock", "bar_time")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS)
FEED_COLUMNS = ("feed_id", "polled_at", "stock", "bar_time", *VALUE_COLUMNS)

# Sort order within a symbol; bar_id only needs to break ties between bars with the same symbol and timestamp.
BAR_ORDER = ("bar_time", "bar_id")

LABEL = "target_return"

# CSV header names and the table columns they map to.
CSV_TIME = "Datetime"
CSV_VALUES = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
CSV_COLUMNS = {CSV_TIME: "bar_time", **CSV_VALUES}

_BAR_FIELDS = "stock string, bar_time timestamp, " + ", ".join(
    f"{name} double" for name in VALUE_COLUMNS
)

TABLE_SCHEMAS = {
    "bars": f"bar_id bigint, {_BAR_FIELDS}",
    "bar_feed": f"feed_id bigint, polled_at timestamp, {_BAR_FIELDS}",
    "symbol_files": "file_name string, file_text string",
    "watchlist": "stock string, added_at timestamp",
    "quote_responses": "response_id bigint, stock string, polled_at timestamp, http_status int, body string",
    "market_symbols": "stock string, kind string, is_optional boolean",
    "model_versions": (
        "model_version bigint, stage string, created_at timestamp, feature_columns array<string>"
    ),
    "model_trees": (
        "model_version bigint, tree_no int, split_feature array<int>, threshold array<double>, "
        "left_child array<int>, right_child array<int>, leaf_value array<double>"
    ),
}
