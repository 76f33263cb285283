"""Table schemas for daily price bars."""

from martkit.sources.spec import Field, TableSpec

BAR_KEY = (
    Field("ticker", "string", "The share's symbol, compared exactly"),
    Field("trade_date", "date", "The trading day"),
)
VOLUME = Field("volume", "bigint", "Shares traded")

PRICE_BARS = TableSpec(
    name="price_bars",
    comment="Bars as downloaded; rows with the same ticker and day are copies",
    fields=(*BAR_KEY, Field("close_price", "double", "Null or NaN if unknown"), VOLUME),
)

CLEAN_BARS = TableSpec(
    name="price_bars_clean",
    comment="One bar per ticker and day, with missing closes carried forward",
    fields=(
        *BAR_KEY,
        Field("close_price", "double", "The latest usable close up to this day"),
        Field("close_date", "date", "The day that the close comes from"),
        Field("is_filled", "boolean", "Whether that is an earlier day"),
        VOLUME,
    ),
    key=("ticker", "trade_date"),
)
