"""Independent DuckDB reference queries for the price jobs' output with default arguments."""

_BARS = """(
    SELECT DISTINCT ticker, trade_date, if(isfinite(close_price), close_price, NULL) AS close_price,
           volume FROM price_bars)"""
_CHARTED = f"(FROM {_BARS} WHERE trade_date BETWEEN '2020-01-01' AND '2024-12-30')"
_PRICED = f"(FROM {_BARS} WHERE close_price > 0)"
_SERIES = "WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)"
_AVERAGES = ", ".join(
    f"""if(count(close_price) OVER (series ROWS {length - 1} PRECEDING) = {length},
           avg(close_price) OVER (series ROWS {length - 1} PRECEDING), NULL) AS sma{length}"""
    for length in (20, 50)
)

PRICE_TREND = f"SELECT *, {_AVERAGES} FROM {_CHARTED} {_SERIES}"

LATEST_PRICE_TREND = f"""
    SELECT *, {_AVERAGES} FROM {_BARS} {_SERIES} QUALIFY lead(trade_date) OVER series IS NULL"""

PRICE_BARS_PREVIEW = f"""
    SELECT ticker, (row_number() OVER series)::INT AS bar_number, trade_date, close_price, volume
    FROM {_CHARTED} {_SERIES} QUALIFY bar_number <= 5"""

PRICE_BARS_CLEAN_LOAD = f"""
    SELECT b.ticker, b.trade_date, p.close_price, p.trade_date AS close_date,
           coalesce(p.trade_date <> b.trade_date, false) AS is_filled, b.volume
    FROM {_BARS} b ASOF LEFT JOIN {_PRICED} p
        ON b.ticker = p.ticker AND b.trade_date >= p.trade_date"""

SMA_CROSSOVERS = f"""
    FROM (SELECT ticker, trade_date, if(sma20 > sma50, 'up', 'down') AS direction, close_price,
                 sma20, sma50 FROM ({PRICE_TREND}) WHERE abs(sma20 - sma50) > 1e-9 * abs(sma50))
    {_SERIES} QUALIFY direction <> lag(direction) OVER series"""

PRICE_VOLATILITY = f"""
    WITH returns AS (
        SELECT ticker, trade_date, close_price / lag(close_price) OVER series - 1 AS daily_return
        FROM {_PRICED} {_SERIES}
    )
    SELECT *, CASE WHEN row_number() OVER days > 20
                   THEN sqrt(252) * stddev_samp(daily_return) OVER (days ROWS 19 PRECEDING)
              END AS volatility
    FROM returns WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)"""

TREND_PERIODS = f"""
    WITH moves AS (
        SELECT *, lag(close_price) OVER series AS close_before, row_number() OVER series AS bar,
               lag(trade_date) OVER series AS date_before,
               ['down', 'flat', 'up'][2 + sign(close_price - close_before)] AS direction
        FROM {_PRICED} {_SERIES} QUALIFY bar > 1
    )
    SELECT ticker, min(date_before) AS start_date, max(trade_date) AS end_date, direction,
           count(*)::INT AS moves, first(close_before ORDER BY bar) AS start_close,
           last(close_price ORDER BY bar) AS end_close, end_close / start_close - 1 AS total_change
    FROM (SELECT *, bar - row_number() OVER (PARTITION BY ticker, direction ORDER BY bar) AS run
          FROM moves)
    GROUP BY ticker, direction, run"""

YEARLY_PRICE_PERFORMANCE = f"""
    SELECT ticker, trade_year, count(*) AS bars,
           first(close_price ORDER BY trade_date) AS first_close,
           last(close_price ORDER BY trade_date) AS last_close,
           min(close_price) AS low_close, max(close_price) AS high_close,
           last_close / first_close - 1 AS year_return, 1 - min(close_price / peak) AS max_drawdown
    FROM (SELECT *, year(trade_date)::INT AS trade_year,
                 max(close_price) OVER (PARTITION BY ticker, trade_year ORDER BY trade_date) AS peak
          FROM {_PRICED})
    GROUP BY ticker, trade_year"""

VOLUME_SERIES = " UNION ALL ".join(
    f"""SELECT ticker, '{grain}' AS grain, date_trunc('{grain}', trade_date)::DATE AS period_start,
               count(*) AS bars, sum(b.volume)::BIGINT AS volume, max(b.volume) AS peak_volume
        FROM {_CHARTED} b GROUP BY ALL"""
    for grain in ("week", "month", "year")
)

VOLUME_SPIKES = f"""
    SELECT ticker, trade_date, volume, shares / volumes AS usual_volume,
           volume / usual_volume AS volume_ratio,
           if(close_price > 0 AND close_before > 0, close_price / close_before - 1, NULL)
               AS price_change
    FROM (SELECT *, count(*) OVER earlier AS bars, count(volume) OVER earlier AS volumes,
                 sum(volume) OVER earlier AS shares, last(close_price) OVER earlier AS close_before
          FROM {_BARS} WINDOW earlier AS (
              PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
    WHERE bars = 20 AND shares > 0 AND volume::HUGEINT * volumes > 3 * shares"""
