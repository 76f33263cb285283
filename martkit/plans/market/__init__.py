"""Daily share price analytics for all tickers: moving averages, volatility, trends and volume."""
