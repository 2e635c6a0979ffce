"""Streaming jobs over receipt lines, each taking a session and a table folder."""

from basketcast.streaming.receipts import (
    receipt_stream_ingest,
    stream_backtest_monitor,
    stream_customer_activity,
    stream_daily_product_sales,
)

__all__ = [
    "receipt_stream_ingest",
    "stream_backtest_monitor",
    "stream_customer_activity",
    "stream_daily_product_sales",
]
