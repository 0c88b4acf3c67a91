"""Structured Streaming versions of the order-fact load, the daily totals and the out-of-stock fact."""
