"""Streaming jobs: the order change feed merged into the orders table."""

from mercato.streaming.orders_stream import apply_change_feed, current_orders

__all__ = ["apply_change_feed", "current_orders"]
