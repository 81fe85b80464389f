"""Structured Streaming versions of the daily jobs.

Each ``start_*`` function takes a streaming DataFrame (for example from
``file_stream``) plus any fixed inputs, and starts a query whose progress
lives in a checkpoint folder, so that a stopped query resumes where it left
off.  Appends go to file sinks, which commit each micro-batch exactly once;
running aggregates are written in complete mode as numbered versions with a
commit marker, so a replayed micro-batch rewrites its own version and
readers always see a whole result.  The product dimension is kept in key
buckets, of which a micro-batch rewrites only those it touches.
"""

from tillroll.streaming.jobs import (
    file_stream, read_latest_version, read_product_dim, start_cart_dedupe, start_category_revenue,
    start_daily_revenue, start_order_lines, start_payload_landing, start_product_upserts,
)

__all__ = [
    "file_stream", "read_latest_version", "read_product_dim", "start_cart_dedupe", "start_category_revenue",
    "start_daily_revenue", "start_order_lines", "start_payload_landing", "start_product_upserts",
]
