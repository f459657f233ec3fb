"""Structured Streaming ingestion of arriving extract files."""

from tillroll.streaming.ingest import (
    activity_handler,
    fact_handler,
    file_checks,
    file_checks_handler,
    file_stream,
    run_available,
    stage_orders_handler,
)

__all__ = [
    "activity_handler",
    "fact_handler",
    "file_checks",
    "file_checks_handler",
    "file_stream",
    "run_available",
    "stage_orders_handler",
]
