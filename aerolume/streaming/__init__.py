"""Streaming ingest and upserts of the delivered monthly files."""
from aerolume.streaming.verified_load import delivery_report, read_verified, run_verified_load, settle_months

__all__ = [
    "delivery_report",
    "read_verified",
    "run_verified_load",
    "settle_months",
]
