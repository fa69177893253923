"""Structured Streaming jobs over arriving shortage notices."""

from scarcity.streaming.notices import (
    current_company_counts,
    enrich_notice_stream,
    start_company_counts,
    start_enrichment,
)

__all__ = [
    "current_company_counts",
    "enrich_notice_stream",
    "start_company_counts",
    "start_enrichment",
]
