"""Structured Streaming jobs over arriving condition-fact deliveries."""

from arborist.streaming.facts import (
    StreamPaths,
    current_state,
    fact_stream,
    ingest_condition_facts,
    stream_cohort_membership,
    stream_concept_counts,
    stream_daily_fact_counts,
)

__all__ = [
    "StreamPaths",
    "current_state",
    "fact_stream",
    "ingest_condition_facts",
    "stream_cohort_membership",
    "stream_concept_counts",
    "stream_daily_fact_counts",
]
