"""Structured Streaming over the raw review feed.

The feed is a table of JSON text lines (line_no, arrived_at, value). Lines are
parsed into review records with an explicit record schema, invalid lines are
quarantined with a reason, re-sent lines are dropped with keyed streaming state,
and running aggregates follow the current version of every review. All sinks
are checkpointed, so a stopped query resumes without loss or duplicates.
"""
