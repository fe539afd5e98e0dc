"""Structured Streaming jobs: incremental file ingest, continuous staging and hourly sales.

Every query is checkpointed and runs with ``trigger(availableNow=True)``:
each run processes what arrived since the last one and stops, which suits
a scheduled pipeline; the same code runs continuously with another trigger.
"""
