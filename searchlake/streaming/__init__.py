"""Continuous jobs on Structured Streaming: ingest, country counts, replays, hourly counts, normalisation."""
