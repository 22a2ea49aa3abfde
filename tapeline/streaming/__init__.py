"""Checkpointed Structured Streaming jobs: ingest, replay removal, live state, consumers and relay."""
