"""Structured Streaming forms of the jobs: exactly-once relays, archives, running state, upserts."""
