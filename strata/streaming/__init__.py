"""Structured Streaming jobs: landing a stream as runs and keeping a
current-state table fresh, both restartable from their checkpoints."""

from strata.streaming.jobs import current_version, stream_current, stream_ingest

__all__ = ["current_version", "stream_current", "stream_ingest"]
