"""Structured Streaming forms of the counting job: keyed state, checkpoints, restartable sinks."""
