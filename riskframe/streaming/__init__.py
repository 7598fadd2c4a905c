"""Structured Streaming jobs that incrementally update features, scores and monitors as files arrive."""
