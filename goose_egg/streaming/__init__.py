"""Structured Streaming jobs that incrementally update warehouse tables as new files arrive."""
