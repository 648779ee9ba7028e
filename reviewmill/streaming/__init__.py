"""Structured Streaming jobs that incrementally update outputs as files arrive."""
