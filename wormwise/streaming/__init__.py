"""Structured Streaming pipelines that keep the stored tables current."""
