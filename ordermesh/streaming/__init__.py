"""Structured Streaming ingestion that keeps the stored warehouse tables current."""
