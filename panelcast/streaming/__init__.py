"""Structured Streaming jobs that keep the current panel and monthly totals up to date."""
