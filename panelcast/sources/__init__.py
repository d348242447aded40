"""Readers of the sales feed, its revisions and the exploration sample, plus table sinks."""
