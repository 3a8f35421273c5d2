"""Structured Streaming jobs: the counterparty import kept current as feed files land."""

__all__ = []
