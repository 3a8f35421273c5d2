"""Outputs: line files and tables, replacing earlier contents on a rerun."""

__all__ = []
