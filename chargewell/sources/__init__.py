"""Readers of the landed feeds and files, and the table sinks."""
