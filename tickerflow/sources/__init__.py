"""Scans of the landed tables, the trade topic codec, and table sinks."""
