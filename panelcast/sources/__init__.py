"""Readers of the landed raw tables, their quarantines, and the sinks."""
