"""Incremental maintenance of the cleaned tables.

Structured Streaming reads landed files as they arrive; each micro-batch is
merged into keyed change logs (``panelcast.streaming.log``) with writes that
are idempotent per batch id, so a query stopped at any point resumes from its
checkpoint without loss or double counting.
"""
