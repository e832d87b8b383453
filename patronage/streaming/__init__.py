"""Structured Streaming jobs that keep loyalty and subscription results current.

Sources are file streams over the raw tables in arrival order.  Progress is
saved in a checkpoint below ``spark.checkpoint.dir``, so a stopped job resumes
where it left off without losing or double-counting rows.  No watermark is
set: late rows are never dropped, and state is keyed by customer or month,
so it grows with the key space rather than with time.
"""
