"""Structured Streaming jobs that incrementally update stored tables from the event feeds.

Events can arrive arbitrarily late, so no job sets a watermark: late rows are never dropped, and
results are independent of arrival order and batch size.
"""
