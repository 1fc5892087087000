"""Structured Streaming jobs that incrementally update tables as census files arrive.

Each job processes the files added since its last run on the same `target`, then returns the output
table. Run it on a schedule, or pass `trigger_interval` to keep it running. Census rows have no
event time, so there is no watermark and no row is dropped as late data.
"""
