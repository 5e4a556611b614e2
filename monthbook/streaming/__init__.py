"""Streaming jobs that update reports as extracts arrive, without waiting for the monthly run.

Each job takes input streams and builds unstarted writers that checkpoint to the output folder. The ``stream_``
functions replay a stored table through a job, which is how its outputs are initially backfilled.
"""
