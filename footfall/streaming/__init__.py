"""Structured Streaming jobs that incrementally update stored tables.

Log files can arrive weeks late, so these jobs do not use watermarks. Spark's state store would grow
unbounded without one, so the result table itself serves as the state: each micro-batch reads only
the data close in time to its own hits and is committed together with its batch ID.
"""
