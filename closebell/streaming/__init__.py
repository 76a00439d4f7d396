"""Structured Streaming versions of the jobs.

Starting a job returns a running query. Without ``every``, the query processes the available data and stops,
which suits scheduled runs. With a trigger interval such as ``"1 minute"``, it keeps running. A query
restarted with the same checkpoint resumes where it stopped.
"""
