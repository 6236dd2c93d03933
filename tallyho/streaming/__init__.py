"""Structured Streaming versions of the counting, search, extremes and load jobs.

Every job reads an input table as a stream of appended files, keeps its
progress and state under a checkpoint folder (so a restart resumes without
counting a row twice or losing one), and writes to a result folder. Run with
``trigger(availableNow=True)`` they process everything present and stop; with a
processing-time trigger they keep the result current as files arrive.
"""
