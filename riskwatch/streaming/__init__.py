"""Structured Streaming jobs that process files as they arrive in the source folder.

Late credit records must still be counted, so the jobs use no watermarks and never drop late data.
Deduplication and joins look up rows in time-partitioned tables rather than in streaming state.
State is used only for aggregates that are no larger than the job's result.

Each job processes the available data and returns its result; with ``trigger_every`` it keeps
running. When restarted with the same ``output``, it resumes where it stopped.
"""
