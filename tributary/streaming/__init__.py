"""Structured Streaming jobs and the helpers that run them.

Every stream job is a function from a streaming DataFrame to a streaming
DataFrame, with event time bounded by a watermark, plus a ``run_*`` wrapper
that starts it against a file source, writes an exactly-once file sink and
keeps its progress and state in a checkpoint folder, so a restarted run
resumes where the last one stopped.
"""
