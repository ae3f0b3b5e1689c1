"""Structured Streaming jobs over file sources.

Progress and state live in a checkpoint folder on shared storage, so a job
stopped at any point resumes from its last committed micro-batch: the file
sink commits each batch exactly once, and running counts are rebuilt from
the state store.
"""
