"""Structured Streaming jobs: incremental current state, history, monitor and counts.

Every stream checkpoints to a caller-given location on shared storage, so a
restart resumes from the last committed micro-batch. Sinks are written so
that replaying a micro-batch changes nothing (per-batch folders written with
overwrite, or merges that keep the greatest change).
"""
