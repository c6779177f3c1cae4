"""Structured Streaming jobs that keep audit results current as feed files arrive.

Each job reads a feed folder as a file stream (files in arrival order), keeps its progress in a
checkpoint under the session's checkpoint dir, and writes results through sinks that are safe to
replay, so a job stopped at any point restarts without losing or double-counting rows.
"""
