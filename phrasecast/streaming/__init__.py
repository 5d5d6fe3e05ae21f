"""Structured Streaming jobs: lookups, feedback and corpus counts as streams.

Every sink is keyed by micro-batch id: a batch writes a new folder named by
its id, and a batch whose folder is already committed is skipped.  Spark
replays an unfinished batch with the same id and data after a restart, so
replays change nothing and every row is processed exactly once.
"""
