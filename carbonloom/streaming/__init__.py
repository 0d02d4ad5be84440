"""Structured Streaming jobs for loading the warehouse and monitoring the loads.

Each job returns a ``DataStreamWriter``; the caller adds a checkpoint and a trigger and starts it.
Micro-batch writes are idempotent, so a restart neither loses nor duplicates rows.
"""
