"""Structured Streaming forms of the monitoring jobs.

Streams read the input tables as file sources, de-duplicate with bounded
state (watermark on arrival time), and hand each micro-batch to the same
DataFrame logic the batch jobs use.  Outputs go through ``BatchLedger`` so a
replayed batch is written at most once, and a restart resumes from the
stream checkpoint.
"""
