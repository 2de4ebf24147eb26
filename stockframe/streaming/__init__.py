"""Structured Streaming jobs over feeds that land as files.

Every job reads a landing folder with the feed's declared schema, keeps its
progress in a checkpoint folder (on shared storage), and writes to a sink
that commits each micro-batch exactly once, so a job can be stopped at any
point and restarted from its checkpoint without losing or repeating rows.
"""
