"""Structured Streaming jobs over the order topic.

Every job records progress in a checkpoint, so a restart resumes where the
last committed micro-batch ended, and every sink is idempotent per
micro-batch (a replayed batch rewrites exactly what it wrote before).
"""
