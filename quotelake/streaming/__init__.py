"""Structured Streaming jobs for the lake's pipeline stages.

Each job processes all available input and then stops. Checkpoints are stored in the lake, so the next run
reads only new input. Spark replays interrupted micro-batches, so every sink here is idempotent.
No watermarks are used: a correction can apply to any past date and must never be dropped as late data.
"""
