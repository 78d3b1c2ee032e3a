"""Streaming and incremental batch jobs that update stored results as logs arrive.

Log rows can arrive days late and must not be dropped, so no watermarks are used. Micro-batches are
aggregated and then merged into stored tables under a batch label that makes replays idempotent.
"""
