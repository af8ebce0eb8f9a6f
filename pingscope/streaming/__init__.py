"""Structured Streaming jobs: the stream job and its stateful variants.

All of them use the same operators as the batch jobs, behind a watermark,
and write through checkpointed file sinks so a restarted query resumes from
its committed offsets and saved state without repeating or losing output.
"""
