"""Structured Streaming jobs that load and monitor the warehouse as files arrive.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. Each job resumes from its
checkpoint in the warehouse folder, and all writes are idempotent, so replays do not create duplicates.
"""
