"""Batch jobs. Each takes a session and locations, validates its inputs, and writes its outputs.

Jobs are idempotent, so they can be rerun or restarted after an interruption. Writes are atomic
per table: a failure raises an error and leaves each table either unchanged or fully updated.
"""
