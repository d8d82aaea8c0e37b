"""Streams that update tables incrementally as telemetry files arrive.

Readings can arrive weeks late and must still count, so no stream sets a watermark. Instead, each
maintains aggregates that late data can be merged into: minima, maxima, sums and counts. Only the
per-device aggregate lives in Spark's state store. Hourly, daily and monthly aggregates grow over
time, so they are appended to tables partitioned by month and read only for the affected months.

Each stream stores its tables and checkpoint in one ``output`` folder and resumes from there.
Replaying a batch after a restart is idempotent: it is skipped by ID or rewrites the same rows.
"""
