"""Structured Streaming jobs over drop files as they land.

Event-time jobs (daily counts, sessions) use watermarks and Spark's own
exactly-once file sink. Jobs that maintain tables (ingest, upsert, running
averages, enrichment) use ``foreachBatch`` and write each micro-batch's
output to its own folder, committed once; a restarted query replays the
batch it had not finished, and the batch folders make that replay harmless.
"""
