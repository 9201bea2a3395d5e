"""Batch jobs over the log, the outbox and the JSON landing zone."""
