"""Batch jobs that write tables, quarantined rows and reports to caller-supplied locations."""
