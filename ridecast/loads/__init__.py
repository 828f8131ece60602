"""Batch load jobs: landing, staging, full refresh and incremental loads."""
