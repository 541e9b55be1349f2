"""Structured Streaming jobs: file ingestion, fact upserts and late-posting alerts.

Late data is never dropped: none of these queries sets a watermark on the
posting date.  Backdated lines are loaded and merged like any other, and the
alert stream reports those that arrive after their period closed.
"""
