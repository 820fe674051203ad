"""Incremental ingestion: Structured Streaming jobs and batch merges.

Exports land as files in a folder; the streaming jobs read that folder in
arrival order, clean and deduplicate every line however late it arrives,
and keep monthly totals and anomaly alerts current.  Progress lives in
checkpoint folders, so a stopped job resumes without losing or repeating
rows.
"""
