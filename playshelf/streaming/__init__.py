"""Structured Streaming jobs.

Each job processes all available input, then persists and returns its result. When rerun with the same
`output_dir`, it resumes from its checkpoint; with an `interval`, it keeps running. No watermark is set,
because late rows must never be dropped and redelivered rows must never be double-counted.
"""
