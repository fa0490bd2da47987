"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the available files and then stops, so it can be scheduled at any frequency. Given the same
`output_dir`, it resumes from its checkpoint. Late data is always accepted, so there is no watermark. Because state
would grow unbounded without one, the jobs keep their state in the stored tables instead of Spark's state store.
"""
