"""Batch jobs that write to a store. Each commits once, so an interrupted job is safe to rerun."""
