"""Batch jobs that read tables, apply the library's transforms and write the results.

Every job is safe to rerun after an interruption. Scheduling is left to an external scheduler.
"""
