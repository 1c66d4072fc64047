"""Transformations between the medallion layers. Each supports both batch and streaming input.

Messages are parsed into Bronze (one row per reading), aggregated into Silver (one row per minute,
client and device), and summarised into Gold (one row per client).
"""
