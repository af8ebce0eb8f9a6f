"""Batch operators over pings and metric windows.

Every operator takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst can prune columns, push filters to the scan and
aggregate partially before each shuffle.
"""
