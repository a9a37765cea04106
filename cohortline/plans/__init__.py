"""Batch jobs. Each takes a SparkSession and a snapshot folder and returns a DataFrame.

A job that publishes tables also takes an output folder; without one it writes to scratch space.
"""
