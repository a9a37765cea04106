"""Curation, scoring and analysis of a motor neuron disease registry on Apache Spark."""

__version__ = "0.1.0"
