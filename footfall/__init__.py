"""Footfall: archive, load and analyse web-server access logs with Apache Spark."""

__version__ = "0.1.0"
