"""Analytical reports over the hit table. Each report returns a DataFrame."""
