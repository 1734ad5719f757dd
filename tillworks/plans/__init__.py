"""Pipelines that load CSV files into the warehouse and export reports from it."""
