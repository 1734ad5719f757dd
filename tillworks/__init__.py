"""Tillworks: generate, load, maintain and analyse an online shop's data on Spark."""

from tillworks.schema import TABLES, Dataset
from tillworks.session import build_session
from tillworks.sources.warehouse import Warehouse

__all__ = ["TABLES", "Dataset", "Warehouse", "build_session"]
