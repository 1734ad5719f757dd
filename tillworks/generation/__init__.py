"""Synthetic shop data of any size and subsets of real data, reproducible from a seed."""
