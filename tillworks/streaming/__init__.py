"""Structured Streaming jobs that keep warehouse tables up to date.

Late rows are never dropped, so there are no watermarks, and the final tables do not
depend on arrival order or micro-batch boundaries.
"""
