"""Maintenance jobs for a published warehouse. Each publishes one version and is safe to rerun."""
