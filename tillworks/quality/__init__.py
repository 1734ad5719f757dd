"""Data quality: integrity rules, row validation, profiling and audits."""
