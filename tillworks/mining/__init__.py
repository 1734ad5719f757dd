"""Data mining: market basket analysis, customer entity resolution and review topic extraction."""
