"""Price models and clusters: per-route feature coding, forests, k-means and evaluation."""
