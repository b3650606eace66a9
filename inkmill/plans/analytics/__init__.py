"""Cross-collection analytics: trends, graphs, record linkage and machine learning models."""
