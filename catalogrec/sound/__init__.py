"""Audio feature vectors, learned track embeddings and distance-based track similarity."""
