"""Streaming jobs over the application log: the recommender's feed filter and live tables."""
