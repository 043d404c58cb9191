"""Per-user recommenders: genre-based, audio-based, collaborative, rating-based and hybrid."""
