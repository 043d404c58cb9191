"""Playlist-to-catalogue song matching and co-occurrence analysis."""
