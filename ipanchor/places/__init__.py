"""Identify places by clustering positions and grouping related networks and addresses."""
