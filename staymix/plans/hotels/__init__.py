"""Relationships between hotels: duplicate listings, competitors and guest flows."""
