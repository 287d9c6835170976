"""Demand reports: hotel occupancy, booking lead times and guest origins."""
