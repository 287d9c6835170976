"""Prediction and clustering models trained on bookings."""
