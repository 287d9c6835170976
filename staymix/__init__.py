"""Batch and streaming hotel-stay analytics on Spark."""

from staymix.functions.stay_classes import STAY_CLASSES, Band, StayScheme
from staymix.settings import Settings

__all__ = ["STAY_CLASSES", "Band", "Settings", "StayScheme"]
