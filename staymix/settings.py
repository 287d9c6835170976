"""Business rules shared by the history job and the live jobs."""

from dataclasses import dataclass
from datetime import timedelta

from staymix.functions.stay_classes import STAY_CLASSES, StayScheme


@dataclass(frozen=True)
class Settings:
    """Settings that define historical bookings, warm days and late data.

    Attributes:
        history_year: A booking is historical if its check-in string contains this year; other bookings are live.
        families_only: Whether live jobs keep only bookings with children.
        floor_c: A check-in day is warm if its temperature is strictly above this threshold.
        window: Duration of the event-time windows in which stays are counted.
        lateness: Allowed lateness: how long a live window still accepts bookings after it ends.
        scheme: The classification scheme for stay length.
    """

    history_year: str = "2016"
    families_only: bool = True
    floor_c: float = 0.0
    window: timedelta = timedelta(seconds=10)
    lateness: timedelta = timedelta(hours=1)
    scheme: StayScheme = STAY_CLASSES

    def __post_init__(self) -> None:
        if not (len(self.history_year) == 4 and self.history_year.isdigit()):
            raise ValueError(
                f"history_year must be four digits, not {self.history_year!r}"
            )
        if self.window <= timedelta(0):
            raise ValueError("window must be positive")
        if self.lateness < timedelta(0):
            raise ValueError("lateness must not be negative")


DEFAULT_SETTINGS = Settings()
