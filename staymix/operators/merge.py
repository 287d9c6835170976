"""Merge historical counters into live windows, either by window or by hotel."""

from pyspark.sql import DataFrame

from staymix.functions.numbers import zero_if_null
from staymix.operators.counts import get_counter_columns
from staymix.operators.joins import lookup_join, tiled_join


def _prefix_history_columns(history: DataFrame) -> DataFrame:
    return history.withColumnsRenamed(
        {name: f"history_{name}" for name in history.columns if name != "hotel_id"}
    )


def _add_history_counters(merged: DataFrame) -> DataFrame:
    sums = {
        counter: zero_if_null(counter) + zero_if_null(f"history_{counter}")
        for counter in get_counter_columns(merged)
    }
    return merged.withColumns(sums).drop(*(f"history_{counter}" for counter in sums))


def merge_by_window(
    live: DataFrame, history: DataFrame, history_salt_counts: DataFrame | None = None
) -> DataFrame:
    """Join each live window to every history window of the same hotel and sum their counters.

    Hotels present on only one side are dropped. Other history columns are kept with the prefix `history_`.
    The result grows with the product of a hotel's live and history window counts; `merge_by_hotel` grows linearly.
    For `history_salt_counts`, see `right_strips` in `tiled_join`.
    """
    return _add_history_counters(
        tiled_join(
            live,
            _prefix_history_columns(history),
            "hotel_id",
            right_strips=history_salt_counts,
        )
    )


def merge_by_hotel(live: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every live window with its hotel's historical totals, if any, added to the counters."""
    return _add_history_counters(
        lookup_join(live, _prefix_history_columns(totals), "hotel_id", "left")
    )
