"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from ledgerscope.functions.scalars import (ALL_TIME_END, BURN_BLOCKS, MICRO_PER_STX,
                                           PREPARE_BLOCKS, SATS_PER_BTC, SECONDS_PER_DAY,
                                           cycle_phase, date_epoch, day_spine, day_start,
                                           epoch_day, event_type_label, exact_sum, format_epoch,
                                           millis_to_seconds, nested_lookup, nvt, parse_percent,
                                           ratio, round_half_even, scale_units, split_asset_id,
                                           timestamp_day, tx_link)

__all__ = ["ALL_TIME_END", "BURN_BLOCKS", "MICRO_PER_STX", "PREPARE_BLOCKS", "SATS_PER_BTC",
           "SECONDS_PER_DAY", "cycle_phase", "date_epoch", "day_spine", "day_start", "epoch_day",
           "event_type_label", "exact_sum", "format_epoch", "millis_to_seconds", "nested_lookup", "nvt",
           "parse_percent", "ratio", "round_half_even", "scale_units", "split_asset_id",
           "timestamp_day", "tx_link"]
