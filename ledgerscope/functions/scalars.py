"""Column expressions for time, units, rounding, labels and nested lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed chain constants: micro-STX and satoshi per whole unit, seconds per day.
MICRO_PER_STX = 1_000_000
SATS_PER_BTC = 100_000_000
SECONDS_PER_DAY = 86_400
# Largest 32-bit epoch second, the upper bound of "all time" counts.
ALL_TIME_END = 2_147_483_647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(seconds) -> Column:
    """UTC calendar date of an epoch-seconds column (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def timestamp_day(ts) -> Column:
    """UTC calendar date of a timestamp column (independent of the session zone)."""
    return epoch_day(F.unix_seconds(_col(ts)))


def date_epoch(d) -> Column:
    """Epoch seconds of the UTC midnight that starts date ``d``."""
    return F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY


def format_epoch(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch seconds as UTC text (to the second by default, or ``'yyyy-MM-dd'``)."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), F.timestamp_seconds(_col(c))), fmt)


def day_start(c, offset_days: int = 0) -> Column:
    """Floor epoch seconds to UTC midnight and shift by whole days."""
    c = _col(c)
    return c - F.pmod(c, F.lit(SECONDS_PER_DAY)) + offset_days * SECONDS_PER_DAY


def millis_to_seconds(c) -> Column:
    """Epoch milliseconds to epoch seconds, rounding down."""
    return F.floor(_col(c) / 1000).cast("long")


def scale_units(c, decimals: int = 6) -> Column:
    """An integer amount in 10^-decimals units as a double (micro-STX to STX, satoshi to BTC)."""
    return _col(c).cast("double") / float(10 ** decimals)


def round_half_even(c, places: int = 3) -> Column:
    """Round a double half-to-even on its binary value: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale


def split_asset_id(c) -> tuple[Column, Column]:
    """(contract, name): the text before the first '.', and the text after it up to the next '.'."""
    c = _col(c)
    dot = F.instr(c, ".")
    contract = F.substring_index(c, ".", 1)
    name = F.when(dot > 0, F.substring_index(F.substr(c, dot + 1), ".", 1)).otherwise(c)
    return contract, name


def event_type_label(c) -> Column:
    """Token event type code as text: 1 transfer, 2 mint, anything else burn."""
    c = _col(c)
    return F.when(c == 1, "transfer").when(c == 2, "mint").otherwise("burn")


# Cycle phase windows: the prepare phase is the first 100 Bitcoin blocks after the start
# (inclusive), the burn phase the last 90 before the end (inclusive).
PREPARE_BLOCKS = 100
BURN_BLOCKS = 90


def cycle_phase(h, start, end) -> Column:
    """'Prepare', 'Burn' or 'PoX' for Bitcoin height ``h`` in the cycle [start, end)."""
    h, start, end = _col(h), _col(start), _col(end)
    return (F.when(start.isNull() | h.isNull(), None)
            .when(h.between(start, start + PREPARE_BLOCKS), "Prepare")
            .when(h.between(end - BURN_BLOCKS, end), "Burn")
            .otherwise("PoX"))


def parse_percent(c) -> Column:
    """Percent text such as '9.7%' as a double; '-.-%' and other non-numbers become null."""
    return F.replace(_col(c), F.lit("%"), F.lit("")).try_cast("double")


def tx_link(c, base_url: str) -> tuple[Column, Column]:
    """('0x' + lower-case hex id, explorer URL) of a binary transaction id."""
    tx = F.concat(F.lit("0x"), F.lower(F.hex(_col(c))))
    return tx, F.concat(F.lit(base_url), tx)


def ratio(num, den) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def nvt(cap, volume) -> Column:
    """Network value to transactions: market cap over traded volume, null at zero volume."""
    return ratio(cap, volume)


def nested_lookup(map_col, key, field: str) -> Column:
    """``map[key].field`` for a computed key, null when absent."""
    return F.try_element_at(_col(map_col), _col(key).cast("string")).getField(field)


def exact_sum(c, places: int = 9) -> Column:
    """Aggregate: sum of a double column held as decimals to ``places`` places, as a double.

    The decimal total does not depend on the order in which tasks add the values, so the
    result is the same however the data is partitioned.
    """
    return F.sum(_col(c).cast(f"decimal(38,{places})")).cast("double")


def day_spine(start, end) -> Column:
    """Every date in the closed range [start, end]; empty when start > end."""
    start, end = _col(start), _col(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))


__all__ = ["MICRO_PER_STX", "SATS_PER_BTC", "SECONDS_PER_DAY", "ALL_TIME_END", "epoch_day",
           "timestamp_day", "date_epoch", "format_epoch", "day_start",
           "millis_to_seconds", "scale_units", "round_half_even", "split_asset_id",
           "event_type_label", "cycle_phase", "parse_percent", "tx_link", "ratio", "nvt",
           "nested_lookup", "exact_sum", "day_spine", "PREPARE_BLOCKS", "BURN_BLOCKS"]
