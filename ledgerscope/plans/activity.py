"""Daily network activity jobs: transactions, active and known addresses, microblocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import activity as act
from ledgerscope.functions import epoch_day
from ledgerscope.operators.temporal import (as_date, bounded_broadcast, day_height_index, day_height_ranges,
                                            every_nth, with_canonical_time)
from ledgerscope.plans.common import (GENESIS, WHALE_MIN_AMOUNT, last_day, ledger, max_value,
                                      publish_root, txs_between)
from ledgerscope.plans.kept_series import KeptParties, kept_tx_counts
from ledgerscope.sinks import write_keyed_json, write_table
from ledgerscope.sources.tables import lands_in_files


def _run_date(run_date, table: DataFrame) -> dt.date:
    return as_date(run_date) if run_date is not None else last_day(table)


def daily_transactions_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                           run_date: dt.date | None = None, publish: bool = True) -> DataFrame:
    """Daily transaction counts from genesis through the run date (default: the day of the
    newest block, read from the small block table rather than the transaction table), zero-filled
    and thinned to every second day plus the last.  Publishes the series as one keyed JSON
    document {day: count}.

    Of a transaction table that lands as a folder of files, only new files are read (see ``kept_series``)."""
    lg = ledger(spark, base)
    d = _run_date(run_date, lg.blocks)
    counts = kept_tx_counts(spark, base) if lands_in_files(spark, base, "txs") else act.daily_tx_counts(lg.txs, genesis, d)
    series = act.zero_filled(spark, counts, "tx_count", genesis, d)
    out = every_nth(series, "day", genesis, d, 2)
    if publish:
        rows = f"{publish_root(spark, base)}/daily_txs_rows"
        write_table(out.coalesce(1), rows)
        out = spark.read.parquet(rows)
        write_keyed_json(out, "day", "tx_count", f"{publish_root(spark, base)}/daily_txs")
    return out


def known_addresses_by(spark: SparkSession, base: str, genesis: dt.date, end: dt.date) -> DataFrame:
    """(address, first_day) of every address in token events from genesis to ``end``.

    Of events that land as a folder of files, only new files are read (see ``kept_series``)."""
    if lands_in_files(spark, base, "stx_events"):
        return KeptParties(spark, base, genesis).known_addresses(end)
    lg = ledger(spark, base)
    return act.known_addresses(lg.stx_events, lg.blocks, genesis, end)


def _events_window(lg, genesis, run_date):
    return _run_date(run_date, lg.blocks)


def address_growth_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                       run_date: dt.date | None = None, publish: bool = True) -> DataFrame:
    """Cumulative distinct addresses per day, thinned to every second day plus the last.

    Also hands the full address set (address, first_day) to the balance distribution job by
    writing it as a table, and publishes the series as a keyed document."""
    lg = ledger(spark, base)
    d = _events_window(lg, genesis, run_date)
    known = known_addresses_by(spark, base, genesis, d)
    if publish:
        path = f"{publish_root(spark, base)}/known_addresses"
        write_table(known, path)
        known = spark.read.parquet(path)
    growth = act.address_growth(spark, known, genesis, d)
    out = every_nth(growth.select("day", "total_addresses"), "day", genesis, d, 2)
    if publish:
        write_keyed_json(out, "day", "total_addresses", f"{publish_root(spark, base)}/addx_growth")
    return out


def daily_active_addresses_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                               run_date: dt.date | None = None) -> DataFrame:
    """Distinct active addresses per day, zero-filled, thinned to every second day plus the last."""
    lg = ledger(spark, base)
    d = _events_window(lg, genesis, run_date)
    active = (KeptParties(spark, base, genesis).active_addresses() if lands_in_files(spark, base, "stx_events")
              else act.daily_active_addresses(lg.stx_events, lg.blocks, genesis, d))
    return every_nth(act.zero_filled(spark, active, "active_addresses", genesis, d), "day", genesis, d, 2)


def known_addresses_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                        run_date: dt.date | None = None) -> DataFrame:
    """Every address seen in token events since genesis, with its first day."""
    return known_addresses_by(spark, base, genesis, _events_window(ledger(spark, base), genesis, run_date))


def microblocks_per_day_job(spark: SparkSession, base: str) -> DataFrame:
    """Microblocks received per UTC day (days without any are absent)."""
    return act.microblocks_per_day(ledger(spark, base).microblocks)


def txs_per_block_last100_job(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Transactions per block over the newest n + 1 heights of the transaction table."""
    txs, tip = txs_between(spark, base, n + 1)
    if tip is None:
        return act.txs_per_block(txs, 0, -1)
    return act.txs_per_block(txs, tip - n, tip)


def chain_tip_job(spark: SparkSession, base: str) -> DataFrame:
    """The highest block height in the transaction table."""
    return act.chain_tip(ledger(spark, base).txs)


def tx_totals_job(spark: SparkSession, base: str, now: int | None = None) -> DataFrame:
    """Transactions of all time and of the 24 hours before ``now`` (default: one second after
    the newest transaction, so the newest one counts)."""
    txs = ledger(spark, base).txs
    if now is None:
        newest = max_value(txs, "burn_block_time")
        now = (newest or 0) + 1
    return act.tx_totals(txs, now)


def recent_transfer_fee_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Median fee rate (STX) of the k newest transactions with a fee and a transfer recipient."""
    return act.recent_fee_median(ledger(spark, base).txs, k)


def daily_network_activity_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                               run_date: dt.date | None = None) -> DataFrame:
    """One dashboard row per day from genesis to the run date: transactions, active, new and
    cumulative addresses, microblocks and whale movements, zero-filled."""
    lg = ledger(spark, base)
    d = _events_window(lg, genesis, run_date)
    events = lg.stx_events
    days = bounded_broadcast(day_height_index(day_height_ranges(lg.blocks, genesis, d)))
    txc = act.daily_tx_counts(lg.txs, genesis, d)
    active = act.active_and_whales_per_day(events, lg.blocks, genesis, d, WHALE_MIN_AMOUNT, days)
    growth = act.address_growth(spark, act.known_addresses(events, lg.blocks, genesis, d, days), genesis, d)
    micro = act.microblocks_per_day(lg.microblocks)
    out = growth
    for part in (txc, active, micro):
        out = out.join(part, "day", "left")
    return out.select("day", _zero("tx_count"), _zero("active_addresses"), _zero("new_addresses"),
                      _zero("total_addresses"), _zero("microblock_count"), _zero("whale_movements"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def daily_active_addresses_approx_job(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active addresses per day (HyperLogLog++), events dated by the
    canonical block at their height; for event volumes where exact distinct counts are too
    costly.  The relative standard deviation is 1%, so estimates land well inside 5%."""
    return act.approx_daily_active_addresses(_canonical_parties(ledger(spark, base)), rsd)


def _canonical_parties(lg) -> DataFrame:
    """(day, address) of every party of every event, dated by the canonical block at its height."""
    ev = with_canonical_time(lg.stx_events.select("block_height", "sender", "recipient"), lg.blocks)
    return act.event_parties(ev.withColumn("day", epoch_day("burn_block_time")), "day")


def address_cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly retention of addresses by the week they were first seen in token events: for
    each cohort and later week, how many of the cohort were active and what share that is."""
    return act.weekly_cohort_retention(_canonical_parties(ledger(spark, base)))


def tx_type_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and transaction type: canonical transactions, successful ones, distinct
    senders and fees in STX."""
    return act.tx_type_daily(ledger(spark, base).txs)


def fee_rate_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: transactions with a fee, median and 90th percentile fee, and total fees in STX."""
    return act.fee_rate_daily(ledger(spark, base).txs)


# DuckDB statements that state what the jobs above return, with the same defaults, over
# views named after the tables.  Used by the tests as an independent check.

_DAY = "(DATE '1970-01-01' + CAST(burn_block_time // 86400 AS INTEGER))"

DAILY_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txs),
p AS (SELECT DATE '2024-01-01' AS g, (SELECT max({_DAY}) FROM blocks) AS d),
c AS (SELECT {_DAY} AS day, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT CAST(x AS DATE) AS day FROM p, generate_series(p.g, p.d, INTERVAL 1 DAY) AS g(x))
SELECT s.day, CAST(coalesce(c.n, 0) AS BIGINT) AS tx_count
FROM s LEFT JOIN c USING (day), p
WHERE (s.day - p.g) % 2 = 0 OR s.day = p.d
"""

# Day height ranges over [genesis, last block day], and every party of every event in them.
_DATED_PARTIES = f"""
p AS (SELECT DATE '2024-01-01' AS g, (SELECT max({_DAY}) FROM blocks) AS d),
r AS (SELECT {_DAY} AS day, min(block_height) AS lo, max(block_height) AS hi
      FROM blocks, p WHERE {_DAY} BETWEEN p.g AND p.d GROUP BY 1),
ev AS (SELECT r.day, e.sender, e.recipient FROM stx_events e JOIN r ON e.block_height BETWEEN r.lo AND r.hi),
parties AS (SELECT day, sender AS address FROM ev WHERE sender IS NOT NULL
            UNION ALL SELECT day, recipient FROM ev WHERE recipient IS NOT NULL),
s AS (SELECT CAST(x AS DATE) AS day FROM p, generate_series(p.g, p.d, INTERVAL 1 DAY) AS g(x))
"""

KNOWN_ADDRESSES_SQL = f"""
WITH {_DATED_PARTIES}
SELECT address, min(day) AS first_day FROM parties GROUP BY address
"""

ADDRESS_GROWTH_SQL = f"""
WITH {_DATED_PARTIES},
k AS (SELECT address, min(day) AS first_day FROM parties GROUP BY address)
SELECT s.day, CAST((SELECT count(*) FROM k WHERE k.first_day <= s.day) AS BIGINT) AS total_addresses
FROM s, p WHERE (s.day - p.g) % 2 = 0 OR s.day = p.d
"""

DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH {_DATED_PARTIES},
a AS (SELECT day, count(DISTINCT address) AS n FROM parties GROUP BY day)
SELECT s.day, CAST(coalesce(a.n, 0) AS BIGINT) AS active_addresses
FROM s LEFT JOIN a USING (day), p WHERE (s.day - p.g) % 2 = 0 OR s.day = p.d
"""

MICROBLOCKS_PER_DAY_SQL = """
SELECT CAST(receive_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT microblock_hash) AS microblock_count
FROM microblocks GROUP BY 1
"""

TXS_PER_BLOCK_LAST100_SQL = """
WITH t AS (SELECT DISTINCT * FROM txs)
SELECT block_height, count(*) AS tx_count FROM t
WHERE block_height BETWEEN (SELECT max(block_height) FROM txs) - 100 AND (SELECT max(block_height) FROM txs)
GROUP BY 1
"""

CHAIN_TIP_SQL = "SELECT max(block_height) AS current_height FROM txs"

TX_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM txs), p AS (SELECT max(burn_block_time) + 1 AS now FROM txs)
SELECT count(*) FILTER (WHERE burn_block_time >= 0 AND burn_block_time < 2147483647) AS total_txs_alltime,
       count(*) FILTER (WHERE burn_block_time >= p.now - 86400 AND burn_block_time < p.now) AS total_txs_past24
FROM t, p
"""

RECENT_TRANSFER_FEE_SQL = """
WITH c AS (SELECT DISTINCT * FROM txs WHERE fee_rate IS NOT NULL AND token_transfer_recipient_address IS NOT NULL),
top AS (SELECT fee_rate FROM c ORDER BY burn_block_time DESC, tx_id ASC, canonical DESC LIMIT 10)
SELECT round_even(median(fee_rate) / 1e6 * 1000, 0) / 1000 AS latest_transfer_fee FROM top
"""

DAILY_NETWORK_ACTIVITY_SQL = f"""
WITH {_DATED_PARTIES},
k AS (SELECT address, min(day) AS first_day FROM parties GROUP BY address),
a AS (SELECT day, count(DISTINCT address) AS n FROM parties GROUP BY day),
t AS (SELECT {_DAY} AS day, count(*) AS n FROM (SELECT DISTINCT * FROM txs) GROUP BY 1),
m AS (SELECT CAST(receive_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT microblock_hash) AS n
      FROM microblocks GROUP BY 1),
w AS (SELECT r.day, count(DISTINCT (e.tx_id, e.event_index)) AS n FROM stx_events e
      JOIN r ON e.block_height BETWEEN r.lo AND r.hi
      WHERE e.amount >= 1000000000000 AND e.sender IS NOT NULL AND e.recipient IS NOT NULL GROUP BY 1)
SELECT s.day, CAST(coalesce(t.n, 0) AS BIGINT) AS tx_count, CAST(coalesce(a.n, 0) AS BIGINT) AS active_addresses,
       CAST((SELECT count(*) FROM k WHERE k.first_day = s.day) AS BIGINT) AS new_addresses,
       CAST((SELECT count(*) FROM k WHERE k.first_day <= s.day) AS BIGINT) AS total_addresses,
       CAST(coalesce(m.n, 0) AS BIGINT) AS microblock_count, CAST(coalesce(w.n, 0) AS BIGINT) AS whale_movements
FROM s LEFT JOIN t USING (day) LEFT JOIN a USING (day) LEFT JOIN m USING (day) LEFT JOIN w USING (day)
"""

ADDRESS_COHORT_RETENTION_SQL = f"""
WITH b AS (SELECT block_height, burn_block_time FROM blocks WHERE canonical),
ev AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week, e.sender, e.recipient
       FROM stx_events e JOIN b USING (block_height)),
p AS (SELECT DISTINCT week, address FROM (SELECT week, sender AS address FROM ev WHERE sender IS NOT NULL
                                          UNION ALL SELECT week, recipient FROM ev WHERE recipient IS NOT NULL)),
f AS (SELECT address, min(week) AS cohort_week FROM p GROUP BY 1),
c AS (SELECT f.cohort_week, p.week, count(*) AS addresses FROM p JOIN f USING (address) GROUP BY 1, 2),
z AS (SELECT cohort_week, addresses AS cohort_size FROM c WHERE week = cohort_week)
SELECT c.cohort_week, c.week, CAST((c.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, c.addresses,
       z.cohort_size, c.addresses / z.cohort_size AS retention
FROM c JOIN z USING (cohort_week)
"""

TX_TYPE_DAILY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txs WHERE canonical)
SELECT {_DAY} AS day, tx_type, count(*) AS transactions, count(*) FILTER (WHERE tx_status = 'success') AS successful,
       count(DISTINCT sender_address) AS senders, coalesce(CAST(sum(fee_rate) AS DOUBLE) / 1e6, 0.0) AS fees_stx
FROM t GROUP BY 1, 2
"""

FEE_RATE_DAILY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txs WHERE canonical AND fee_rate IS NOT NULL)
SELECT {_DAY} AS day, count(*) AS transactions, quantile_cont(fee_rate, 0.5) / 1e6 AS median_fee_stx,
       quantile_cont(fee_rate, 0.9) / 1e6 AS p90_fee_stx, CAST(sum(fee_rate) AS DOUBLE) / 1e6 AS total_fees_stx
FROM t GROUP BY 1
"""
