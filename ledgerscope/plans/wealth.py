"""Wealth jobs: balance histogram, whale history, concentration and ledger balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators import wealth, whales
from ledgerscope.operators.temporal import as_date, date_lit, midnight_epoch
from ledgerscope.plans.activity import known_addresses_job
from ledgerscope.plans.common import (GENESIS, NONZERO_HISTORY_START, WHALE_MIN_AMOUNT, ledger, max_value,
                                      publish_root, state_root)
from ledgerscope.plans.kept_balances import KeptBalances
from ledgerscope.session import path_exists
from ledgerscope.sinks import publish_dated, replace_snapshot
from ledgerscope.sources.tables import lands_in_files


def _snapshot_date(balances: DataFrame, d) -> dt.date:
    """The given date, else the newest snapshot, else (without snapshots) the epoch."""
    return as_date(d) if d is not None else max_value(balances, "snapshot_date") or dt.date(1970, 1, 1)


def handed_addresses(spark: SparkSession, base: str) -> DataFrame | None:
    """The address set written by the last address growth run over ``base``, or None before the first."""
    path = f"{publish_root(spark, base)}/known_addresses"
    return spark.read.parquet(path).select("address") if path_exists(spark, path) else None


def wallet_balance_distribution_job(spark: SparkSession, base: str, snapshot_date: dt.date | None = None,
                                    addresses: DataFrame | None = None, publish: bool = True) -> DataFrame:
    """Histogram of tracked balances (>= 10,000 STX) on a snapshot date (default the newest),
    in 500-STX bins labelled by upper edge with an overflow bin at 10,000,000 STX.

    ``addresses`` limits the snapshot to a set of addresses, such as :func:`handed_addresses`, the one
    that the address growth job hands over.  Publishes the per-address balances and the histogram as
    dated datasets.
    """
    bal = ledger(spark, base).balances
    d = _snapshot_date(bal, snapshot_date)
    per = wealth.one_balance_per_address(bal.where(F.col("snapshot_date") == date_lit(d)))
    if addresses is not None:
        per = per.join(addresses.select("address").distinct(), "address", "left_semi")
    hist = wealth.balance_histogram(per)
    if publish:
        root = publish_root(spark, base)
        known = per.where("balance is not null").select("address", (F.col("balance") / 1e6).alias("stx"), "balance")
        stored = publish_dated(known, root, "wallet_balances_raw", d)
        path = publish_dated(wealth.balance_histogram(spark.read.parquet(stored)), root, "wallet_balances", d)
        hist = spark.read.parquet(path)
    return hist


def whale_balance_snapshot_job(spark: SparkSession, base: str, snapshot_date: dt.date | None = None,
                               history: str | None = None) -> DataFrame:
    """Store the date's tracked balances in the whale history table (partitioned by the
    snapshot's midnight epoch), replacing that timestamp's earlier rows; returns them."""
    bal = ledger(spark, base).balances
    d = _snapshot_date(bal, snapshot_date)
    ts = midnight_epoch(d)
    per = wealth.one_balance_per_address(bal.where(F.col("snapshot_date") == date_lit(d)))
    rows = wealth.whale_rows(per, ts)
    table = history or f"{state_root(spark, base)}/whale_historical_stx_balances"
    replace_snapshot(rows, table, "timestamp", ts)
    stored = spark.read.schema(schemas.WHALE_HISTORY).parquet(table) if path_exists(spark, table) else rows
    return stored.where(F.col("timestamp") == ts).select("timestamp", "whale_address", "balance")


def nonzero_balances_over_time_job(spark: SparkSession, base: str, start: dt.date = NONZERO_HISTORY_START,
                                   run_date: dt.date | None = None) -> DataFrame:
    """Addresses with a positive balance on every snapshot date in [start, run date]."""
    bal = ledger(spark, base).balances
    d = _snapshot_date(bal, run_date)
    window = bal.where(F.col("snapshot_date").between(date_lit(start), date_lit(d)))
    return wealth.nonzero_counts(wealth.one_balance_per_address(window))


def wealth_concentration_job(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: funded addresses, and Gini, median and whale share of tracked balances."""
    balances = ledger(spark, base).balances
    per = wealth.one_balance_per_address(balances)
    return (wealth.nonzero_counts(per).join(wealth.concentration(per, raw=balances), "snapshot_date", "left")
            .select("snapshot_date", "nonzero_addresses", "gini", "median_balance", "whale_percent"))


def balance_quantiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate balance percentiles per snapshot date, for dashboards over many addresses."""
    return wealth.balance_quantiles_approx(wealth.one_balance_per_address(ledger(spark, base).balances))


def ledger_balances_job(spark: SparkSession, base: str, max_height: int | None = None) -> DataFrame:
    """Balance of every address from canonical token events up to a height (default: all).

    Of events that land as a folder of files, only those after the nearest checkpoint are read."""
    if lands_in_files(spark, base, "stx_events"):
        return KeptBalances(spark, base).refresh().at(max_height)
    return wealth.ledger_balances(ledger(spark, base).stx_events, max_height)


def address_activity_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Per address: first and last height, events and amounts sent and received."""
    return wealth.address_activity_profile(ledger(spark, base).stx_events)


def whale_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    """All token movements of at least one million STX with both parties known."""
    return whales.whale_transfers(ledger(spark, base).stx_events, WHALE_MIN_AMOUNT)


def latest_whale_tx_job(spark: SparkSession, base: str) -> DataFrame:
    """The newest token transfer transaction of at least one million STX."""
    return whales.latest_whale_tx(ledger(spark, base).txs, WHALE_MIN_AMOUNT)


def latest_whale_movements_job(spark: SparkSession, base: str, k: int = 500,
                               explorer_url: str = whales.DEFAULT_EXPLORER_URL,
                               publish: bool = True) -> DataFrame:
    """The 500 newest whale movements with block time, type label and explorer link; exported
    as a gzipped CSV with a header, replacing the previous export."""
    from ledgerscope.sinks import write_csv_export, write_table
    lg = ledger(spark, base)
    out = whales.latest_whale_movements(lg.stx_events, lg.blocks, WHALE_MIN_AMOUNT, k, explorer_url)
    if publish:
        root = publish_root(spark, base)
        write_table(out, f"{root}/latest_movements_table")
        out = spark.read.parquet(f"{root}/latest_movements_table")
        write_csv_export(out.orderBy("rank"), f"{root}/latest_movements_csv")
    return out


def transfer_usd_values_job(spark: SparkSession, base: str) -> DataFrame:
    """USD value of each canonical token transfer at the STX rate in force at its block time."""
    lg = ledger(spark, base)
    return whales.transfer_usd_values(lg.txs, lg.usd_rates)


def whale_flow_daily_usd_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily count, STX and USD value of canonical whale movements."""
    lg = ledger(spark, base)
    return whales.whale_flow_daily_usd(lg.stx_events, lg.blocks, lg.usd_rates, WHALE_MIN_AMOUNT)


def known_address_balances_job(spark: SparkSession, base: str, genesis: dt.date = GENESIS,
                               run_date: dt.date | None = None) -> DataFrame:
    """Every address seen in token events up to the run date (default: the newest snapshot) with its
    balance in STX that day, null where none is known.

    Also publishes the balances of 10,000 STX or more and the number of positive balances of the day.
    """
    balances, root = ledger(spark, base).balances, publish_root(spark, base)
    d = _snapshot_date(balances, run_date)
    per = wealth.one_balance_per_address(balances.where(F.col("snapshot_date") == date_lit(d))).select("address", "balance")
    known = known_addresses_job(spark, base, genesis, d).join(per, "address", "left")
    path = publish_dated(known, root, "known_address_balances", d)
    known = spark.read.schema(known.schema).parquet(path)
    stx = (F.col("balance") / 1e6).alias("balance")
    publish_dated(wealth.tracked(known).select("address", stx), root, "tracked_balances", d)
    publish_dated(known.agg(F.count_if(F.col("balance") > 0).alias("positive_balances")), root, "positive_balances", d)
    return known.select("address", "first_day", stx)


def balance_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Every balance snapshot against the chain: which balances are missing, failed or differ from the token events."""
    lg = ledger(spark, base)
    return wealth.reconciled_balances(lg.balances, lg.stx_events, lg.blocks)


def supply_by_dormancy_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of the tracked supply sits idle, by the time since each address last sent tokens."""
    lg = ledger(spark, base)
    return wealth.supply_by_dormancy(wealth.one_balance_per_address(lg.balances), wealth.send_days(lg.stx_events, lg.blocks))


def whale_balance_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Which holders of 10,000 STX or more entered, left or stayed from one snapshot to the next."""
    return wealth.balance_changes(ledger(spark, base).balances)


_ONE = """(SELECT snapshot_date, address, max(balance) AS balance FROM balances
            WHERE balance IS NOT NULL GROUP BY 1, 2)"""

WALLET_BALANCE_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT * FROM {_ONE} WHERE snapshot_date = (SELECT max(snapshot_date) FROM balances))
SELECT CAST(least(10000 + 500 * (floor((balance - 10000000000) / 500000000) + 1), 10000000) AS BIGINT) AS label,
       count(*) AS address_count
FROM b WHERE balance >= 10000000000 GROUP BY 1
"""

WHALE_BALANCE_SNAPSHOT_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS d FROM balances)
SELECT CAST(epoch(CAST(d.d AS TIMESTAMP)) AS BIGINT) AS timestamp, address AS whale_address, balance / 1e6 AS balance
FROM {_ONE} b, d WHERE b.snapshot_date = d.d AND balance >= 10000000000
"""

NONZERO_BALANCES_OVER_TIME_SQL = f"""
SELECT snapshot_date, count(*) FILTER (WHERE balance > 0) AS nonzero_addresses FROM {_ONE} b
WHERE snapshot_date BETWEEN DATE '2022-02-28' AND (SELECT max(snapshot_date) FROM balances)
GROUP BY 1
"""

WEALTH_CONCENTRATION_SQL = f"""
WITH b AS (SELECT snapshot_date, balance / 1e6 AS b FROM {_ONE} b),
t AS (SELECT snapshot_date, b, b + 1e-7 AS x,
             row_number() OVER (PARTITION BY snapshot_date ORDER BY b) AS i,
             count(*) OVER (PARTITION BY snapshot_date) AS n
      FROM b WHERE b >= 10000),
g AS (SELECT snapshot_date, round_even(sum((2 * i - n - 1) * x) / (max(n) * sum(x)) * 100, 0) / 100 AS gini,
             median(b) AS median_balance, 100.0 * count(*) FILTER (WHERE b >= 100000) / count(*) AS whale_percent
      FROM t GROUP BY 1),
z AS (SELECT snapshot_date, count(*) FILTER (WHERE b > 0) AS nonzero_addresses FROM b GROUP BY 1)
SELECT z.snapshot_date, z.nonzero_addresses, g.gini, g.median_balance, g.whale_percent
FROM z LEFT JOIN g USING (snapshot_date)
"""

LEDGER_BALANCES_SQL = """
WITH e AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events WHERE canonical),
legs AS (SELECT recipient AS address, CAST(amount AS DECIMAL(38,0)) AS d FROM e WHERE recipient IS NOT NULL
         UNION ALL SELECT sender, -CAST(amount AS DECIMAL(38,0)) FROM e WHERE sender IS NOT NULL)
SELECT address, CAST(sum(d) AS DECIMAL(38,0)) AS balance FROM legs GROUP BY 1
"""

ADDRESS_ACTIVITY_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events WHERE canonical),
legs AS (SELECT sender AS address, true AS sent, block_height, amount FROM e WHERE sender IS NOT NULL
         UNION ALL SELECT recipient, false, block_height, amount FROM e WHERE recipient IS NOT NULL)
SELECT address, min(block_height) AS first_height, max(block_height) AS last_height,
       count(*) FILTER (WHERE sent) AS events_sent, count(*) FILTER (WHERE NOT sent) AS events_received,
       CAST(coalesce(sum(amount) FILTER (WHERE sent), 0) AS DECIMAL(38,0)) AS amount_sent,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS DECIMAL(38,0)) AS amount_received
FROM legs GROUP BY 1
"""

WHALE_TRANSFERS_SQL = """
SELECT DISTINCT ON (tx_id, event_index) tx_id, event_index, block_height, canonical, amount, sender, recipient
FROM stx_events WHERE amount >= 1000000000000 AND sender IS NOT NULL AND recipient IS NOT NULL
"""

LATEST_WHALE_TX_SQL = """
SELECT tx_id, burn_block_time AS latest_whale_timestamp,
       round_even(token_transfer_amount / 1e6 * 100, 0) / 100 AS latest_whale_amount
FROM txs WHERE token_transfer_amount >= 1000000000000
ORDER BY block_height DESC, token_transfer_amount DESC, tx_id ASC, canonical DESC LIMIT 1
"""

LATEST_WHALE_MOVEMENTS_SQL = """
WITH w AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events
           WHERE amount >= 1000000000000 AND sender IS NOT NULL AND recipient IS NOT NULL),
top AS (SELECT *, row_number() OVER (ORDER BY block_height DESC, amount DESC, tx_id, event_index) AS rank FROM w
        ORDER BY rank LIMIT 500)
SELECT CAST(rank AS INTEGER) AS rank, '0x' || lower(hex(top.tx_id)) AS tx_id, top.block_height, amount / 1e6 AS amount,
       sender, recipient, b.burn_block_time,
       CASE asset_event_type_id WHEN 1 THEN 'transfer' WHEN 2 THEN 'mint' ELSE 'burn' END AS tx_type,
       'https://explorer.stacks.co/txid/0x' || lower(hex(top.tx_id)) AS explorer_url
FROM top JOIN blocks b ON b.block_height = top.block_height AND b.canonical
"""

_RATE = """(SELECT price_usd FROM usd_rates r WHERE r.symbol = 'STX' AND r.unix_timestamp <= {t}
            ORDER BY r.unix_timestamp DESC LIMIT 1)"""

TRANSFER_USD_VALUES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txs WHERE canonical AND token_transfer_amount IS NOT NULL),
v AS (SELECT tx_id, burn_block_time, token_transfer_amount / 1e6 AS amount_stx,
             {_RATE.format(t='t.burn_block_time')} AS rate FROM t)
SELECT tx_id, burn_block_time, amount_stx, rate, amount_stx * rate AS usd FROM v
"""

WHALE_FLOW_DAILY_USD_SQL = f"""
WITH w AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events
           WHERE canonical AND amount >= 1000000000000 AND sender IS NOT NULL AND recipient IS NOT NULL),
t AS (SELECT w.amount, b.burn_block_time FROM w JOIN blocks b ON b.block_height = w.block_height AND b.canonical),
v AS (SELECT amount, burn_block_time, {_RATE.format(t='t.burn_block_time')} AS rate FROM t)
SELECT DATE '1970-01-01' + CAST(burn_block_time // 86400 AS INTEGER) AS day, count(*) AS transfers,
       CAST(sum(amount) AS DOUBLE) / 1e6 AS stx, coalesce(CAST(sum(CAST(amount / 1e6 * rate AS DECIMAL(38,9))) AS DOUBLE), 0) AS usd
FROM v GROUP BY 1
"""

KNOWN_ADDRESS_BALANCES_SQL = f"""
WITH p AS (SELECT DATE '2024-01-01' AS g, (SELECT max(snapshot_date) FROM balances) AS d),
r AS (SELECT DATE '1970-01-01' + CAST(burn_block_time // 86400 AS INTEGER) AS day, min(block_height) AS lo,
             max(block_height) AS hi FROM blocks GROUP BY 1),
ev AS (SELECT r.day, e.sender, e.recipient FROM stx_events e JOIN r ON e.block_height BETWEEN r.lo AND r.hi, p
       WHERE r.day BETWEEN p.g AND p.d),
k AS (SELECT address, min(day) AS first_day FROM (SELECT day, sender AS address FROM ev UNION ALL SELECT day, recipient FROM ev)
      WHERE address IS NOT NULL GROUP BY 1)
SELECT k.address, k.first_day, b.balance / 1e6 AS balance
FROM k LEFT JOIN (SELECT b.* FROM {_ONE} b, p WHERE b.snapshot_date = p.d) b USING (address)
"""

SUPPLY_BY_DORMANCY_SQL = f"""
WITH s AS (SELECT e.sender AS address, DATE '1970-01-01' + CAST(b.burn_block_time // 86400 AS INTEGER) AS day
           FROM stx_events e JOIN blocks b ON b.block_height = e.block_height AND b.canonical WHERE e.canonical),
i AS (SELECT o.snapshot_date, o.address, o.balance,
             o.snapshot_date - (SELECT max(s.day) FROM s WHERE s.address = o.address AND s.day <= o.snapshot_date) AS idle
      FROM {_ONE} o WHERE o.balance > 0),
g AS (SELECT snapshot_date, CASE WHEN idle IS NULL THEN 'never sent' WHEN idle < 30 THEN 'under 30' WHEN idle < 90 THEN '30 to 89'
                                 WHEN idle < 180 THEN '90 to 179' WHEN idle < 365 THEN '180 to 364' ELSE '365 or more' END AS band,
             count(*) AS addresses, sum(balance) AS held FROM i GROUP BY 1, 2)
SELECT snapshot_date, band, addresses, CAST(held AS DOUBLE) / 1e6 AS stx,
       CAST(held AS DOUBLE) / CAST(sum(held) OVER (PARTITION BY snapshot_date) AS DOUBLE) AS share FROM g
"""

WHALE_BALANCE_CHANGES_SQL = """
WITH o AS (SELECT snapshot_date, address, max(balance) AS balance FROM balances GROUP BY 1, 2),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
      FROM (SELECT DISTINCT snapshot_date FROM balances)),
a AS (SELECT d.snapshot_date, d.earlier, o.address FROM d JOIN o ON o.snapshot_date IN (d.snapshot_date, d.earlier)
      WHERE d.earlier IS NOT NULL GROUP BY ALL),
m AS (SELECT a.snapshot_date, a.address, CASE WHEN x.address IS NULL THEN 0 ELSE x.balance END AS b0,
             CASE WHEN y.address IS NULL THEN 0 ELSE y.balance END AS b1
      FROM a LEFT JOIN o x ON x.snapshot_date = a.earlier AND x.address = a.address
             LEFT JOIN o y ON y.snapshot_date = a.snapshot_date AND y.address = a.address)
SELECT snapshot_date, address, b0 / 1e6 AS previous_balance, b1 / 1e6 AS balance, (b1 - b0) / 1e6 AS change,
       CASE WHEN b0 IS NULL OR b1 IS NULL THEN 'unknown' WHEN b0 < 10000000000 THEN 'entered'
            WHEN b1 < 10000000000 THEN 'left' ELSE 'stayed' END AS status
FROM m WHERE b0 >= 10000000000 OR b1 >= 10000000000
"""

BALANCE_RECONCILIATION_SQL = """
WITH h AS (SELECT block_height, DATE '1970-01-01' + CAST(min(burn_block_time) // 86400 AS INTEGER) AS day
           FROM blocks WHERE canonical GROUP BY 1),
e AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events WHERE canonical),
l AS (SELECT recipient AS address, day, CAST(amount AS HUGEINT) AS delta FROM e JOIN h USING (block_height) WHERE recipient IS NOT NULL
      UNION ALL SELECT sender, day, -CAST(amount AS HUGEINT) FROM e JOIN h USING (block_height) WHERE sender IS NOT NULL),
s AS (SELECT DISTINCT snapshot_date FROM balances),
k AS (SELECT snapshot_date, address, CAST(sum(delta) AS DECIMAL(38,0)) AS ledger_balance FROM s JOIN l ON day <= snapshot_date GROUP BY 1, 2),
b AS (SELECT snapshot_date, address, max(balance) AS snapshot_balance, true AS listed FROM balances GROUP BY 1, 2)
SELECT snapshot_date, address, snapshot_balance, coalesce(ledger_balance, 0) AS ledger_balance,
       snapshot_balance - coalesce(ledger_balance, 0) AS difference,
       CASE WHEN listed IS NULL THEN 'missing' WHEN snapshot_balance IS NULL THEN 'failed'
            WHEN snapshot_balance = coalesce(ledger_balance, 0) THEN 'equal' ELSE 'different' END AS status
FROM k FULL JOIN b USING (snapshot_date, address)
"""
