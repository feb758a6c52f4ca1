"""Jobs on where tokens go: realised profit of addresses and their rank in the flow of tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import flows
from ledgerscope.plans.common import ledger


def address_realized_profit_job(spark: SparkSession, base: str) -> DataFrame:
    """Profit or loss of each sender in USD: the tokens it sent, at the rates of leaving and of coming in, first in, first out."""
    lg = ledger(spark, base)
    return flows.realized_profit(lg.stx_events, lg.blocks, lg.usd_rates)


def address_flow_rank_job(spark: SparkSession, base: str, followed: float = 0.85) -> DataFrame:
    """Which addresses matter most in the flow of tokens: those that get much of what other high-ranking ones send."""
    return flows.flow_rank(ledger(spark, base).stx_events, followed)


ADDRESS_REALIZED_PROFIT_SQL = """
WITH t AS (SELECT block_height, min(burn_block_time) AS t FROM blocks WHERE canonical GROUP BY 1),
p AS (SELECT block_height, (SELECT price_usd FROM usd_rates r WHERE r.symbol = 'STX' AND r.unix_timestamp <= t.t
                            ORDER BY r.unix_timestamp DESC LIMIT 1) AS rate FROM t),
e AS (SELECT DISTINCT ON (tx_id, event_index) * FROM stx_events
      WHERE canonical AND amount > 0 AND sender IS DISTINCT FROM recipient),
l AS (SELECT recipient AS address, block_height, amount AS i, 0 AS o FROM e UNION ALL SELECT sender, block_height, 0, amount FROM e),
h AS (SELECT address, block_height, sum(i) AS i, sum(o) AS o FROM l WHERE address IS NOT NULL GROUP BY 1, 2),
c AS (SELECT h.*, rate, sum(i) OVER w AS ci, sum(o) OVER w AS co FROM h LEFT JOIN p USING (block_height)
      WINDOW w AS (PARTITION BY address ORDER BY block_height)),
u AS (SELECT *, co + least(0, min(ci - co) OVER (PARTITION BY address ORDER BY block_height)) AS cu FROM c),
v AS (SELECT *, coalesce(lag(cu) OVER (PARTITION BY address ORDER BY block_height), 0) AS pu FROM u),
m AS (SELECT v.address, least(v.cu, b.ci) - greatest(v.pu, b.ci - b.i) AS n, v.rate AS price, b.rate AS cost
      FROM v JOIN u b ON b.address = v.address AND b.ci > v.pu AND b.ci - b.i < v.cu AND b.i > 0 AND v.cu > v.pu),
s AS (SELECT address, sum(n) AS n, CAST(sum(CAST(n / 1e6 * price AS DECIMAL(38,9))) AS DOUBLE) AS proceeds,
             CAST(sum(CAST(n / 1e6 * cost AS DECIMAL(38,9))) AS DOUBLE) AS cost
      FROM m WHERE price IS NOT NULL AND cost IS NOT NULL GROUP BY 1)
SELECT address, CAST(sum(o) AS DOUBLE) / 1e6 AS sent_stx, coalesce(CAST(any_value(s.n) AS DOUBLE) / 1e6, 0) AS priced_stx,
       coalesce(any_value(s.proceeds), 0) AS proceeds_usd, coalesce(any_value(s.cost), 0) AS cost_usd,
       round_even((proceeds_usd - cost_usd) * 100, 0) / 100 AS profit_usd
FROM h LEFT JOIN s USING (address) GROUP BY 1 HAVING sum(o) > 0
"""
