"""Declared schemas of the ledger, market and landing tables.

Every read uses one of these, so a drifting source fails loudly instead of being inferred.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BLOCKS = _schema(("index_block_hash", BinaryType()), ("block_height", LongType()),
                 ("burn_block_height", LongType()), ("burn_block_time", LongType()),
                 ("canonical", BooleanType()))

TXS = _schema(("tx_id", BinaryType()), ("block_height", LongType()), ("burn_block_time", LongType()),
              ("canonical", BooleanType()), ("tx_type", StringType()), ("tx_status", StringType()),
              ("sender_address", StringType()), ("token_transfer_recipient_address", StringType()),
              ("token_transfer_amount", LongType()), ("fee_rate", LongType()), ("nonce", LongType()))

STX_EVENTS = _schema(("tx_id", BinaryType()), ("event_index", IntegerType()), ("block_height", LongType()),
                     ("canonical", BooleanType()), ("asset_event_type_id", IntegerType()),
                     ("amount", LongType()), ("sender", StringType()), ("recipient", StringType()))

MICROBLOCKS = _schema(("microblock_hash", BinaryType()), ("block_height", LongType()),
                      ("microblock_sequence", IntegerType()), ("receive_timestamp", TimestampType()),
                      ("microblock_canonical", BooleanType()), ("tx_count", IntegerType()))

NFT_EVENTS = _schema(("event_id", LongType()), ("asset_identifier", StringType()), ("token_id", LongType()),
                     ("block_height", LongType()), ("canonical", BooleanType()),
                     ("asset_event_type", StringType()), ("sender", StringType()),
                     ("recipient", StringType()), ("price", LongType()))

BALANCES = _schema(("snapshot_date", DateType()), ("address", StringType()), ("balance", LongType()))

BLOCK_COMMITS = _schema(("block_height", LongType()), ("stx_address", StringType()),
                        ("commit_value", LongType()), ("commit_btc_gas_fee", LongType()),
                        ("is_winner", BooleanType()))

BLOCK_INFO = _schema(("block_height", LongType()), ("winner_stx_address", StringType()),
                     ("block_reward", LongType()), ("tx_reward", LongType()))

CYCLES = _schema(("cycle_no", IntegerType()), ("start_height", LongType()), ("end_height", LongType()),
                 ("total_stackers", LongType()), ("total_stacked", LongType()),
                 ("minimum_threshold", LongType()), ("open_price", DoubleType()))

USD_RATES = _schema(("symbol", StringType()), ("unix_timestamp", LongType()), ("price_usd", DoubleType()))

POOL_DEPOSITS = _schema(("deposit_id", LongType()), ("pool_address", StringType()),
                        ("stacker_address", StringType()), ("amount", LongType()),
                        ("block_height", LongType()))

PAYLOADS = _schema(("payload_id", LongType()), ("provider", StringType()), ("resource", StringType()),
                   ("resource_id", StringType()), ("fetched_at", TimestampType()), ("status", IntegerType()),
                   ("body", StringType()))

# Stored outputs that later runs read back.
PRICE_HISTORY = _schema(("unix_timestamp", LongType()), ("price_usd", DoubleType()))
WHALE_HISTORY = _schema(("timestamp", LongType()), ("whale_address", StringType()), ("balance", DoubleType()))
SUPPLY_HISTORY = _schema(("day", DateType()), ("supply", LongType()))
POOL_NAMES = _schema(("pool_address", StringType()), ("name", StringType()))

TABLES = {
    "blocks": BLOCKS,
    "txs": TXS,
    "stx_events": STX_EVENTS,
    "microblocks": MICROBLOCKS,
    "nft_events": NFT_EVENTS,
    "balances": BALANCES,
    "block_commits": BLOCK_COMMITS,
    "block_info": BLOCK_INFO,
    "cycles": CYCLES,
    "usd_rates": USD_RATES,
    "pool_deposits": POOL_DEPOSITS,
    "payloads": PAYLOADS,
    "extra_payloads": PAYLOADS,
}
