"""Structured Streaming forms of the activity series and the rate ingest.

Each job reads a ledger table as a stream of Parquet files, keeps its state in the state
store (RocksDB) under the shared checkpoint folder, and appends each micro-batch's updated
rows to a result table in a folder named by the batch id.  A replayed batch rewrites its
own folder, so a restart never counts anything twice.  No watermark is set: late rows are
always counted, at the cost of state that grows with the distinct keys.
"""
