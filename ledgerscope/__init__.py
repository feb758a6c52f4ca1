"""ledgerscope: ledger and market analytics for a proof-of-transfer chain, as Spark jobs.

Operators are plain functions from DataFrames to a DataFrame; ``ledgerscope.plans`` wires
them into the published jobs, and ``ledgerscope.streaming`` keeps the activity series up to
date from tables read as streams.
"""

__all__ = ["session", "schemas"]
