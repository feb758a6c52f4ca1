"""Readers for the ledger tables, landed API payloads and generic files."""
