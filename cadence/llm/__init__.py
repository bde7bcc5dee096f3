"""Operators for preparing language-model training text.

Exact and near-duplicate removal, toxicity scoring, replacement of personal
data, URL rules, secret scans, balanced shards, length-bucketed batches,
subword encoding, tries of conversations, texts with their middle to fill in and
compressed token files. Every operator takes DataFrames and plain parameters and
returns a DataFrame; ``cadence.llm.queries`` applies each one to a folder of
tables.
"""
