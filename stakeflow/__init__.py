"""Ledger analytics for proof-of-stake chains, written as Spark DataFrame jobs.

The library reads a chain index (blocks, transactions, outputs, spends,
certificates, stake snapshots, rewards and metadata) and derives pool history,
reward splits, resolved inputs and outputs, token mints and holdings, price
feeds and chain statistics. Every operator is a function from DataFrames to a
DataFrame so Catalyst plans the whole query; the jobs in :mod:`stakeflow.jobs`
bind the operators to a table location.
"""

from stakeflow.sources.ledger import Ledger, read_ledger, read_ledger_jdbc

__all__ = ["Ledger", "read_ledger", "read_ledger_jdbc"]
