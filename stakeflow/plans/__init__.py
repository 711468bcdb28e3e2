"""Query plans over the ledger, grouped by subject.

Each module holds the DataFrame functions of its subject and, as top-level
``*_SQL`` constants, DuckDB statements that state the same results over the
raw tables; the test suite compares the two.
"""
