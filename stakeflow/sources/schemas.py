"""Declared schemas of the twelve ledger tables.

Money and token quantities are lovelace-scale integers kept as
``decimal(20,0)`` so that ratios stay exact; times are UTC wall-clock
``timestamp_ntz``. The first column of every table is its row id.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 0)

TOKEN = T.StructType([
    T.StructField("policy", T.BinaryType()),
    T.StructField("name", T.BinaryType()),
    T.StructField("quantity", MONEY),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "block": _schema(
        ("id", T.LongType()), ("hash", T.BinaryType()), ("epoch_no", T.IntegerType()),
        ("slot_no", T.LongType()), ("epoch_slot_no", T.IntegerType()), ("block_no", T.LongType()),
        ("slot_leader_id", T.LongType()), ("size", T.IntegerType()), ("time", T.TimestampNTZType()),
        ("tx_count", T.IntegerType()),
    ),
    "slot_leader": _schema(
        ("id", T.LongType()), ("hash", T.BinaryType()), ("pool_hash_id", T.LongType()),
        ("description", T.StringType()),
    ),
    "pool_hash": _schema(("id", T.LongType()), ("view", T.StringType()), ("hash_raw", T.BinaryType())),
    "pool_update": _schema(
        ("id", T.LongType()), ("hash_id", T.LongType()), ("cert_index", T.IntegerType()),
        ("vrf_key_hash", T.BinaryType()), ("pledge", MONEY), ("active_epoch_no", T.IntegerType()),
        ("meta_id", T.LongType()), ("margin", T.DoubleType()), ("fixed_cost", MONEY),
        ("registered_tx_id", T.LongType()), ("reward_addr_id", T.LongType()),
        ("owner_addr_ids", T.ArrayType(T.LongType())),
    ),
    "pool_retire": _schema(
        ("id", T.LongType()), ("hash_id", T.LongType()), ("cert_index", T.IntegerType()),
        ("announced_tx_id", T.LongType()), ("retiring_epoch", T.IntegerType()),
    ),
    "stake_address": _schema(
        ("id", T.LongType()), ("view", T.StringType()), ("hash_raw", T.BinaryType()),
        ("script_hash", T.BinaryType()),
    ),
    "tx": _schema(
        ("id", T.LongType()), ("hash", T.BinaryType()), ("block_id", T.LongType()),
        ("block_index", T.IntegerType()), ("fee", MONEY), ("deposit", MONEY), ("size", T.IntegerType()),
        ("valid_contract", T.BooleanType()), ("mint", T.ArrayType(TOKEN)),
    ),
    "tx_out": _schema(
        ("id", T.LongType()), ("tx_id", T.LongType()), ("index", T.ShortType()),
        ("address", T.StringType()), ("address_raw", T.BinaryType()),
        ("address_has_script", T.BooleanType()), ("payment_cred", T.BinaryType()),
        ("stake_address_id", T.LongType()), ("value", MONEY), ("assets", T.ArrayType(TOKEN)),
    ),
    "tx_in": _schema(
        ("id", T.LongType()), ("tx_in_id", T.LongType()), ("tx_out_id", T.LongType()),
        ("tx_out_index", T.ShortType()), ("redeemer_id", T.LongType()),
    ),
    "tx_metadata": _schema(
        ("id", T.LongType()), ("tx_id", T.LongType()), ("key", MONEY), ("json", T.StringType()),
        ("bytes", T.BinaryType()),
    ),
    "epoch_stake": _schema(
        ("id", T.LongType()), ("addr_id", T.LongType()), ("pool_id", T.LongType()),
        ("amount", MONEY), ("epoch_no", T.IntegerType()),
    ),
    "reward": _schema(
        ("id", T.LongType()), ("addr_id", T.LongType()), ("type", T.StringType()), ("amount", MONEY),
        ("earned_epoch", T.IntegerType()), ("spendable_epoch", T.IntegerType()),
        ("pool_id", T.LongType()),
    ),
}

LEDGER_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Storage partition column of the tables that grow by epoch.
EPOCH_PARTITION = {"block": "epoch_no", "epoch_stake": "epoch_no", "reward": "earned_epoch"}

# Foreign keys whose dangling values the ingest report counts: (column, table).
REFERENCES: dict[str, list[tuple[str, str]]] = {
    "tx": [("block_id", "block")],
    "block": [("slot_leader_id", "slot_leader")],
    "tx_out": [("tx_id", "tx")],
    "tx_in": [("tx_in_id", "tx")],
    "tx_metadata": [("tx_id", "tx")],
    "epoch_stake": [("addr_id", "stake_address"), ("pool_id", "pool_hash")],
}
