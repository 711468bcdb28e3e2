"""Build small ledgers from hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stakeflow.sources.ledger import Ledger
from stakeflow.sources.schemas import SCHEMAS

BASE = dt.datetime(2024, 1, 1)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ada(x) -> Decimal:
    return Decimal(str(x)) * 1_000_000


class Builder:
    """Blocks, transactions and certificates placed in epochs, in time order."""

    def __init__(self, spark):
        self.spark = spark
        self.rows = {name: [] for name in SCHEMAS}
        self.clock = 0
        self.rows["slot_leader"].append({"id": 1, "pool_hash_id": 1, "hash": b"l", "description": "leader"})
        self.rows["pool_hash"].append({"id": 1, "view": "pool1", "hash_raw": b"\x01" * 28})
        for addr in range(1, 6):
            self.rows["stake_address"].append({"id": addr, "view": f"stake{addr}", "hash_raw": bytes([addr])})

    def block(self, epoch: int) -> int:
        self.clock += 1
        bid = len(self.rows["block"]) + 1
        self.rows["block"].append({"id": bid, "hash": bytes([bid]), "epoch_no": epoch, "slot_no": self.clock,
                                   "block_no": bid, "slot_leader_id": 1, "size": 1,
                                   "time": BASE + dt.timedelta(hours=self.clock), "tx_count": 1})
        return bid

    def tx(self, epoch: int) -> int:
        bid = self.block(epoch)
        tid = 100 + len(self.rows["tx"])
        self.rows["tx"].append({"id": tid, "hash": bytes([tid % 256]), "block_id": bid, "block_index": 0,
                                "fee": Decimal(1), "deposit": Decimal(0), "size": 1, "valid_contract": True})
        return tid

    def epochs(self, first: int, last: int):
        for e in range(first, last + 1):
            self.block(e)

    def certificate(self, uid, epoch, active, margin, owners, reward_addr=1):
        tid = self.tx(epoch)
        self.rows["pool_update"].append({
            "id": uid, "hash_id": 1, "cert_index": 0, "vrf_key_hash": b"v", "pledge": Decimal(1),
            "active_epoch_no": active, "meta_id": None, "margin": margin, "fixed_cost": Decimal(340),
            "registered_tx_id": tid, "reward_addr_id": reward_addr, "owner_addr_ids": owners})
        return tid

    def notice(self, rid, epoch, retiring):
        tid = self.tx(epoch)
        self.rows["pool_retire"].append({"id": rid, "hash_id": 1, "cert_index": 0, "announced_tx_id": tid,
                                         "retiring_epoch": retiring})

    def ledger(self) -> Ledger:
        return Ledger(**{name: frame(self.spark, name, rows) for name, rows in self.rows.items()})
