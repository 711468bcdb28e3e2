import pytest

from stakeflow.plans import chain
from stakeflow.sources.ledger import read_ledger
from tests.oracle import assert_same

CASES = [
    (chain.block_producers, chain.BLOCK_PRODUCERS_SQL),
    (chain.tx_outputs, chain.TX_OUTPUTS_SQL),
    (chain.tx_inputs, chain.TX_INPUTS_SQL),
    (chain.spend_links, chain.SPEND_LINKS_SQL),
    (chain.epoch_chain_stats, chain.EPOCH_CHAIN_STATS_SQL),
    (chain.ledger_epochs, chain.LEDGER_EPOCHS_SQL),
    (chain.daily_activity, chain.DAILY_ACTIVITY_SQL),
    (chain.fee_by_size_bucket, chain.FEE_BY_SIZE_BUCKET_SQL),
    (chain.tx_balance_check, chain.TX_BALANCE_CHECK_SQL),
    (chain.address_lifetimes, chain.ADDRESS_LIFETIMES_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, which, plan, sql):
    location = request.getfixturevalue(which)
    assert_same(plan(read_ledger(spark, location)), location, sql)


def test_output_schema(spark, sf0001):
    df = chain.tx_outputs(read_ledger(spark, sf0001))
    assert df.schema.simpleString() == (
        "struct<tx_id:bigint,tx_hash:binary,tx_hash_hex:string,tx_fee:decimal(20,0),"
        "tx_deposit:decimal(20,0),tx_size:int,block_id:bigint,epoch_no:int,block_no:bigint,"
        "slot_no:bigint,epoch_slot_no:int,slot_leader_id:bigint,output_address:string,"
        "output_address_raw:binary,index:smallint,value:decimal(20,0),stake_address_id:bigint,"
        "payment_cred:binary,val_rank:bigint>")
