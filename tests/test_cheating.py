"""Test that cheat detection orders each account's drives in one shuffle and splits only skewed accounts."""

from lapledger.models.cheating import add_drive_history
from lapledger.plans.league import League
from tests.compare import rows


def test_deduplicates_and_orders_drives_in_one_shuffle(spark, golden, capsys):
    add_drive_history(League(spark, golden).records).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "FileScan" in plan


def test_splitting_skewed_accounts_preserves_drive_history(
    spark, messy, as_on_a_cluster
):
    league = League(spark, messy)
    skewed_accounts = [
        account
        for (account,) in rows(league.records.select("account_id").distinct())[::2]
    ]
    expected = rows(add_drive_history(league.records))
    assert (
        rows(add_drive_history(league.records, skewed_accounts)) == expected
        and len(expected) == league.drives.count()
    )
