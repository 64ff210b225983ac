"""Ledger votes and balances, roster lookups, numbering and reporting chains on hand-built rows.

Addresses and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from meridian.operators.hierarchy import management_chain
from meridian.operators.numbering import index_rows, segmented_index, segmented_running_sum
from meridian.operators.relational import board_split
from meridian.plans import ledger
from meridian.plans.activity import activity_report
from meridian.plans.roster import skip_level_managers

CALL_SCHEMA = (
    "call_id long, company string, seq long, sender string, action string, proposal_id long, token_id long, "
    "from_address string, to_address string, amount decimal(38,0), called_at timestamp_ntz"
)
T0 = dt.datetime(2021, 1, 1)


def _companies(spark, board):
    return spark.createDataFrame(
        [("co", "Co", "F", "SYS", Decimal(100), "2020-01-01", board)],
        "company string, company_name string, founder string, system_address string, "
        "origin_token_count decimal(38,0), founding_date string, board array<string>",
    )


def _calls(spark, rows):
    full = [
        (i + 1, "co", i + 1, *r[:-1], None if r[-1] is None else Decimal(r[-1]), T0 + dt.timedelta(minutes=i))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, CALL_SCHEMA)


def test_votes_need_every_member_once(spark):
    companies = _companies(spark, ["F", "A"])
    calls = _calls(spark, [
        ("F", "propose", None, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
    ])
    state = ledger.LedgerState(companies, calls)
    t = state.tally.first()
    assert (t["votes"], t["approved"]) == (1, False)
    calls2 = _calls(spark, [
        ("F", "propose", None, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
        ("A", "confirm", 1, None, None, None, None),
    ])
    t2 = ledger.LedgerState(companies, calls2).tally.first()
    assert (t2["votes"], t2["approved"], t2["approved_seq"]) == (2, True, 4)


def test_early_vote_is_flagged_and_not_counted(spark):
    companies = _companies(spark, ["F", "A"])
    calls = _calls(spark, [
        ("A", "confirm", 1, None, None, None, None),
        ("F", "propose", None, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
        ("A", "confirm", 1, None, None, None, None),
    ])
    t = ledger.LedgerState(companies, calls).tally.first()
    assert (t["votes"], t["early_votes"], t["approved"]) == (1, 1, False)


def test_balances_follow_mint_transfer_redeem(spark):
    companies = _companies(spark, ["F"])
    calls = _calls(spark, [
        ("F", "propose", None, None, None, None, None),
        ("F", "confirm", 1, None, None, None, None),
        ("F", "issue", 1, 7, None, None, None),
        ("F", "transfer", None, 7, "SYS", "A", 30),
        ("F", "redeem", None, 7, "A", None, 10),
        ("F", "transfer", None, 7, "A", "B", 50),
    ])
    state = ledger.LedgerState(companies, calls)
    bal = {r["holder"]: int(r["balance"]) for r in ledger.token_balances(state.legs).collect()}
    assert bal == {"SYS": 70, "A": -30, "B": 50}
    sup = ledger.token_supply(state.legs).first()
    assert (int(sup["minted"]), int(sup["redeemed"]), int(sup["supply"]), sup["mints"]) == (100, 10, 90, 1)
    assert sum(bal.values()) == int(sup["supply"])
    od = ledger.ledger_overdrafts(state.legs).collect()
    assert [(r["holder"], r["seq"], int(r["balance_after"])) for r in od] == [("A", 6, -30)]


def test_unauthorized_and_unknown_calls(spark):
    companies = _companies(spark, ["A"])
    calls = _calls(spark, [
        ("F", "propose", None, None, None, None, None),
        ("F", "issue", 1, 1, None, None, None),
        ("A", "propose", None, None, None, None, None),
        ("A", "vote", None, None, None, None, None),
    ]).unionByName(_calls(spark, [("A", "propose", None, None, None, None, None)]).selectExpr(
        "call_id + 100 AS call_id", "'other' AS company", "seq", "sender", "action", "proposal_id", "token_id",
        "from_address", "to_address", "amount", "called_at"))
    checked, quarantine = ledger.authorize_calls_with_quarantine(companies, calls)
    got = {(r["company"], r["seq"]): r["authorized"] for r in checked.collect()}
    assert got == {("co", 1): False, ("co", 2): False, ("co", 3): True, ("co", 4): False, ("other", 1): False}
    assert sorted(r["reason"] for r in quarantine.collect()) == ["unknown action", "unknown company"]


EMP = (
    "employee_id long, name string, state string, performance_role string, superior_id long, superior_name string, "
    "email string, directorate string, department string"
)


def test_skip_level_only_among_active(spark):
    emps = spark.createDataFrame([
        (1, "A", "active", "emp", 2, "B", "a@x", "D", "d"),
        (2, "B", "inactive", "emp", 3, "C", "b@x", "D", "d"),
        (3, "C", "active", "emp", None, None, "c@x", "D", "d"),
    ], EMP)
    got = {r["employee_id"]: r["skip_level_id"] for r in skip_level_managers(emps).collect()}
    assert got == {1: None, 3: None}


def test_activity_flag_one_row_per_employee(spark):
    emps = spark.createDataFrame([
        (1, "A", "active", "emp", None, None, "a@x", "D", "d"),
        (2, "B", "active", "emp", None, None, "b@x", "D", "d"),
    ], EMP)
    act = spark.createDataFrame([(1, dt.date(2022, 6, 3)), (1, dt.date(2022, 6, 4))], "user_id long, activity_date date")
    got = sorted((r[0], r[1]) for r in activity_report(emps, act).collect())
    assert got == [(1, "Aktif"), (2, "Tidak Aktif")]


def test_board_split(spark):
    df = spark.createDataFrame(
        [(None, "Individual KPI"), ("Board of Management", "Cascaded KPI"), ("Board of Management", "Predefined KPI"), ("X", None)],
        "directorate string, kpi_dependency string",
    )
    outside, inside = board_split(df)
    assert sorted(str(r[0]) for r in outside.collect()) == ["None", "X"]
    assert inside.count() == 1


def test_numbering_is_gap_free_and_skew_safe(spark):
    # one key holds a third of the rows
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(13)
    idx = index_rows(df, "n", 1).toPandas()
    assert sorted(idx.n) == list(range(1, len(rows) + 1))
    seg = segmented_index(df, ["k"], ["v"], "rn").toPandas()
    want = pd.DataFrame(rows, columns=["k", "v"]).assign(rn=lambda d: d.groupby("k").v.rank(method="first").astype(int))
    merged = seg.merge(want, on=["k", "v"], suffixes=("", "_w"))
    assert len(merged) == len(rows) and (merged.rn == merged.rn_w).all()
    run = segmented_running_sum(df, ["k"], ["v"], ["v"]).toPandas()
    want["cum"] = want.sort_values("v").groupby("k").v.cumsum()
    merged = run.merge(want, on=["k", "v"])
    assert (merged.v_running == merged.cum).all()


def test_management_chain_with_cycle_and_dangling_superior(spark):
    emps = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 2), (5, 99), (6, 7), (7, 6), (8, 6)], "employee_id long, superior_id long"
    )
    got = {r["employee_id"]: (r["depth"], r["top_id"], r["chain_size"]) for r in management_chain(emps).collect()}
    assert got[1] == (0, 1, 3)
    assert got[2] == (1, 1, 2)
    assert got[3] == (2, 1, 0)
    assert got[5] == (0, 5, 0)
    assert got[6][:2] == (None, None) and got[8][:2] == (None, None)


def test_scan_layout_numbering_is_stable(spark, small_dir):
    from meridian.sources.tables import read_table

    goals = read_table(spark, small_dir, "goals").where("owner_id IS NOT NULL").select("goal_id", "owner_id", "goal_name")
    a = index_rows(goals, "n", 0, scan_layout=True).toPandas()
    b = index_rows(goals, "n", 0, scan_layout=True).toPandas()
    assert sorted(a.n) == list(range(len(a)))
    assert a.sort_values("n").reset_index(drop=True).equals(b.sort_values("n").reset_index(drop=True))


def test_chain_sizes_around_a_reporting_cycle(spark):
    """1 -> 2 -> 3 -> 1 is a cycle; 4 and 5 report to 1, 6 to 5; 7 reports to itself; 8 reports to the top 9."""
    links = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 1), (6, 5), (7, 7), (8, 9), (9, None)]
    got = management_chain(spark.createDataFrame(links, "employee_id long, superior_id long")).collect()
    assert {r.employee_id: r.chain_size for r in got} == {1: 5, 2: 5, 3: 5, 4: 0, 5: 1, 6: 0, 7: 0, 8: 0, 9: 1}
    assert {r.employee_id for r in got if r.depth is None} == {1, 2, 3, 4, 5, 6, 7}
