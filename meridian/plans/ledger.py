"""Share-ledger analytics over a table of contract calls.

The contract mutates state one call at a time; here the same facts come from
set operations over all calls: caller rights by join with the companies
table, proposal numbering and vote order by skew-safe per-company numbering,
approvals by grouped aggregates, and balances by signed movement legs summed
per holder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.context import job_dir, report_path
from meridian.operators.numbering import freeze, segmented_index, segmented_running_sum
from meridian.sources.sinks import report_overwrite
from meridian.sources.tables import read_table

# Contract entry points.
ACTIONS = ("propose", "confirm", "issue", "reissue", "transfer", "redeem")
DEC = "decimal(38,0)"


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Exact repeats count once; ``(company, seq)`` then identifies a call."""
    return calls.distinct()


def authorize_calls_with_quarantine(companies: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every distinct call with ``authorized``, calls of unknown companies or actions with a reason).

    Board membership is an ``array_contains`` on the company's board list, so
    the join is one equi-join on the company key.
    """
    comp = companies.select(
        F.col("company").alias("__company"), "founder", "system_address", "origin_token_count", "board",
        F.array_contains("board", F.col("founder")).alias("__founder_on_board"),
    )
    c = distinct_calls(calls)
    joined = c.join(comp, c["company"] == comp["__company"], "left")
    known = F.col("__company").isNotNull()
    member = F.coalesce(F.array_contains("board", F.col("sender")), F.lit(False))
    is_founder = F.coalesce(F.col("sender") == F.col("founder"), F.lit(False))
    action = F.col("action")
    allowed = (
        F.when(~known, F.lit(False))
        .when(action.isin("propose", "confirm"), member)
        .when(action.isin("issue", "reissue"), is_founder & F.coalesce(F.col("__founder_on_board"), F.lit(False)))
        .when(action.isin("transfer", "redeem"), is_founder)
        .otherwise(F.lit(False))
    )
    reason = F.when(~known, F.lit("unknown company")).when(~action.isin(*ACTIONS), F.lit("unknown action"))
    checked = joined.withColumns({"authorized": allowed, "reason": reason})
    quarantine = checked.where(F.col("reason").isNotNull()).select(*calls.columns, "reason")
    keep = [*calls.columns, "system_address", "origin_token_count", "authorized"]
    return checked.select(*keep), quarantine


def authorize_calls(companies: DataFrame, calls: DataFrame) -> DataFrame:
    checked, _ = authorize_calls_with_quarantine(companies, calls)
    return checked.select("call_id", "company", "seq", "action", "sender", "authorized")


def proposal_register(checked: DataFrame) -> DataFrame:
    """Authorized propose calls numbered 1, 2, ... per company in seq order."""
    props = checked.where(F.col("authorized") & (F.col("action") == "propose")).select(
        "company", F.col("sender").alias("proposer"), "seq", "called_at"
    )
    numbered = segmented_index(props, ["company"], ["seq"], name="proposal_id", start=1)
    return numbered.select("company", "proposal_id", "proposer", "seq", "called_at")


def proposal_tally(checked: DataFrame, register: DataFrame, companies: DataFrame) -> DataFrame:
    """Votes per registered proposal; a member's first confirm decides, early confirms do not count.

    ``early_votes`` counts every early confirm call, also repeated ones of a member.
    """
    votes = checked.where(F.col("authorized") & (F.col("action") == "confirm")).select("company", "proposal_id", "sender", "seq")
    reg = register.select("company", "proposal_id", F.col("seq").alias("proposal_seq"))
    judged = reg.join(votes, ["company", "proposal_id"], "left").groupBy("company", "proposal_id", "proposal_seq", "sender").agg(
        F.min("seq").alias("first_seq"), F.count_if(F.col("seq") < F.col("proposal_seq")).alias("early")
    )
    counted = F.col("first_seq") > F.col("proposal_seq")
    per = judged.groupBy("company", "proposal_id").agg(
        F.count(F.when(counted, True)).alias("votes"),
        F.sum("early").alias("early_votes"),
        F.max(F.when(counted, F.col("first_seq"))).alias("__last_vote"),
    )
    boards = companies.select("company", F.size(F.array_distinct("board")).cast("long").alias("board_size"))
    out = per.join(boards, "company", "left")
    approved = F.col("votes") == F.col("board_size")
    return out.select(
        "company", "proposal_id", F.col("votes").cast("long"), F.col("early_votes").cast("long"), "board_size",
        approved.alias("approved"), F.when(approved, F.col("__last_vote")).alias("approved_seq"),
    )


def approved_mints(checked: DataFrame, tally: DataFrame) -> DataFrame:
    """Authorized issue / reissue calls whose proposal was approved before the call, with the time of the call."""
    mints = checked.where(F.col("authorized") & F.col("action").isin("issue", "reissue"))
    ok = tally.where(F.col("approved")).select("company", "proposal_id", "approved_seq")
    backed = mints.join(ok, ["company", "proposal_id"], "inner").where(F.col("approved_seq") < F.col("seq"))
    amount = F.when(F.col("action") == "issue", F.col("origin_token_count")).otherwise(F.col("amount"))
    rows = backed.select(
        "company", "seq", "token_id", "proposal_id", F.col("system_address").alias("to_address"),
        amount.cast(DEC).alias("amount"), "called_at",
    )
    uses = rows.groupBy("company", "proposal_id").agg(F.count(F.lit(1)).alias("proposal_uses"))
    return rows.join(uses, ["company", "proposal_id"]).select(
        "company", "seq", "token_id", "proposal_id", "to_address", "amount", "proposal_uses", "called_at"
    )


def movements(checked: DataFrame, mints: DataFrame) -> DataFrame:
    """Signed legs (company, seq, called_at, leg, token_id, holder, amount, kind); NULL amounts count 0.

    ``leg`` orders the two legs of a transfer: the debit (0) before the credit (1).
    """
    zero = F.lit(0).cast(DEC)
    amt = F.coalesce(F.col("amount").cast(DEC), zero)
    mint_legs = mints.select(
        "company", "seq", "called_at", F.lit(1).alias("leg"), "token_id", F.col("to_address").alias("holder"),
        amt.alias("amount"), F.lit("mint").alias("kind"),
    )
    moves = checked.where(F.col("authorized") & F.col("action").isin("transfer", "redeem"))
    legs = moves.select(
        "company", "seq", "called_at", "token_id", "action", "from_address", "to_address", amt.alias("__amt")
    ).select(
        "company", "seq", "called_at", "token_id", "action",
        F.explode(
            F.when(
                F.col("action") == "transfer",
                F.array(
                    F.struct(F.lit(0).alias("leg"), F.col("from_address").alias("holder"), (-F.col("__amt")).alias("amount")),
                    F.struct(F.lit(1).alias("leg"), F.col("to_address").alias("holder"), F.col("__amt").alias("amount")),
                ),
            ).otherwise(
                F.array(F.struct(F.lit(0).alias("leg"), F.col("from_address").alias("holder"), (-F.col("__amt")).alias("amount")))
            )
        ).alias("l"),
    ).select(
        "company", "seq", "called_at", "l.leg", "token_id", "l.holder", F.col("l.amount").cast(DEC).alias("amount"),
        F.col("action").alias("kind"),
    )
    return mint_legs.unionByName(legs)


def token_balances(legs: DataFrame) -> DataFrame:
    return legs.groupBy("company", "token_id", "holder").agg(F.sum("amount").cast(DEC).alias("balance"))


def token_supply(legs: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(DEC)
    return legs.groupBy("company", "token_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "mint", F.col("amount"))), zero).cast(DEC).alias("minted"),
        F.coalesce(-F.sum(F.when(F.col("kind") == "redeem", F.col("amount"))), zero).cast(DEC).alias("redeemed"),
        F.count(F.when(F.col("kind") == "mint", True)).alias("mints"),
    ).select("company", "token_id", "minted", "redeemed", (F.col("minted") - F.col("redeemed")).cast(DEC).alias("supply"), "mints")


def ledger_overdrafts(legs: DataFrame) -> DataFrame:
    """Debit legs after which the holder's running balance (in seq order) is negative."""
    run = segmented_running_sum(legs, ["company", "token_id", "holder"], ["seq", "leg"], ["amount"], suffix="_after")
    return run.where((F.col("leg") == 0) & (F.col("amount_after") < 0)).select(
        "company", "seq", "token_id", "holder", (-F.col("amount")).cast(DEC).alias("amount"),
        F.col("amount_after").cast(DEC).alias("balance_after"),
    )


class LedgerState:
    """All derived ledger tables of one run, computed once and shared."""

    def __init__(self, companies: DataFrame, calls: DataFrame):
        self.companies = companies
        checked, self.quarantine = authorize_calls_with_quarantine(companies, calls)
        # Materialised once in the checkpoint folder: every derived table reads it,
        # and a lost executor re-reads it instead of re-running the join.
        self.checked = freeze(checked)
        self.register = proposal_register(self.checked)
        self.tally = proposal_tally(self.checked, self.register, companies)
        mints = approved_mints(self.checked, self.tally)
        self.mints = mints.drop("called_at")
        self.legs = movements(self.checked, mints)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "authorized_calls": self.checked.select("call_id", "company", "seq", "action", "sender", "authorized"),
            "quarantined_calls": self.quarantine,
            "proposal_register": self.register,
            "proposal_tally": self.tally,
            "approved_issuance": self.mints,
            "token_balances": token_balances(self.legs),
            "token_supply": token_supply(self.legs),
            "ledger_overdrafts": ledger_overdrafts(self.legs),
        }


def load_state(spark: SparkSession, base_dir: str) -> LedgerState:
    return LedgerState(read_table(spark, base_dir, "companies"), read_table(spark, base_dir, "ledger_calls"))


def run_authorize_calls(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """All calls with their authorization; those of unknown companies or actions replace the quarantine table as well."""
    tables = read_table(spark, base_dir, "companies"), read_table(spark, base_dir, "ledger_calls")
    _, unknown = authorize_calls_with_quarantine(*tables)
    report_overwrite(unknown, quarantine_path or report_path(spark, "call-quarantine"))
    return authorize_calls(*tables)


def run_proposal_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_state(spark, base_dir).register


def run_proposal_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_state(spark, base_dir).tally


def run_approved_issuance(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_state(spark, base_dir).mints


def run_token_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_balances(load_state(spark, base_dir).legs)


def run_token_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_supply(load_state(spark, base_dir).legs)


def run_ledger_overdrafts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_overdrafts(load_state(spark, base_dir).legs)


def rebuild_ledger_state(spark: SparkSession, companies: DataFrame, calls: DataFrame, out_dir: str) -> DataFrame:
    """Write every derived ledger table under ``out_dir``; returns (table, rows, path)."""
    state = LedgerState(companies, calls)
    written = []
    for name, df in state.tables().items():
        path = report_overwrite(df, f"{out_dir.rstrip('/')}/{name}")
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "table string, rows long, path string")


def run_ledger_state_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return rebuild_ledger_state(
        spark,
        read_table(spark, base_dir, "companies"),
        read_table(spark, base_dir, "ledger_calls"),
        out_dir or job_dir(spark, "ledger-state"),
    )


LEDGER_BASE_SQL = """
WITH c AS (SELECT DISTINCT * FROM ledger_calls),
a AS (
  SELECT c.*, k.system_address, k.origin_token_count, k.founder,
    CASE WHEN k.company IS NULL THEN false
         WHEN c.action IN ('propose', 'confirm') THEN coalesce(list_contains(k.board, c.sender), false)
         WHEN c.action IN ('issue', 'reissue') THEN coalesce(c.sender = k.founder AND list_contains(k.board, k.founder), false)
         WHEN c.action IN ('transfer', 'redeem') THEN coalesce(c.sender = k.founder, false)
         ELSE false END AS authorized
  FROM c LEFT JOIN companies k ON k.company = c.company),
reg AS (
  SELECT company, row_number() OVER (PARTITION BY company ORDER BY seq) AS proposal_id, sender AS proposer, seq, called_at
  FROM a WHERE authorized AND action = 'propose'),
v AS (SELECT company, proposal_id, sender, min(seq) AS first_seq FROM a WHERE authorized AND action = 'confirm' GROUP BY 1, 2, 3),
early AS (
  SELECT r.company, r.proposal_id, count(*) AS n FROM reg r
  JOIN a ON a.company = r.company AND a.proposal_id = r.proposal_id AND a.seq < r.seq AND a.authorized AND a.action = 'confirm' GROUP BY 1, 2),
t0 AS (
  SELECT r.company, r.proposal_id,
    count(CASE WHEN v.first_seq > r.seq THEN 1 END) AS votes,
    coalesce(any_value((SELECT n FROM early e WHERE e.company = r.company AND e.proposal_id = r.proposal_id)), 0) AS early_votes,
    max(CASE WHEN v.first_seq > r.seq THEN v.first_seq END) AS last_vote
  FROM reg r LEFT JOIN v ON v.company = r.company AND v.proposal_id = r.proposal_id GROUP BY 1, 2),
tally AS (
  SELECT t0.company, t0.proposal_id, t0.votes, t0.early_votes, len(list_distinct(k.board)) AS board_size,
    t0.votes = len(list_distinct(k.board)) AS approved,
    CASE WHEN t0.votes = len(list_distinct(k.board)) THEN t0.last_vote END AS approved_seq
  FROM t0 LEFT JOIN companies k ON k.company = t0.company),
m0 AS (
  SELECT a.company, a.seq, a.token_id, a.proposal_id, a.system_address AS to_address,
    CAST(CASE WHEN a.action = 'issue' THEN a.origin_token_count ELSE a.amount END AS DECIMAL(38,0)) AS amount
  FROM a JOIN tally t ON t.company = a.company AND t.proposal_id = a.proposal_id
  WHERE a.authorized AND a.action IN ('issue', 'reissue') AND t.approved AND t.approved_seq < a.seq),
mints AS (SELECT m0.*, count(*) OVER (PARTITION BY company, proposal_id) AS proposal_uses FROM m0),
legs AS (
  SELECT company, seq, 1 AS leg, token_id, to_address AS holder, coalesce(amount, 0) AS amount, 'mint' AS kind FROM mints
  UNION ALL SELECT company, seq, 0, token_id, from_address, -coalesce(amount, 0), action FROM a
    WHERE authorized AND action IN ('transfer', 'redeem')
  UNION ALL SELECT company, seq, 1, token_id, to_address, coalesce(amount, 0), action FROM a
    WHERE authorized AND action = 'transfer')
"""

AUTHORIZE_CALLS_SQL = LEDGER_BASE_SQL + "SELECT call_id, company, seq, action, sender, authorized FROM a"
PROPOSAL_REGISTER_SQL = LEDGER_BASE_SQL + "SELECT * FROM reg"
PROPOSAL_TALLY_SQL = LEDGER_BASE_SQL + "SELECT * FROM tally"
APPROVED_ISSUANCE_SQL = LEDGER_BASE_SQL + "SELECT * FROM mints"
TOKEN_BALANCES_SQL = LEDGER_BASE_SQL + """
SELECT company, token_id, holder, CAST(sum(amount) AS DECIMAL(38,0)) AS balance FROM legs GROUP BY 1, 2, 3
"""
TOKEN_SUPPLY_SQL = LEDGER_BASE_SQL + """
SELECT company, token_id,
  CAST(coalesce(sum(CASE WHEN kind = 'mint' THEN amount END), 0) AS DECIMAL(38,0)) AS minted,
  CAST(coalesce(-sum(CASE WHEN kind = 'redeem' THEN amount END), 0) AS DECIMAL(38,0)) AS redeemed,
  CAST(coalesce(sum(CASE WHEN kind = 'mint' THEN amount END), 0) - coalesce(-sum(CASE WHEN kind = 'redeem' THEN amount END), 0) AS DECIMAL(38,0)) AS supply,
  count(CASE WHEN kind = 'mint' THEN 1 END) AS mints
FROM legs GROUP BY 1, 2
"""
LEDGER_OVERDRAFTS_SQL = LEDGER_BASE_SQL + """
, run AS (SELECT *, sum(amount) OVER (PARTITION BY company, token_id, holder ORDER BY seq, leg
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM legs)
SELECT company, seq, token_id, holder, CAST(-amount AS DECIMAL(38,0)) AS amount, CAST(after AS DECIMAL(38,0)) AS balance_after
FROM run WHERE leg = 0 AND after < 0
"""


# Record dates of a year's shareholder register: the last day of each month.
MONTH_ENDS_2021 = tuple(dt.date(2021 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13))


def shareholder_register(legs: DataFrame, record_dates: Sequence[dt.date] = MONTH_ENDS_2021) -> DataFrame:
    """Holders with a balance other than 0 on each record date, and their share of the token's supply that day.

    One conditional sum per date gives a holder's balances on all dates in a
    single grouped pass, so movements are never multiplied by the dates.  NULL
    tokens and holders are values of their own.
    """
    dates = sorted(set(record_dates))
    day = F.col("called_at").cast("date")
    on = [f"on{i}" for i in range(len(dates))]
    zero = F.lit(0).cast(DEC)
    balances = legs.groupBy("company", "token_id", "holder").agg(
        *[F.sum(F.when(day <= F.lit(d), F.col("amount")).otherwise(zero)).cast(DEC).alias(c) for d, c in zip(dates, on)]
    )
    supply = balances.groupBy(F.col("company").alias("__c"), F.col("token_id").alias("__t")).agg(
        *[F.sum(c).cast(DEC).alias(f"supply_{c}") for c in on]
    )
    same_token = (F.col("company") == F.col("__c")) & F.col("token_id").eqNullSafe(F.col("__t"))
    per_date = [
        F.struct(F.lit(d).alias("record_date"), F.col(c).alias("balance"), F.col(f"supply_{c}").alias("supply"))
        for d, c in zip(dates, on)
    ]
    rows = balances.join(supply, same_token).select("company", "token_id", "holder", F.inline(F.array(*per_date)))
    share = F.when(F.col("supply") != 0, F.col("balance").cast("double") / F.col("supply").cast("double"))
    return rows.where(F.col("balance") != 0).select(
        "record_date", "company", "token_id", "holder", "balance", "supply", share.alias("share")
    )


def run_shareholder_register(
    spark: SparkSession, base_dir: str, record_dates: Sequence[dt.date] = MONTH_ENDS_2021
) -> DataFrame:
    return shareholder_register(load_state(spark, base_dir).legs, record_dates)


SHAREHOLDER_REGISTER_SQL = LEDGER_BASE_SQL + """
, dates AS (SELECT CAST(unnest(generate_series(DATE '2021-02-01', DATE '2022-01-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY AS DATE) AS record_date),
dated AS (SELECT legs.*, CAST(a.called_at AS DATE) AS day FROM legs JOIN a ON a.company = legs.company AND a.seq = legs.seq),
b AS (SELECT record_date, company, token_id, holder, CAST(sum(amount) AS DECIMAL(38,0)) AS balance
      FROM dates JOIN dated ON day <= record_date GROUP BY ALL),
s AS (SELECT *, CAST(sum(balance) OVER (PARTITION BY record_date, company, token_id) AS DECIMAL(38,0)) AS supply FROM b)
SELECT *, CASE WHEN supply <> 0 THEN CAST(balance AS DOUBLE) / CAST(supply AS DOUBLE) END AS share FROM s WHERE balance <> 0
"""


def token_holder_concentration(legs: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` largest positive holders of each token with their share of outstanding supply.

    Holders are ranked per (company, token_id) by balance, then address; each
    task keeps only its own ``top`` before the shuffle, so a token with very
    many holders stays cheap.  The share is NULL when the supply is not positive.
    """
    balances = token_balances(legs).where(F.col("balance") > 0)
    largest = Window.partitionBy("company", "token_id").orderBy(F.col("balance").desc(), F.col("holder"))
    ranked = balances.withColumn("rank", F.row_number().over(largest).cast("long")).where(F.col("rank") <= top)
    supply = token_supply(legs).select(F.col("company").alias("__c"), F.col("token_id").alias("__t"), "supply")
    cond = (ranked["company"] == supply["__c"]) & ranked["token_id"].eqNullSafe(supply["__t"])
    out = ranked.join(supply, cond, "left")
    share = F.when(F.col("supply") > 0, F.col("balance").cast("double") / F.col("supply").cast("double"))
    return out.select("company", "token_id", "rank", "holder", "balance", share.alias("share"))


def run_token_holder_concentration(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    return token_holder_concentration(load_state(spark, base_dir).legs, top)


TOKEN_HOLDER_CONCENTRATION_SQL = LEDGER_BASE_SQL + """
, bal AS (SELECT company, token_id, holder, CAST(sum(amount) AS DECIMAL(38,0)) AS balance FROM legs GROUP BY 1, 2, 3),
sup AS (SELECT company, token_id,
          coalesce(sum(CASE WHEN kind = 'mint' THEN amount END), 0) + coalesce(sum(CASE WHEN kind = 'redeem' THEN amount END), 0) AS supply
        FROM legs GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY company, token_id ORDER BY balance DESC, holder) AS rank
       FROM bal WHERE balance > 0)
SELECT rk.company, rk.token_id, rk.rank, rk.holder, rk.balance,
  CASE WHEN sup.supply > 0 THEN CAST(rk.balance AS DOUBLE) / CAST(sup.supply AS DOUBLE) END AS share
FROM rk LEFT JOIN sup ON sup.company = rk.company AND sup.token_id IS NOT DISTINCT FROM rk.token_id
WHERE rk.rank <= 3
"""
