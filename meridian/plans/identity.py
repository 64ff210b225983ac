"""Which employee each e-mail spelling in the business tables belongs to."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meridian.context import job_dir
from meridian.sources.sinks import publish_table
from meridian.sources.tables import read_table

# Columns that name a person by e-mail.
EMAIL_COLUMNS = {
    "goals": ("owner_email",),
    "review_assignments": ("reviewee_email", "reviewer_email"),
    "feedback_ratings": ("reviewee_email",),
    "posts": ("creator_email",),
}


def plain_text(text: str) -> str:
    """Without accents, case and outer white space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return bare.lower().strip()


@F.pandas_udf(StringType())
def plain_form(emails: pd.Series) -> pd.Series:
    """Spark has no function for Unicode decomposition, so this one step runs in Python."""
    return emails.map(plain_text, na_action="ignore")


def email_mentions(tables: dict[str, DataFrame]) -> DataFrame:
    """(email, mentions) over all columns of :data:`EMAIL_COLUMNS`; each column is counted before the shuffle."""
    columns = [tables[name].select(F.col(c).alias("email")) for name, cols in EMAIL_COLUMNS.items() for c in cols]
    cells = reduce(DataFrame.unionAll, columns)
    return cells.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("mentions"))


def employee_identity_match(employees: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per spelling with its employee: by the exact e-mail, or else by its plain form.

    Employees are counted per e-mail and per plain form before the joins, so
    shared addresses never multiply rows.
    """
    people = employees.select("employee_id", "email").where(F.col("email").isNotNull())

    def known(key, name: str) -> DataFrame:
        found = F.struct(F.count(F.lit(1)).alias("n"), F.min("employee_id").alias("employee_id"))
        return people.groupBy(key).agg(found.alias(name))

    spelled = mentions.withColumn("plain", plain_form("email"))
    joined = spelled.join(known(F.col("email"), "exact"), "email", "left").join(
        known(plain_form("email").alias("plain"), "variant"), "plain", "left"
    )
    found = F.coalesce("exact", "variant")
    candidates = F.coalesce(found["n"], F.lit(0))
    match = (
        F.when(candidates == 0, "none")
        .when(candidates > 1, "ambiguous")
        .when(F.col("exact").isNotNull(), "exact")
        .otherwise("variant")
    )
    return joined.select(
        "email", "mentions", candidates.alias("candidates"), match.alias("match"),
        F.when(candidates == 1, found["employee_id"]).alias("employee_id"),
    )


def run_employee_identity_match(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all matches to ``<out_dir>/matches``, those to look at by hand to ``<out_dir>/review``; return the former."""
    out_dir = out_dir or job_dir(spark, "identity-match")
    mentions = email_mentions({name: read_table(spark, base_dir, name) for name in EMAIL_COLUMNS})
    matches = publish_table(employee_identity_match(read_table(spark, base_dir, "employees"), mentions), f"{out_dir}/matches")
    publish_table(matches.where(F.col("match").isin("none", "ambiguous")), f"{out_dir}/review")
    return matches


EMPLOYEE_IDENTITY_MATCH_SQL = r"""
WITH cells AS (
  SELECT owner_email AS email FROM goals UNION ALL SELECT reviewee_email FROM review_assignments
  UNION ALL SELECT reviewer_email FROM review_assignments UNION ALL SELECT reviewee_email FROM feedback_ratings
  UNION ALL SELECT creator_email FROM posts),
s AS (SELECT email, count(*) AS mentions FROM cells WHERE email IS NOT NULL GROUP BY 1),
e AS (SELECT employee_id, email, regexp_replace(lower(strip_accents(email)), '^\s+|\s+$', '', 'g') AS plain FROM employees),
x AS (SELECT email, count(*) AS n, min(employee_id) AS id FROM e GROUP BY 1),
p AS (SELECT plain, count(*) AS n, min(employee_id) AS id FROM e GROUP BY 1)
SELECT s.email, s.mentions, coalesce(x.n, p.n, 0) AS candidates,
  CASE WHEN coalesce(x.n, p.n) IS NULL THEN 'none' WHEN coalesce(x.n, p.n) > 1 THEN 'ambiguous'
       WHEN x.n = 1 THEN 'exact' ELSE 'variant' END AS match,
  CASE WHEN coalesce(x.n, p.n) = 1 THEN coalesce(x.id, p.id) END AS employee_id
FROM s LEFT JOIN x ON x.email = s.email
LEFT JOIN p ON p.plain = regexp_replace(lower(strip_accents(s.email)), '^\s+|\s+$', '', 'g')
"""
