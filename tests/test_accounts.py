"""Worth, payments and history of orders, and the accounts behind them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright.functions import groups
from cartwright.operators import accounts as operators
from cartwright.operators.reference_sql import reference_sql
from cartwright.plans import accounts
from tests.conftest import duck, norm, rows_of

HISTORY = """
WITH log AS (SELECT log_id, order_id, status, msg, reported FROM order_log
             UNION ALL SELECT log_id, order_id, status, msg, reported FROM ({audit})),
     changes AS (SELECT * FROM log WHERE msg LIKE '% changed status to: %')
SELECT order_id, row_number() OVER w, log_id, status, reported, lead(reported) OVER w,
       (epoch_us(lead(reported) OVER w) - epoch_us(reported)) // 1000000
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY reported, log_id)
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", ["customer_retention", "net_order_totals", "payment_reconciliation",
                                 "customer_segments", "linked_accounts"])
def test_reports_equal_their_sql(spark, request, folder, job):
    base = request.getfixturevalue(folder)
    want = duck(base).execute(reference_sql(job)).fetchall()
    assert want and norm(rows_of(getattr(accounts, job)(spark, base))) == norm(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_status_history_equals_its_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = duck(base).execute(HISTORY.format(audit=reference_sql("order_audit_log"))).fetchall()
    assert want and norm(rows_of(accounts.order_status_history(spark, base))) == norm(want)


def test_accounts_are_linked_along_a_chain(spark):
    """Made-up methods: each account shares a card or an account number with the next."""
    names = [f"u{i:03}" for i in range(120)]
    rows = [(u, f"c{(i + 1) // 2}", f"n{i // 2}") for i, u in enumerate(names)]
    rows += [("alone", "", None), ("other", "", "c1"), (None, "c1", "n1"), ("alone", "x", None)] + rows[:3]
    methods = spark.createDataFrame(rows, "user_id string, card_number string, account_num string")
    assert norm(rows_of(operators.linked_accounts(methods))) == [(u, "u000", 120) for u in names]
    assert operators.linked_accounts(methods.limit(0)).count() == 0


def test_kept_links_carry_no_constraints_into_the_next_turn(spark):
    links = spark.range(9).selectExpr("id AS a", "id + 1 AS b").where("a <> b")
    for _ in range(3):
        others = links.selectExpr("a AS c", "b AS d")
        links = groups._kept(links.join(others, F.col("a") == F.col("c")).select("a", "b"))
        assert links._jdf.queryExecution().analyzed().constraints().size() == 0


def test_scores_count_missing_values_as_lowest(spark):
    values = [None, None, 1, 1, 1, 2, 3, 3, 4, 5]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    scored = rows_of(operators.score_in_fifths(df, "v", "score"))
    lower = {v: sum(w is None or w < v for w in values) if v else 0 for v in values}
    assert norm(scored) == norm((v, 1 + 5 * lower[v] // len(values)) for v in values)
