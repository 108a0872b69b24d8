"""Pre-load checks and ignored-update listings against their DuckDB reference statements."""

import pytest
from oracle import assert_same

from ordersmith.plans import checks

CASES = [
    (checks.not_null_check, checks.NOT_NULL_CHECK_SQL),
    (checks.primary_key_check, checks.PRIMARY_KEY_CHECK_SQL),
    (checks.row_rules_check, checks.ROW_RULES_CHECK_SQL),
    (checks.type_fit_check, checks.TYPE_FIT_CHECK_SQL),
    (checks.unique_email_check, checks.UNIQUE_EMAIL_CHECK_SQL),
    (checks.foreign_key_check, checks.FOREIGN_KEY_CHECK_SQL),
    (checks.ignored_order_updates, checks.IGNORED_ORDER_UPDATES_SQL),
    (checks.ignored_customer_updates, checks.IGNORED_CUSTOMER_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_match_reference(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def test_foreign_keys_keep_one_set_of_keys_per_parent(spark, sf001, capsys):
    checks.foreign_key_check(spark, sf001).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("Aggregate") == 2
