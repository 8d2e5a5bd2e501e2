"""Every query with reference SQL matches it on the sample tables and the odd tables."""

import pytest

from labledger import jobs
from labledger.plans.sql import reference_sql, reference_sql_names
from tests.compare import diff, duck_rows, same_bag, spark_rows
from tests.conftest import duck_for, sf_dir

# Sort-key positions of ordered queries; rows tied on them may come in any order.
ORDERED = {"approval_queue": (0, 1, 2), "approval_queue_after_decisions": (0, 1, 2),
           "overdue_investigations": (3, 0)}
# Ordered by start date only; ties may come in any order.
ORDERED_BY_FIRST = {"experiments_by_approver": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck_for(root), reference_sql(name))
    assert same_bag(got, want), diff(got, want)
    if name in ORDERED:
        pos = ORDERED[name]
        assert [tuple(r[i] for i in pos) for r in got] == [tuple(r[i] for i in pos) for r in want]
    if name in ORDERED_BY_FIRST:
        i = ORDERED_BY_FIRST[name]
        keys = [r[i] for r in got]
        present = [k for k in keys if k is not None]
        assert present == sorted(present)
        assert keys[len(present):] == [None] * (len(keys) - len(present))


@pytest.mark.parametrize("name", reference_sql_names())
def test_columns_are_distinct(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    assert len(df.columns) == len(set(df.columns))
