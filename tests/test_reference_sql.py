"""Every job that has a reference SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from compare import assert_same
from tabclassify.plans import documents, monitoring, reference_sql, reference_sql_names, samples, score_log

MODULES = (score_log, monitoring, samples, documents)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(_job(name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in ("doc_rule_metrics",)])
def test_matches_reference_sql_on_dirty_tables(spark, odd, name):
    # The odd tables carry extra nulls, repeated rows and repeated keys.
    assert_same(_job(name)(spark, odd), reference_sql(name), odd)


def test_every_sql_file_names_a_job():
    for name in NAMES:
        assert callable(_job(name))
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
