"""Every job that has expected SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from cumulus.plans import (actors, experiments, games, hit_stream, matches, players, raw_hits, expected_sql, shop,
                           web_activity, web_analytics)
from cumulus.operators.validate import ContractViolation
from tests.compare import assert_same_rows
from tests.conftest import data_dir

MODULES = [shop, players, actors, games, matches, web_activity, web_analytics, experiments, raw_hits, hit_stream]
SQL = expected_sql()
EXACT = sorted(n for n in SQL if any(hasattr(m, n) for m in MODULES))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_expected_sql(spark, name, dataset):
    d = data_dir(dataset)
    if dataset == "odd" and hasattr(players, name):
        # The odd tables hold a player season with two differing rows, which must stop player jobs.
        with pytest.raises(ContractViolation):
            job(name)(spark, d)
        return
    assert_same_rows(job(name)(spark, d), d, SQL[name])
