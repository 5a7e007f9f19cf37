"""Every job with reference SQL, run over the small tables with nulls,
repeated rows and repeated keys, against the same SQL."""

from __future__ import annotations

import os

import pytest

from tests import test_connection_oracles, test_feed_oracles, test_features_and_detectors, test_packet_oracles
from tests.oracle import assert_same, duck

CASES = (
    test_connection_oracles.CASES
    + test_packet_oracles.CASES
    + test_feed_oracles.CASES
    + test_features_and_detectors.CASES
)


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,reference", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, job, reference):
    assert_same(job(spark, odd).collect(), duck(reference, odd))
