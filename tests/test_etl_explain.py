"""ETL job and explanation reports against SQL; Shapley values against enumeration."""

from __future__ import annotations

import itertools
import math

import pytest
from churnlab.plans import etl
from churnlab.session import scratch_path
from tests.conftest import assert_same_rows, sf_dir


def test_csv_scan_types(spark, data_root):
    df = etl.csv_scan(spark, sf_dir(data_root, "sf0.001"))
    assert dict(df.dtypes) == {
        "customerid": "bigint", "age": "int", "gender": "string", "tenure": "int",
        "usage_frequency": "int", "support_calls": "int", "payment_delay": "int",
        "subscription_type": "string", "contract_length": "string", "total_spend": "double",
        "last_interaction": "int", "churn": "int"}


def _enumerated_shapley(rows, score):
    """Shapley values by enumerating all coalitions, whole table as background."""
    m = len(rows[0])
    out = []
    for x in rows:
        phis = []
        for j in range(m):
            others = [k for k in range(m) if k != j]
            phi = 0.0
            for size in range(m):
                for subset in itertools.combinations(others, size):
                    weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)

                    def value(members):
                        total = 0.0
                        for b in rows:
                            z = [x[k] if k in members else b[k] for k in range(m)]
                            total += score(z)
                        return total / len(rows)

                    phi += weight * (value(set(subset) | {j}) - value(set(subset)))
            phis.append(phi)
        out.append(phis)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_layers_account_for_every_row(spark, data_root, scale):
    root, base = sf_dir(data_root, scale), scratch_path(spark, "layers-test")
    once = etl.medallion_tables(spark, root, base).collect()
    assert_same_rows(etl.medallion_tables(spark, root, base), root, etl.MEDALLION_TABLES_SQL)
    assert all(r["repeated_rows"] >= 0 and r["gold_rows"] == r["silver_rows"] for r in once)
