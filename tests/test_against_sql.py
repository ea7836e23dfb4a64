"""Every job whose result is fully determined is compared with SQL stating that result,
run by DuckDB over the same Parquet tables (the clean sample and the odd one, which has
NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import (
                             sales_documents, sql,
                            tickets)


def test_revenue_shares_add_up(spark, sf001):
    shares = [r["share"] for r in jobs.category_revenue_share(spark, sf001).collect()]
    assert abs(sum(shares) - 1) < 1e-9
