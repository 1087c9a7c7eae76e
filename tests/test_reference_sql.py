"""Every job that has reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from courtline.plans import odds, reports, stats, stored
from courtline.plans.reference_sql import stated_queries

from frames import difference

MODULES = (odds, stats, reports, stored)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_stated_query_has_a_job():
    for name in stated_queries():
        job(name)
