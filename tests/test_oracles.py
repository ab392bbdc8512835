"""Queries whose result DuckDB SQL states exactly, checked on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from cuadrante.plans import accounts

from .oracle import assert_same


SERIES = {
    "gdp_by_industry": (accounts.gdp_by_industry, accounts.GDP_BY_INDUSTRY_SQL),
    "gdp_supply_use": (accounts.gdp_supply_use, accounts.GDP_SUPPLY_USE_SQL),
    "activity_index": (accounts.activity_index, accounts.ACTIVITY_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(SERIES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = SERIES[name]
    df = job(spark, root)
    assert df.select("tipo_indice", "nombre_hoja").distinct().count() == df.select("nombre_hoja").distinct().count()
    assert_same(df.drop("tipo_indice"), sql, root)
