"""Charges: flat columns, revenue per hotel, spending per guest, and rows per loader table."""

from __future__ import annotations

import pytest

from lodgeflow.operators import charges as ch
from lodgeflow.plans import charges as pc
from lodgeflow.plans import files as pf
from lodgeflow.plans import guests as pg
from tests.oracle import assert_same, duck, sql_text

JOBS = {"flatten_records": pc.flatten_records, "property_revenue": pc.property_revenue, "guest_spend": pc.guest_spend,
        "source_table_join": pf.source_table_join}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert_same(JOBS[name](spark, folder), duck(folder), sql_text(name), f"{name} {folder}")


def test_flat_columns_keep_their_order_and_odd_names(spark):
    df = spark.sql("select 1 as `a b`, named_struct('x', 2, 'y.z', 'w') as s, named_struct('x', 3) as t")
    flat = ch.flatten_structs(df)
    assert flat.columns == ["a b", "s_x", "s_y.z", "t_x"]
    assert tuple(flat.first()) == (1, 2, "w", 3)


def test_name_lookup_holds_known_guest_names_once(spark, sf001):
    rows = pg.name_gender_lookup(spark, sf001).collect()
    names = [r["name_lowercase"] for r in rows]
    assert rows and len(names) == len(set(names))
    assert all(n == n.strip().lower() for n in names)
