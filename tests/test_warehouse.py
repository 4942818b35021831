"""Warehouse dimensions and facts on hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargewell import jobs
from chargewell.functions.numeric import monthly_production_kwh, round_half_up, round_measure
from chargewell.lake import WAREHOUSE_CONF
from chargewell.operators.contracts import (ColumnRule, ContractViolation, ForeignKey,
                                            TableContract, contract_findings, enforce)
from chargewell.operators.ids import assign_ids
from chargewell.operators.stats import drop_empty_columns
from chargewell.plans import warehouse as wh
from chargewell.sources import feeds, text

LINES_DDL = "line_no bigint, line string"


def test_postal_ids_and_last_wins_lookup(spark):
    lines = spark.createDataFrame([
        (1, "ortschaftsname;postleitzahl;zusatzziffer;gemeindename;bfs_nr;kanton;e;n;sprache"),
        (2, "Lausanne;1000;0;Lausanne;5586;VD;1;1;fr"),
        (3, "Lausanne;1000;0;Lausanne;5586;VD;1;1;fr"),
        (4, "Genf;1000;0;Genf;6621;GE;1;1;fr"),
        (5, "Vaduz;9490;0;Vaduz;7001;FL;1;1;de"),
        (6, ""),
    ], LINES_DDL)
    dim = wh.dim_postal_codes(text.postal_directory(lines))
    assert sorted(tuple(r) for r in dim.collect()) == [(1, 1000, "GE"), (2, 1000, "VD")]
    lookup = {r.postal_code: r.id_postal_code for r in wh.postal_id_lookup(dim).collect()}
    assert lookup == {1000: 2}


def test_extend_with_plant_only_codes(spark):
    dim = spark.createDataFrame([(1, 1000, "GE"), (2, 1000, "VD")],
                                "id_postal_code bigint, postal_code int, canton_abbreviation string")
    plants = spark.createDataFrame([(1, 5555, "ZH"), (2, 5555, "ZH"), (3, 1000, "BE"), (4, None, "ZH")],
                                   "xtf_id bigint, PostCode int, Canton string")
    ext = sorted(tuple(r) for r in wh.extend_postal_codes(dim, plants).collect())
    assert ext == [(1, 1000, "GE"), (2, 1000, "VD"), (3, 5555, "ZH")]


def test_field_count_rule(spark):
    lines = spark.createDataFrame([(1, "a;postleitzahl;kanton"), (2, "x;1;AA"), (3, "y;2"),
                                   (4, "z;3;BB;extra"), (5, '"q; r";4;CC')], LINES_DDL)
    got = [tuple(r) for r in text.postal_directory(lines).orderBy("postleitzahl").collect()]
    assert got == [(1, "AA"), (2, None), (4, "CC")]


def test_first_facility_power(spark):
    df = spark.createDataFrame([([("22", None, None, None, None), ("50", None, None, None, None)],),
                                ([(" 3.7 ", None, None, None, None)],), ([],), (None,),
                                ([("", None, None, None, None)],), ([("abc", None, None, None, None)],)],
                               "f array<struct<power string, powertype string, voltage string, "
                               "amperage string, chargingmodes array<string>>>")
    got = [r[0] for r in df.select(feeds.first_facility_power(F.col("f"))).collect()]
    assert got == [22.0, 3.7, None, None, None, None]


def test_monthly_production(spark):
    df = spark.createDataFrame([(100.0, i) for i in (3, 6, 1, 8, 7)], "p double, s int")
    got = [None if r[0] is None else round(r[0], 6)
           for r in df.select(monthly_production_kwh(F.col("p"), F.col("s"))).collect()]
    assert got == [21038.4, 7236.0, 19382.4, 13500.0, None]


def test_rounding_rules(spark):
    row = spark.range(1).select(round_measure(F.lit(2.5)), round_half_up(F.lit(2.5), 0),
                                round_measure(F.lit(3.5)), round_measure(F.lit(2.4999999999))).first()
    assert tuple(row) == (2.0, 3.0, 4.0, 2.0)


def test_ids_are_dense_on_shuffled_input(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    out = assign_ids(df, ["k"], "id", start=10, num_partitions=5).collect()
    assert sorted(r.id for r in out) == list(range(10, 5010))
    assert all(r.id == r.k + 10 for r in out)


def test_contract_findings_and_enforce(spark):
    parent = spark.createDataFrame([(1,), (2,)], "pid int")
    child = spark.createDataFrame([(1, 1, "ab"), (1, 3, "abc"), (2, None, None)], "id int, pid int, code string")
    contract = TableContract("child", (ColumnRule("id", False), ColumnRule("code", False, 2)), ("id",),
                             (ForeignKey(("pid",), "parent", ("pid",)),))
    found = {(r.rule, r.column_name): r.n_violations
             for r in contract_findings(child, contract, {"parent": parent}).collect()}
    assert found == {("not_null", "id"): 0, ("not_null", "code"): 1, ("max_length", "code"): 1,
                     ("primary_key", "id"): 2, ("foreign_key", "pid->parent"): 1}
    with pytest.raises(ContractViolation):
        enforce(child, contract, {"parent": parent})


def test_plant_fact_and_losses(spark):
    postal = spark.createDataFrame([(1, 1000, "VD")], "id_postal_code bigint, postal_code int, canton_abbreviation string")
    register = spark.createDataFrame([
        (1, "x", 1000, "Lausanne", "VD", "2010-01-01", "maincat_1", "subcat_1", 1.0, 100.0),
        (2, "x", 1000, "Lausanne", "VD", "00.00.0000", "maincat_2", "subcat_5", 1.0, 100.0),  # geothermal
        (3, "x", 9999, "Lausanne", "VD", None, "maincat_2", "subcat_2", 1.0, 100.0),
        (4, "x", 1000, None, "VD", "2010-01-01", "maincat_2", "subcat_2", 1.0, 100.0),
        (5, "x", None, "Lausanne", "VD", "2010-01-01", "maincat_4", "subcat_7", 1.0, 100.0),
    ], "xtf_id bigint, Address string, PostCode int, Municipality string, Canton string, "
       "BeginningOfOperation string, MainCategory string, SubCategory string, InitialPower double, TotalPower double")
    lake = wh.power_plants_lake(register)
    years = {r.xtf_id: r.BeginningOfOperation for r in lake.collect()}
    assert years == {1: 2010, 2: None, 3: None, 4: 2010, 5: 2010}
    fact = [tuple(r) for r in wh.fact_plants(lake, postal).collect()]
    assert fact == [(1, 1, "Lausanne", "VD", 3, 100.0, 100.0 * 24 * 30 * 0.2922)]
    loss = sorted(tuple(r) for r in wh.plant_lookup_loss(lake, postal).collect())
    assert loss == [(2, "no_sub_category"), (3, "no_postal_code"), (4, "missing_value"), (5, "no_postal_code")]


def test_a_table_that_breaks_its_contract_is_never_visible(spark, scratch_dir):
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    try:
        lh = jobs.Lakehouse(spark, "/none")
        good = spark.createDataFrame([("CH*A", "One")], "operator_id string, name_operator string")
        lh.publish("operators", good)
        with pytest.raises(ContractViolation):
            lh.publish("operators", good.union(good))
        assert lh.warehouse.read("operators").collect() == good.collect()
    finally:
        spark.conf.unset(WAREHOUSE_CONF)


def test_active_sites_and_columns_without_values(spark):
    sites = spark.createDataFrame([(1, "A", "in Betrieb", "Zaehlstelle", "A1", "BE"), (2, "B", "abgebaut", "Zaehlstelle", None, "BE"),
                                   (3, "C", "in Betrieb", "nur Online", None, "ZH")],
                                  "Nr bigint, Zaehlstellen_Bezeichnung string, Status string, Messstellentyp string, Strasse string, Kanton string")
    points = lambda **option: [r.nr_measuring_point for r in wh.dim_measuring_points(sites, **option).orderBy("nr_measuring_point").collect()]
    assert (points(), points(active_only=True)) == ([1, 2], [1])
    assert drop_empty_columns(sites.where("Nr > 1")).columns == [c for c in sites.columns if c != "Strasse"]
    assert drop_empty_columns(sites.where("Nr > 9")).columns == sites.columns
