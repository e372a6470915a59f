"""Typed loading, constraint quarantine, view publishing and the CSV round trip."""

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from basketlens.sources import typed
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources import catalog, typed
from basketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from basketlens.sources.tables import load_table, load_tables, write_csv
from conftest import make_tables


def _write_tables(spark, t, fmt="parquet"):
    folder = tempfile.mkdtemp(prefix="basketlens-tables-")
    for name, df in t.items():
        path = os.path.join(folder, f"{name}.{fmt}")
        if fmt == "csv":
            write_csv(df.coalesce(1), path)
        else:
            df.coalesce(1).write.parquet(path)
    return folder


def test_csv_round_trip_keeps_padding_and_blank_versus_null(spark):
    rows = [dict(category_id=1, category_code="ELEC", category_name="Electronics", category_name_raw=" fashion "),
            dict(category_id=2, category_code="", category_name=None, category_name_raw="  ")]
    t = make_tables(spark, categories=rows)
    folder = _write_tables(spark, t, fmt="csv")
    back = load_table(spark, "categories", os.path.join(folder, "categories.csv"), "csv").orderBy("category_id")
    got = [tuple(r) for r in back.collect()]
    assert got == [(1, "ELEC", "Electronics", " fashion "), (2, "", None, "  ")]


def test_typed_load_counts_rows_as_stored(spark):
    t = make_tables(spark, shop_orders=[dict(order_id=1), dict(order_id=1), dict(order_id=2)])
    folder = _write_tables(spark, t)
    out = tempfile.mkdtemp(prefix="basketlens-typed-")
    counts = {r.table_name: r.row_count for r in typed.load_typed_tables(spark, folder, out).collect()}
    assert counts["shop_orders"] == 3 and counts["customers"] == 0 and set(counts) == set(TABLE_NAMES)
    assert spark.read.parquet(os.path.join(out, "shop_orders")).schema == SCHEMAS["shop_orders"]


def test_quarantine_statuses(spark):
    # Invented rows for the test: a NULL key, a repeated key, an over-long text and orphaned children.
    t = make_tables(
        spark,
        marketing_channels=[dict(channel_id=1, channel_name="Web")],
        customers=[dict(customer_id=1, acquisition_channel_id=1), dict(customer_id=1),
                   dict(customer_id=None), dict(customer_id=2, city="x" * 101),
                   dict(customer_id=3, acquisition_channel_id=9)],
        shop_orders=[dict(order_id=10, customer_id=1), dict(order_id=11, customer_id=2),
                     dict(order_id=12, customer_id=None)],
    )
    folder = _write_tables(spark, t)
    out = tempfile.mkdtemp(prefix="basketlens-quarantine-")
    got = {(r.table_name, r.status): r.rows for r in typed.load_with_constraint_quarantine(spark, folder, out).collect()}
    assert got[("customers", "accepted")] == 1
    assert got[("customers", "duplicate_key")] == 1
    assert got[("customers", "null_key")] == 1
    assert got[("customers", "too_long")] == 1
    assert got[("customers", "orphan_key")] == 1
    assert got[("shop_orders", "accepted")] == 2
    assert got[("shop_orders", "orphan_key")] == 1
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.where(F.col("table_name") == "customers").count() == 4
    assert spark.read.parquet(os.path.join(out, "accepted", "shop_orders")).count() == 2


def test_published_views_read_back(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    names = catalog.register_views(spark, t)
    assert {"vw_orders_clean", "vw_monthly_kpis", "shop_orders"} <= set(names)
    again = catalog.publish_reporting_views(spark, t).collect()
    assert again == catalog.publish_reporting_views(spark, t).collect()
    assert spark.table("vw_orders_clean").count() == spark.sql("SELECT * FROM vw_order_customer_sequence").count()
    total = spark.sql("SELECT sum(gross_revenue_gbp) AS g FROM vw_monthly_kpis").first().g
    assert total == spark.table("vw_orders_clean").agg(F.sum("order_total_gbp")).first()[0]
    assert D(total) > 0


def test_staged_audit_finds_uncastable_and_too_long_values(spark):
    from basketlens.plans.quality import staged_type_violations
    from basketlens.sources.tables import load_staged_csv
    folder = tempfile.mkdtemp(prefix="basketlens-staged-")
    path = os.path.join(folder, "customers.csv")
    # Made-up rows for the test: a bad date, a bad key and an over-long country.
    with open(path, "w") as fh:
        fh.write("customer_id,first_name,last_name,email,signup_date,city,region,country,acquisition_channel_id,"
                 "customer_type,is_duplicate_seed\n")
        fh.write("1,Ann,Lee,a@x.com,2024-02-30,York,North,UK,1,Retail,0\n")
        fh.write("x2,Bo,Ng,b@x.com,2024-01-01,York,North," + "U" * 51 + ",1,Retail,0\n")
        fh.write("3,Cy,Ho,c@x.com,2024-01-02,,North,UK,,Retail,\n")
    staged = {"customers": load_staged_csv(spark, "customers", path)}
    got = {(r.column_name, r.check): r.violations for r in staged_type_violations(staged).collect()}
    assert got == {("signup_date", "not_castable"): 1, ("customer_id", "not_castable"): 1,
                   ("country", "too_long"): 1}


def test_command_line_lists_every_job(capsys):
    import inspect

    from basketlens import jobs
    from basketlens.__main__ import main
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    names = {n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == jobs.__name__}
    assert listed == names


def test_quarantine_names_the_first_broken_constraint_by_row_number(spark):
    long = "x" * 1000
    made_up = [(None, None), (1, "a"), (1, long), (2, long), (3, "c"), (3, "c")]
    columns = ", ".join(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in SCHEMAS["customers"].fields[2:-1] if f.name != "acquisition_channel_id")
    rows = spark.createDataFrame([(i, *r, None if i < 4 else 9) for i, r in enumerate(made_up)],
                                 f"{typed.ROW_ORDER} long, customer_id long, first_name string, acquisition_channel_id long")
    rows = rows.selectExpr("*", *columns.split(", "))
    channels = spark.createDataFrame([(8,)], "channel_id long")
    found = typed._rejected("customers", rows, {"marketing_channels": channels}).collect()
    assert {r[0]: r.status for r in found} == {0: "null_key", 2: "duplicate_key", 3: "too_long", 4: "orphan_key", 5: "duplicate_key"}
