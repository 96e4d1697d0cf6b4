"""Links, column profiles, narrower types, CSV sources and delinquency reports."""

import math

import duckdb
import numpy as np
import pytest

from riskweave.plans import delinquency, reference_sql, source_reports
from riskweave.sources.csv_files import read_csv_source, write_csv_source
from riskweave.sources.reader import load_sources
from riskweave.sources.schemas import SCHEMAS, SOURCE_TABLES
from tests.oracle import assert_same_rows

JOBS = {
    "source_integrity_report": (source_reports, ["child", "parent"]),
    "bureau_roll_rates": (delinquency, ["from_status", "to_status"]),
    "loan_delinquency_curve": (delinquency, ["NAME_CONTRACT_TYPE", "NUM_INSTALMENT_NUMBER"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, data):
    source_dir = request.getfixturevalue(data)
    module, key = JOBS[name]
    assert_same_rows(getattr(module, name)(spark, source_dir), reference_sql(name), source_dir, key)


def test_roll_rates_skip_missing_months_and_copies(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, "1"), (1, 0, "C"), (2, -5, "0"), (2, -3, "X")]
    found = delinquency.roll_rates(spark.createDataFrame(rows, SCHEMAS["bureau_balance"]))
    assert {tuple(r) for r in found.collect()} == {("0", "1", 1, 1.0), ("1", "1", 1, 0.5), ("1", "C", 1, 0.5)}


def test_link_report_has_a_row_for_every_link_of_empty_tables(spark):
    found = source_reports.link_report({name: spark.createDataFrame([], SCHEMAS[name]) for name in SOURCE_TABLES})
    rows = found.collect()
    assert len(rows) == 6 and all(tuple(r)[3:] == (0, 0, 0, 0) for r in rows)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_profile_of_csv_copies_equals_the_tables(spark, request, data):
    source_dir = request.getfixturevalue(data)
    found = {(r["table"], r["column"]): tuple(r)[2:] for r in source_reports.csv_source_profile(spark, source_dir).collect()}
    assert len(found) == sum(len(s.fields) for s in SCHEMAS.values())
    for (table, column), got in found.items():
        kind = SCHEMAS[table][column].dataType.simpleString()
        valid = f'"{column}" IS NOT NULL' + (f' AND NOT isnan("{column}")' if kind == "double" else "")
        ends = f'MIN("{column}") FILTER ({valid}), MAX("{column}") FILTER ({valid})' if kind != "string" else "NULL, NULL"
        want = duckdb.sql(
            f'SELECT COUNT(*), COUNT(*) FILTER (NOT ({valid})), COUNT(DISTINCT "{column}") FILTER ({valid}), {ends}'
            f" FROM read_parquet('{source_dir}/{table}.parquet')"
        ).fetchall()[0]
        assert got == (kind, *want), (table, column)


def test_csv_sources_keep_every_text(spark, tmp_path):
    # Made-up tags that CSV files often damage.
    tags = ["TRAIN", "", None, " padded ", 'a "quoted", text', "back\\slash", '\\"', "two\nlines", "carriage\r\nreturn", "lone\rreturn", "#x", "é", "\t", '"', "null"]
    table = spark.createDataFrame(list(enumerate(tags)), SCHEMAS["train_markup"])
    write_csv_source(table, str(tmp_path / "train_markup.csv"))
    back = load_sources(spark, str(tmp_path)).train_markup
    assert dict(tuple(r) for r in back.collect()) == dict(enumerate(tags))


def test_csv_source_with_another_header_fails(spark, tmp_path):
    (tmp_path / "train_markup.csv").write_text("SK_ID_CURR,TAG\n1,TRAIN\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_source(spark, str(tmp_path / "train_markup.csv"), "train_markup").collect()


def test_narrowed_types(spark):
    schema = "SK_ID_CURR bigint, small bigint, large bigint, none bigint, exact double, rounded double, huge double, text string"
    rows = [
        (1, 5, 2**31, None, 0.5, 0.1, 1e300, "a"), (2, -(2**31), 0, None, math.nan, 0.25, 1.0, None), (3, None, 1, None, math.inf, None, 0.1, ""),
    ]
    table, report = source_reports.narrowed(spark.createDataFrame(rows, schema))
    assert [(c, after, n) for c, _, after, n in report] == [
        ("SK_ID_CURR", "bigint", 0), ("small", "int", 0), ("large", "bigint", 0), ("none", "int", 0),
        ("exact", "float", 0), ("rounded", "float", 1), ("huge", "double", 0), ("text", "string", 0),
    ]
    assert sorted(r["rounded"] for r in table.collect() if r["rounded"]) == [np.float32(0.1), 0.25]


def test_narrow_types_reports_every_column(spark, odd):
    found = source_reports.narrow_types(spark, odd).collect()
    assert len(found) == sum(len(s.fields) for s in SCHEMAS.values())
    assert all(r["to_type"] == "bigint" for r in found if r["column"].startswith("SK_ID_"))


def test_csv_of_numbers_is_split_over_tasks(spark, tmp_path):
    path = tmp_path / "installments_payments.csv"
    header = ",".join(SCHEMAS["installments_payments"].fieldNames())
    path.write_text(header + "\n" + "".join(f"{i},1,1,1,-5,-6,2.5,\n" for i in range(400_000)))
    table = read_csv_source(spark, str(path), "installments_payments")
    assert table.rdd.getNumPartitions() > 1 and table.distinct().count() == 400_000
