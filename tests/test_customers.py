import csv
import datetime as dt
import glob
import os
import re
import tempfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import duck_rows, plan_text, rows_of
from veilflow.functions.masks import mask_digits
from veilflow.functions.text import first_csv_fields, is_plain_csv
from veilflow.operators import customers as cu
from veilflow.plans import customers
from veilflow.schemas import CUSTOMER_DDL
from veilflow.sources.customers import CSV_OPTIONS, parse_customer_lines, scan_customer_csv
from veilflow.sources.generator import generate_customers

MASKS = [
    ("222334455553322", "XXXXXXXXXXX3322"),
    ("9100911101", "XXXXXX1101"),
    ("4111-1111-1111-1234", "XXXX-XXXX-XXXX-1234"),
    ("+1 (555) 010-99", "+X (XXX) XX0-99"),
    ("١٢٣45678", "١٢٣X5678"),
    ("1234", "1234"),
    ("123", "XXX"),
    ("", ""),
    (None, None),
]


def masked(spark, values, **kw):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(mask_digits(F.col("v"), **kw)).collect()]


def test_mask_golden(spark):
    assert masked(spark, [m[0] for m in MASKS]) == [m[1] for m in MASKS]


def test_short_value_can_raise(spark):
    with pytest.raises(Exception):
        masked(spark, ["12"], on_short="error")


def brute_force_mask(v):
    head, tail = (v[:-4], v[-4:]) if len(v) >= 4 else (v, "")
    return "".join("X" if c in "0123456789" else c for c in head) + tail


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-+ ()٣x", max_size=20), min_size=1, max_size=15))
def test_mask_laws(spark, values):
    once = masked(spark, values)
    assert once == [brute_force_mask(v) for v in values]
    assert masked(spark, once) == once
    for v, m in zip(values, once):
        assert len(v) == len(m)
        if len(v) >= 4:
            assert v[-4:] == m[-4:]


def well_formed(line):
    """Lines whose quoting is unambiguous: plain fields, or fully quoted fields."""
    field = r'("([^"]|"")*"|[^",]*)'
    return line != "" and re.fullmatch(f"{field}(,{field})*", line) is not None


def python_csv_parse(line):
    fields = next(csv.reader([line], quotechar='"', doublequote=True))
    fields = (fields + [None, None, None])[:3]
    return tuple(f if f else None for f in fields)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_parse_matches_python_csv(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r.line_id: (r.card, r.cell, r.ts) for r in customers.scan_customer_csv(spark, tables_dir).collect()}
    lines = customers.scan_text_lines(spark, tables_dir).collect()
    assert set(got) == {r.line_id for r in lines if r.value != ""}
    checked = 0
    for r in lines:
        if well_formed(r.value):
            assert got[r.line_id] == python_csv_parse(r.value), r.value
            checked += 1
    assert checked > 0.8 * len(lines)


def test_scan_text_lines(spark, small):
    assert rows_of(customers.scan_text_lines(spark, small)) == duck_rows(customers.SCAN_TEXT_LINES_SQL, small)


def test_tokens_random_and_distinct(spark, small):
    first = customers.add_row_token(spark, small).collect()
    again = customers.add_row_token(spark, small).collect()
    tokens = [r.checksum for r in first]
    assert len(tokens) == customers.lines(spark, small).count()
    assert all(re.fullmatch(r"[0-9a-f]{32}", t) for t in tokens)
    assert len(set(tokens)) == len(tokens)
    assert not set(tokens) & {r.checksum for r in again}


def test_keyed_tokens_repeat(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    a = cu.add_row_token(df, "run", key=F.col("k")).collect()
    b = cu.add_row_token(df, "run", key=F.col("k")).collect()
    assert a == b


@pytest.mark.parametrize("millis,text", [(0, ".0"), (500, ".5"), (120, ".12"), (123, ".123"), (50, ".05")])
def test_processing_time_text(spark, millis, text):
    as_of = dt.datetime(2025, 11, 4, 10, 0, 0, millis * 1000, tzinfo=dt.timezone.utc)
    df = cu.stamp_processing_time(spark.range(3), as_of)
    assert {r.processed_at for r in df.collect()} == {"2025-11-04 10:00:00" + text}


def test_tuple_text_round_trip(spark, odd):
    out = os.path.join(tempfile.mkdtemp(), "tuples")
    got = customers.write_tuple_text(spark, odd, out)
    written = [r.value for r in spark.read.text(out).collect()]
    assert sorted(written) == sorted(r.line for r in got.collect())
    with pytest.raises(Exception):
        customers.write_tuple_text(spark, odd, out)


def test_quoted_csv_round_trip(spark, odd):
    out = os.path.join(tempfile.mkdtemp(), "csv")
    got = customers.write_quoted_csv(spark, odd, out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    written = []
    for name in files:
        with open(name, encoding="utf-8", newline="") as fh:
            text = fh.read().split("\n")
        assert text[0] == '"card","cell","ts"'
        written += [line for line in text[1:] if line != ""]
    assert sorted(written) == sorted(r.line for r in got.collect())
    back = spark.read.option("escape", '"').csv(out, header=True)
    assert back.count() == got.count()


def test_export_csv(spark, small):
    out = tempfile.mkdtemp()
    as_of = dt.datetime(2025, 1, 2, 3, 4, 5, 600000, tzinfo=dt.timezone.utc)
    rows = customers.export_anonymized_csv(spark, small, out, as_of=as_of)
    assert {r.Timestamp for r in rows.collect()} == {"2025-01-02 03:04:05.6"}
    parsed = {r.line_id: r for r in customers.scan_customer_csv(spark, small).collect()}
    for r in rows.collect():
        assert r.CreditCard_Number == (brute_force_mask(parsed[r.line_id].card) if parsed[r.line_id].card else "")
    for name in glob.glob(os.path.join(out, "csv", "part-*.csv")):
        with open(name, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == '"CheckSum","CreditCard_Number","Cell_Number","Timestamp"'


def test_anonymize_is_one_narrow_stage(spark, small):
    out = tempfile.mkdtemp()
    rows = customers.anonymize_customers(spark, small, os.path.join(out, "a"))
    assert rows.count() == customers.parsed(spark, small).count()
    assert len({r.checksum for r in rows.collect()}) == rows.count()
    text = spark.read.text(os.path.join(out, "a", "text")).collect()
    assert len(text) == rows.count() and all(r.value.startswith("(") for r in text)
    plan = plan_text(cu.anonymize(customers.parsed(spark, small)))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_quarantine_reasons(spark, odd):
    got = {r.line_id: r.reason for r in customers.customer_line_quarantine(spark, odd).collect()}
    parsed = {r.line_id: r for r in customers.scan_customer_csv(spark, odd).collect()}
    for r in customers.scan_text_lines(spark, odd).collect():
        if r.value == "":
            assert got[r.line_id] == "empty"
        elif not well_formed(r.value):
            continue
        elif len(next(csv.reader([r.value]))) != 3:
            assert got[r.line_id] == "field_count"
        elif any(v is None or len(v) < 4 for v in (parsed[r.line_id].card, parsed[r.line_id].cell)):
            assert got[r.line_id] == "short_value"
        else:
            assert r.line_id not in got


def test_generated_customers(spark):
    rows = generate_customers(spark, 5, 3).collect()
    assert {(r.card, r.cell, r.ts) for r in rows} == {("222334455553322", "9100911101", "1970-01-01 00:00:00.004")}
    varied = {r.ts for r in generate_customers(spark, 5, 3, vary=True).collect()}
    assert len(varied) == 5


def test_line_with_very_many_doubled_quotes(spark):
    field = '"' + '""' * 50_000 + '"'
    lines = spark.createDataFrame([(1, f'{field},"5551234567","t"'), (2, f'{field},"1,2"')],
                                  "line_id long, value string")
    found = cu.customer_line_quarantine(lines)
    assert [(r.line_id, r.reason) for r in found.collect()] == [(2, "field_count")]
    assert plan_text(found).count("from_csv") == 1


def test_masking_risk(spark, tmp_path):
    # Made-up customer lines for the test.
    values = ['"11112222","5551234","t"', '"99992222","5551234"', "11112222,5551234,again", '"7777","",x,"y"', "7777",
              "", '1"2,5551234', '"a" ,5551234', f'"{chr(34) * 100_000}","1"']
    spark.createDataFrame([*enumerate(values)], "line_id long, value string").write.parquet(
        str(tmp_path / "customer_lines.parquet"))
    got = {tuple(r) for r in customers.masking_risk(spark, str(tmp_path)).collect()}
    assert got == {(2, 1, 3), (1, 2, 3)}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_masking_risk_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    people, lines = {}, {}
    for r in customers.scan_text_lines(spark, tables_dir).collect():
        if r.value and well_formed(r.value):
            person = python_csv_parse(r.value)[:2]
            masked = tuple(v if v is None else brute_force_mask(v) for v in person)
            people.setdefault(masked, set()).add(person)
            lines[masked] = lines.get(masked, 0) + 1
    expected = {}
    for masked, found in people.items():
        pairs, n = expected.get(len(found), (0, 0))
        expected[len(found)] = (pairs + 1, n + lines[masked])
    got = {r.hidden_among: (r.masked_pairs, r.lines) for r in customers.masking_risk(spark, tables_dir).collect()}
    assert got == expected


def test_lines_of_very_many_fields(spark):
    wide = ["4111111111111234", '"5,5"', "t", *["x"] * 30_000]  # made up for the test
    rows = spark.createDataFrame([(1, ",".join(wide)), (2, ",,," + "," * 30_000), (3, '"open,b,c' + ",d" * 30_000)],
                                 "line_id long, value string")
    found = {r.line_id: (r.card, r.cell, r.ts) for r in parse_customer_lines(rows).collect()}
    assert found[1] == ("4111111111111234", "5,5", "t") and found[2] == (None, None, None) and len(found) == 3
    assert [r.reason for r in cu.customer_line_quarantine(rows).collect()] == ["field_count"] * 3
    folder = tempfile.mkdtemp()
    rows.select("value").write.mode("append").text(folder)
    assert ("4111111111111234", "5,5", "t") in [tuple(r) for r in scan_customer_csv(spark, folder).collect()]


def test_cut_lines_parse_as_whole_ones(spark, small, odd):
    """Fields behind the third never change the first three, on plain lines."""
    for tables_dir in (small, odd):
        rows = spark.read.parquet(f"{tables_dir}/customer_lines.parquet").where(is_plain_csv(F.col("value")))
        whole = F.from_csv("value", CUSTOMER_DDL, CSV_OPTIONS)
        cut = F.from_csv(first_csv_fields(F.col("value"), 3), CUSTOMER_DDL, CSV_OPTIONS)
        assert rows.where(~whole.eqNullSafe(cut)).count() == 0 < rows.count()


def plain_release(rows, least):
    """The release by plain counting: masks are widened for all waiting customers together."""
    def mask(v, keep):
        if v is None:
            return None
        cut = len(v) if len(v) < 4 else len(v) - keep
        return "".join("X" if c in "0123456789" else c for c in v[:cut]) + v[cut:]

    waiting, masks = {(card, cell) for _, card, cell in rows}, {}
    for keep in (4, 3, 2, 1, 0):
        groups = {}
        for card, cell in waiting:
            groups.setdefault((mask(card, keep), mask(cell, keep)), []).append((card, cell))
        found = {customer: (*pair, keep) for pair, people in groups.items() if len(people) >= least for customer in people}
        masks |= found
        waiting -= found.keys()
    return sorted((i, *masks[card, cell]) for i, card, cell in rows if (card, cell) in masks)


def test_safe_release_equals_plain_counting(spark, small):
    # Made-up numbers: groups that need no, some or all digits hidden, short and missing values, repeated lines.
    rows = [(f"41{i:02}-1234", "555-0199") for i in range(6)] + [(f"77{i:02}-9{i}34", None) for i in range(5)]
    rows += [("12", "3"), ("13", "4"), ("14", "5"), ("15", "6"), ("16", "7"), (None, None), ("lonely", "x1")] + [("4100-1234", "555-0199")] * 9
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, "line_id long, card string, cell string")
    found = cu.safe_release(df, f"{tempfile.mkdtemp()}/steps")
    assert sorted(map(tuple, found.collect())) == plain_release(rows, 5)
    assert {r.kept for r in found.collect()} == {4, 2}

    whole = parse_customer_lines(customers.lines(spark, small).where(is_plain_csv(F.col("value"))))
    found = customers.safe_customer_release(spark, small)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        plain_release([(r.line_id, r.card, r.cell) for r in whole.collect()], 5), key=str)


def test_masks_made_from_longer_ones(spark):
    # Made-up numbers of every short length, with separators, other digits and characters of two and four bytes.
    values = [None, *("1٢3-5é7😀90"[i:j] for i in range(10) for j in range(i, 11)), "4111 1111 1111 1234"]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    for keep in (3, 2, 1, 0):
        found = cu.mask_further(cu.masked_to(F.col("value"), 4), keep)
        assert rows.where(~found.eqNullSafe(cu.masked_to(F.col("value"), keep))).count() == 0


def test_safe_release_counts_in_one_pass(spark):
    # Made-up numbers; lines without an id and with a repeated one are lines like others.
    rows = [(i if i > 2 else None, f"41{i:02}-12{i}4", None) for i in range(7)] + [(5, "4103-1234", None), (9, None, "12")]
    df = spark.createDataFrame(rows, "line_id long, card string, cell string")
    folder = f"{tempfile.mkdtemp()}/steps"
    assert Counter(map(tuple, cu.safe_release(df, folder).collect())) == Counter(
        (i, "XXXX-XXX4", None, 1) for i, card, _ in rows if card)
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/shared").collect()] == [("XXXX-XXX4", None, 1)]
    assert cu.safe_release(df.limit(0), f"{folder}-empty").count() == 0
    counted = cu.shared_masks(df.distinct(), 5)._jdf.queryExecution().optimizedPlan()
    assert counted.collectLeaves().size() == 1
