"""People behind the lines of the customer export."""

import random
import re
import tempfile

from pyspark.sql import functions as F

from veilflow.functions.text import is_plain_csv
from veilflow.operators.people import link_people
from veilflow.plans import customers
from veilflow.sources.customers import parse_customer_lines


def plain_people(rows, most=10):
    """Each line's person by merging sets of lines one number at a time."""
    def number(value):
        digits = re.sub("[^0-9]", "", value or "")
        return digits if len(digits) >= 7 else None

    rows = [(i, number(card), number(cell)) for i, card, cell in rows]
    person = {i: i for i, _, _ in rows}

    def top(i):
        while person[i] != i:
            i = person[i]
        return i

    for kind, other in ((1, 2), (2, 1)):
        holders, others = {}, {}
        for row in rows:
            if row[kind]:
                holders.setdefault(row[kind], []).append(row[0])
                others.setdefault(row[kind], set()).update({row[other]} - {None})
        for number, lines in holders.items():
            if len(others[number]) <= most:
                for line in lines:
                    a, b = sorted((top(lines[0]), top(line)))
                    person[b] = a
    return {i: top(i) for i in person}


def check(found, rows):
    found = [tuple(r) for r in found.collect()]
    assert {i: person for i, person, _ in found} == plain_people(rows) and len(found) == len(rows)
    tokens = {(person, token) for _, person, token in found}
    assert len(tokens) == len({p for p, _ in tokens}) == len({t for _, t in tokens})
    assert all(re.fullmatch("[0-9a-f]{32}", token) for _, token in tokens)
    return {token for _, token in tokens}


def test_people_equal_merged_sets(spark):
    # Made-up numbers: a long chain, shared numbers with 10 and 11 partners, too few digits, missing and repeated values.
    chain = [(f"4000-{i // 2:04}", f"555 {(i + 1) // 2:05}") for i in range(60)]
    shared = [(f"{n}00000000", f"{n}1{i:06}") for n in (10, 11) for i in range(n)]
    odd = [(None, None), (None, None), ("", "x"), ("123456", "123456"), ("١٢٣٤٥٦٧٨", None), ("4000-0003", None)] * 2
    dice = random.Random(4)
    mixed = [(f"77{dice.randrange(90):06}", f"88{dice.randrange(90):06}") for _ in range(80)]
    rows = chain + shared + odd + mixed
    dice.shuffle(rows)
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, "line_id long, card string, cell string")
    first = check(link_people(df, f"{tempfile.mkdtemp()}/a", "a"), rows)
    assert not first & check(link_people(df, f"{tempfile.mkdtemp()}/b", "a"), rows)
    assert link_people(df.limit(0), f"{tempfile.mkdtemp()}/c", "c").count() == 0


def test_lines_are_read_once_for_the_links_and_once_for_the_result(spark):
    seen = spark.sparkContext.accumulator(0)

    def line(i):
        seen.add(1)
        return i, f"4000{i // 2:05}", f"555{i:05}"  # made-up numbers

    df = spark.createDataFrame(spark.sparkContext.parallelize(range(40), 2).map(line), "line_id long, card string, cell string")
    assert len({r.person_id for r in link_people(df, f"{tempfile.mkdtemp()}/a", "a").collect()}) == 20
    assert seen.value <= 80


def test_linked_export(spark, small, odd):
    for tables_dir in (small, odd):
        plain = customers.lines(spark, tables_dir).where(is_plain_csv(F.col("value")) & (F.col("value") != ""))
        rows = [(r.line_id, r.card, r.cell) for r in parse_customer_lines(plain).collect()]
        check(customers.link_customers(spark, tables_dir), rows)
