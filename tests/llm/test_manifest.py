"""The Merkle manifest against a plain tree, on rows made up for the tests."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from veilflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at string, leaf string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def levels(nodes):
    """All levels of a tree, from its leaves to its top."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h("".join(found[-1][i:i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def proof(tree, at):
    steps = []
    for nodes in tree[:-1]:
        first = at // 3 * 3
        steps.append((at - first, [nodes[i] for i in range(first, min(first + 3, len(nodes))) if i != at]))
        at //= 3
    return steps


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0], leaf(*r[:5])))
        trees.append(levels([leaf(*r[:5]) for r in by_source[source]]))
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for number, source in enumerate(order):
        for at, (doc_id, text, lang, _, n_chars, *_) in enumerate(by_source[source]):
            steps = proof(trees[number], at) + proof(top, number)
            if text and doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(doc_id, text, lang, source, n_chars)
            for slot, others in steps:
                folded = h("".join([*others[:slot], folded, *others[slot:]]))
            found.append((doc_id, trees[number][0][at], trees[number][-1][0], top[-1][0],
                          h("".join(d for _, others in steps for d in others)), folded, folded == top[-1][0]))
    return found


def checked(df):
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.verify_rows(df, {"text": text})


@pytest.mark.parametrize("n", [1, 2, 3, 4, 40, 3100])
def test_equals_a_plain_tree(spark, n):
    chance = random.Random(n)
    texts = [None, "", "one line", "two\nlines", "é\n€\n😀", "long\n" * 2000]
    # The first source holds most rows, so its tree spans several blocks.
    rows = [(i * 7 - 50, chance.choice(texts), chance.choice([None, "en", "de"]),
             "a" if chance.random() < 0.8 else chance.choice([None, "", "B", "é", "~", "zz"]), chance.choice([None, i]),
             "extra", "clash") for i in range(n)]
    found = checked(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a\nb", None, "s", 3, None, None)] * 5 + [(1, "c", None, "s", 1, None, None), (None, "d\n", None, "s", 2, None, None),
                                                       (None, None, None, None, None, None, None)]
    found = checked(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)
    assert checked(spark.createDataFrame([], SCHEMA)).count() == 0


def test_smallest_set_of_missing_nodes():
    # Leaves 3 to 5 share a parent, so only nodes outside it are missing.
    assert list(manifest.missing_nodes([3, 4, 5], 10)) == [(1, 0), (1, 2), (2, 1)]
    assert list(manifest.missing_nodes(range(10), 10)) == []
    assert list(manifest.missing_nodes([9], 10)) == [(2, 0)]
