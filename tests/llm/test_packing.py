"""Packed sequences against the tokenizer, on texts made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from veilflow.llm import packing
from veilflow.session import new_run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string, part string"


def test_pieces_join_to_the_documents(spark):
    words = "the harbour lay quiet while gulls argued over scraps"
    texts = {0: None, 1: "", 2: "one", 3: words, 4: words, 7: words * 400, 8: "x" * 30_000, 9: "été\n\n" * 77}
    rows = [(i, text, "other", None) for i, text in texts.items()]
    sequences = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY, 256).collect()
    pieces = defaultdict(list)
    for s in sequences:
        assert len(s.tokens) == 4 * s.length and s.length in [1 << b for b in range(9)] and s.offset == 0
        pieces[s.doc_id].append(s)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in texts.items():
        found, start = sorted(pieces.pop(i), key=lambda s: s.start), 0
        for s in found:
            assert s.start == start
            start += s.length
        ids = np.frombuffer(b"".join(s.tokens for s in found), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {s.doc_tokens for s in found} == {len(ids)}
        shorter = [s.length for s in found if s.length < 256]
        assert shorter == sorted(set(shorter), reverse=True)  # the binary form: each length at most once
    assert not pieces
    # Numbers run without gaps, bucket by bucket.
    assert sorted(s.sequence_id for s in sequences) == list(range(len(sequences)))
    assert [s.length for s in sorted(sequences, key=lambda s: s.sequence_id)] == sorted(s.length for s in sequences)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c", "", ""), (None, "a b c", "", ""), (5, "d", "", ""), (5, "e f", "", "")]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()
    assert sum(s.length for s in found if s.doc_id is None) == 8
    assert sum(s.length for s in found if s.doc_id == 5) == 5
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        packing.write_buckets(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "none"), VOCABULARY, longest=100)


def test_one_bucket_reads_one_folder(spark):
    folder = new_run_dir(spark, "sequences")
    packing.write_buckets(spark.createDataFrame([(1, "a b c d e f", "", "")], SCHEMA), folder, VOCABULARY)
    fours = packing.read_sequences(spark, folder).filter("length = 4")
    assert [s.length for s in fours.collect()] == [4]
    assert "PartitionFilters: [isnotnull(length" in fours._jdf.queryExecution().toString()
