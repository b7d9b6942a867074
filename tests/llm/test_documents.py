"""Document operators against brute force, on rows made up for the tests, odd ones included."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilflow.llm import attention, attention_scores, curve_shards, decontamination, merkle, mixing, quality, simhash
from veilflow.llm import token_files
from veilflow.session import new_run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"
PROSE = ("The harbour was quiet that morning, and the boats lay still while the gulls argued over scraps. "
         "Nobody had told the baker about the storm, so the bread was late again.\nÉté comme hiver, it's 12 o'clock. ")


def texts():
    """Made-up texts: null, empty, blank, short, very long, repeated, and with characters of many kinds."""
    varied = [PROSE + " ".join(f"word{i * k % 97}" for k in range(40)) for i in range(1, 20)]
    return [None, "", " \n\t ", "one", "two words", PROSE, PROSE, PROSE.upper(), PROSE * 300, "x" * 50_000,
            "tab\tand\x0bvertical space line", "á é İstanbul ΣΑΣ ﬁ <|endoftext|> don't", *varied]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 5 == 0 else "en", ["src0", "src1", None][i % 3], None if t is None else len(t), "kept")
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    parts = token_files.write_tokens(docs, new_run_dir(spark, "tokens"), VOCABULARY)
    found = {r.doc_id: r for r in token_files.read_tokens(parts).collect()}
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = found[i * 3]
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_files.index_tokens(token_files.write_tokens(
        docs.limit(0), new_run_dir(spark, "tokens"), VOCABULARY)).count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    marks = [simhash.fingerprint(t) for t in texts()]
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i * 3: g * 3 for i, g in enumerate(group)} == {k: r.component_id for k, r in found.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g * 3 for g in group})


def test_groups_without_an_id_keep_one_row_each(spark):
    rows = [(None, PROSE, 1), (None, PROSE, 1), (None, "other words stand here", 2), (None, None, 3), (None, "", 3),
            (None, "a text that has a copy", 4), (7, "a text that has a copy", 5), (8, "a text that has a copy", 6)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, number long"))
    assert sorted(r.number for r in kept.collect()) == [1, 2, 3, 5]


def test_texts_that_share_an_id_are_judged_by_their_own_groups(spark):
    rows = [(1, PROSE, 1), (1, "other words stand here", 2), (5, "other words stand here", 3), (1, PROSE, 1),
            (7, "a third text of its own", 4), (7, "a third text of its own", 4)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, number long"))
    assert sorted((r.doc_id, r.number) for r in kept.collect()) == [(1, 1), (1, 2), (7, 4)]


@pytest.mark.parametrize("shard_size", [7, 20_000])
def test_links_join_everything_within_the_radius(spark, shard_size):
    random = np.random.default_rng(3)
    marks = {0, (1 << 64) - 1}
    for centre in random.integers(0, 1 << 63, 4):  # four crowded groups, also across the sign bit
        for _ in range(40):
            marks.add(int(centre) ^ sum(1 << int(b) for b in set(random.choice([0, 17, 40, 62, 63], 3))))
    marks = sorted(marks)
    signed = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m,) for m in marks], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in
             simhash.fingerprint_links(signed, 3, shard_size).collect()]
    group = {m: m for m in marks}
    def merge(pairs, group):
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            group = {m: low if g == high else g for m, g in group.items()}
        return group
    near = [(a, b) for i, a in enumerate(marks) for b in marks[:i] if (a ^ b).bit_count() <= 3]
    assert merge(links, dict(group)) == merge(near, dict(group))


def test_benchmark_passages(spark, docs):
    passage = " ".join(PROSE.split()[3:22])
    items = spark.createDataFrame([(1, passage), (2, "word2 word4"), (10, None), (11, "..."), (None, "harbour")],
                                  "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, words(t)[k:k + 13]) for i, t in [("1", passage), ("2", "word2 word4"), (None, "harbour")]
               for k in range(max(1, len(words(t)) - 12))]
    for block_chars in (1, 20_000_000):
        found = {r.doc_id: r.overlap for r in decontamination.find_passages(
            docs, items, block_chars=block_chars).collect()}
        for i, text in enumerate(texts()):
            all_words, hit, named = words(text), set(), set()
            for item, window in windows:
                for at in range(len(all_words) - len(window) + 1):
                    if all_words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named |= {item} - {None}
            assert (found[i * 3].n_words, found[i * 3]["items"], found[i * 3].hit_words) == (
                len(all_words), sorted(named), sorted(hit))
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, items.filter("item_id = 1")).collect()}
    assert cut[9] == "one" and "gulls" not in cut[15] and cut[15].endswith("o'clock. ") and cut[0] is None
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    clean = decontamination.decontaminate(docs, items.filter("item_id = 1"))
    assert clean.columns == docs.columns
    left = decontamination.find_passages(clean, items.filter("item_id = 1")).filter("size(overlap.hit_words) > 0")
    assert left.count() == 0 < clean.count()


def test_passages_are_cut_from_documents_that_stay(spark):
    passage, other = " ".join(f"quiz{i}" for i in range(13)), " ".join(f"own{i}" for i in range(400))
    rows = [(1, f"{other}\n{passage}. {other}"), (1, f"{passage} and a few words"), (None, other), (2, None), (3, "")]
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.decontaminate(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.text) for r in found] == [(1, f"{other}\n{' ' * 12}. {other}"), (None, other), (2, None), (3, "")]


def test_fingerprints_tell_and_locate_edits(spark, docs):
    rows = docs.select("doc_id", "text", merkle.fingerprint(F.col("text")).alias("mark")).collect()
    assert len({r.mark for r in rows}) == len({r.text or "" for r in rows})
    lines = [f"paragraph {i} of a longer text" for i in range(30)]
    changed = [*lines[:11], "something else", *lines[12:]]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    row = pair.select(merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("at"),
                      merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                      merkle.likeness(F.col("a"), F.col("a")).alias("same")).first()
    assert row["at"] == [11] and 0.8 < row.near < 1 and row.same == 1


def plain_fingerprint(text):
    """The fingerprint by plain cutting and hashing of a text without characters of four bytes."""
    md5 = lambda s: hashlib.md5(s.encode()).hexdigest()
    cuts = lambda p: [p[i:i + 8] for i in range(0, min(32, len(p)), 8)] + [p[i:i + 32] for i in range(32, len(p), 32)]
    paragraphs = [[md5(piece) for piece in cuts(p)] for p in (text or "").split("\n")]
    sections = [paragraphs[i:i + 8] for i in range(0, len(paragraphs), 8)]
    top = "".join(md5(".".join("".join(p) for p in s)) for s in sections)
    return "|".join([hashlib.sha256(top.encode()).hexdigest(),
                     *(".".join("".join(d[:6] for d in p) for p in s) for s in sections)])


def test_fingerprints_equal_plain_hashing(spark, tmp_path):
    # Made-up texts: null, empty, only line breaks, many paragraphs, long ones, repeated ids.
    rows = [(1, None), (2, ""), (3, "\n" * 17), (4, "\n".join(f"línea {i} " * (i % 9) for i in range(40))), (5, PROSE * 20), (5, PROSE)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    edited = merkle.edited_documents(spark, str(tmp_path))
    assert Counter((r.doc_id, r.fingerprint) for r in edited.collect()) == Counter((i, plain_fingerprint(t)) for i, t in rows)
    # Pieces are cut in one place for a text and in one for its edited form, not again for each use of their digests.
    assert edited._jdf.queryExecution().optimizedPlan().toString().count(".{1,8}|") == 2


def test_likeness_of_texts_without_pieces(spark):
    texts = ["", "\n", "a", "b", None]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    found = df.select("a", "b", merkle.likeness(*(merkle.fingerprint(F.col(c)) for c in "ab")).alias("near")).collect()
    assert all(r.near == ((r.a or "") == (r.b or "")) for r in found)
    missing = F.lit(None).cast("string")
    assert df.select(merkle.likeness(missing, missing).alias("near")).first().near == 0


def test_next_row_wraps_around(spark):
    df = spark.range(0, 5000, 7).withColumn("text", F.col("id").cast("string"))
    found = {r.id: r.next_text for r in merkle.with_next(df, "id", ["text"]).collect()}
    ids = list(range(0, 5000, 7))
    assert found == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}


def test_shards_are_even_and_gapless(docs):
    dimensions = {"lang": F.col("lang"), "n_chars": F.col("n_chars").cast("double")}
    rows = curve_shards.curve_shards(docs, dimensions, "doc_id", 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts()) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_texts_that_begin_alike_get_codes_of_their_own(spark):
    names = [None, *(f"common-crawl-{k:02}" for k in range(16))]
    rows = spark.createDataFrame([(n,) for n in names for _ in range(5)], "source string")
    code = curve_shards.quantised(rows, {"source": F.col("source")}, 4)["source"]
    found = {r.source: r.code for r in rows.select("source", code.alias("code")).collect()}
    assert found == {None: 0} | {n: k for k, n in enumerate(names[1:])}
    assert curve_shards.text_bounds(rows.limit(0).toDF("value"), 16) == []


def test_curve_moves_one_step_at_a_time(spark):
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = [r.cell for r in curve_shards.hilbert_cells(spark, dimensions, bits).orderBy("curve").collect()]
        places = np.array([[c >> bits * d & (1 << bits) - 1 for d in range(dimensions)] for c in cells])
        assert len(set(cells)) == 1 << dimensions * bits and (abs(np.diff(places, axis=0)).sum(1) == 1).all()


def test_shortages_go_to_siblings_first(spark):
    sizes = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)],
                                  "domain string, source string, tokens long")
    found = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(
        sizes, ["domain", "source"], {}, F.lit(800.0), 2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("a", "y"): 380, ("b", "x"): 200, ("b", "y"): 200})
    found = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(
        sizes.filter("domain = 'b' or source = 'x'"), ["domain", "source"], {}, F.lit(800.0), 2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("b", "x"): 390, ("b", "y"): 390})


def test_mixing_repeats_whole_epochs(spark, docs):
    mixed = mixing.mix(docs, ["lang", "source"], {}, share=1.0, epochs=1)
    assert mixed.count() == docs.count() and mixed.columns == [*docs.columns, "epoch"]
    one = spark.createDataFrame([(i, "three short words", "l") for i in range(30)], "doc_id long, text string, lang string")
    counts = Counter(r.doc_id for r in mixing.mix(one, ["lang"], {}, share=2.5, epochs=5).collect())
    assert Counter(counts.values()) == {2: 15, 3: 15}


def test_quality_on_held_out_texts(spark):
    # Made-up texts: prose is good, shouted and repeated words are bad.
    rows = [(i, PROSE.replace("gulls", f"gulls{i}") * (1 + i % 5), 1) if i % 3 else
            (i, ("BUY!! NOW!! " if i % 2 else f"word{i} ") * (20 + i % 50), 0) for i in range(400)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(rows.filter("doc_id < 300"), rows.select("doc_id", "label"))
    scored = quality.score_quality(rows.filter("doc_id >= 300"), model).collect()
    assert sum((r.quality >= 0.7) == (r.label == 1) for r in scored) >= 98
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model)
    assert all(0 <= r.quality <= 1 for r in odd.collect())
    untaught = quality.fit_quality(rows.limit(0), rows.select("doc_id", "label"))
    assert {r.quality for r in quality.score_quality(rows, untaught).collect()} == {0.5}


def test_windows_score_each_place_once():
    lengths = np.array([1, 64, 65, 300, 2])
    _, at, scored = attention.windows(lengths)
    at = at[:, attention.CONTEXT:]
    assert np.bincount(at[scored], minlength=lengths.sum()).tolist() == [1] * lengths.sum()


def test_attention_gradient_and_causality():
    model, random = attention.AttentionModel(), np.random.default_rng(0)
    before = random.integers(0, 5000, (2, attention.WINDOW))
    following = random.integers(0, attention.CLASSES, (2, attention.STRIDE))
    gradients = model.gradient(before, following, np.ones(following.shape, bool))
    rank = int(before[0, 20])
    for name, row in (("outer", 3), ("query", 3), ("key", 3), ("value", 3), ("places", 20),
                      ("low", rank % attention.ROWS), ("high", rank // attention.ROWS)):
        loss = []
        for step in (0.01, -0.02):
            model.weights[name][row, 5] += step
            loss.append(-model.log_chances(before, following).mean())
        model.weights[name][row, 5] += 0.01
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(gradients[name][row, 5], abs=1e-3)
    first = model.log_chances(before, following)[:, :14]
    before[:, attention.CONTEXT + 14:] = 0
    assert np.allclose(first, model.log_chances(before, following)[:, :14], atol=1e-5)


def test_every_window_trains_the_model_once(spark):
    lengths, random = [1, 5, 64, 65, 400, 3000], np.random.default_rng(3)
    ids = [random.integers(0, 50, n).astype("<u2").tobytes() for n in lengths]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(ids))), pa.array(ids)], ["doc_id", "ids"])
    rounds = [[*attention_scores.examples(iter([batch]), np.arange(50), np.arange(50), k)]
              for k in range(attention_scores.TRAINING_ROUNDS)]
    assert sum(counted.sum() for found in rounds for _, _, counted in found) == sum(lengths)
    single = spark.createDataFrame([(1, True, bytearray(ids[1]))], "doc_id long, trains boolean, ids binary")
    learnt = attention_scores.train_model(single, np.arange(50), np.arange(50))
    assert not np.array_equal(learnt.vector(), attention.AttentionModel().vector())


def test_scores_use_the_counts_of_all_pairs(docs, monkeypatch):
    tokens = attention_scores.subwords(docs.withColumn("trains", F.lit(True)), VOCABULARY).persist()
    size = Tokenizer.from_file(VOCABULARY).get_vocab_size()
    counts = attention_scores.pair_counts(tokens, size)
    assert {r.pair: r.n for r in counts.collect()} == Counter(
        int(a) * size + int(b) for r in tokens.collect() for ids in [np.frombuffer(r.ids, "<u2")]
        for a, b in zip([size - 1, *ids], ids))
    found = []
    for most in (1_000_000, 40, 0):  # however few of them are broadcast
        monkeypatch.setattr(attention_scores, "FREQUENT_PAIRS", most)
        scored = attention_scores.score_documents(docs, F.col("doc_id") % 2 == 0, VOCABULARY)
        found.append({r.doc_id: r.score for r in scored.collect()})
    assert found[1] == pytest.approx(found[0], rel=1e-3) and found[2] == pytest.approx(found[0], rel=1e-3)


def test_counting_pairs_holds_little_memory():
    ids = np.random.default_rng(2).integers(0, 2000, 500_000).astype("<u2").tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([ids])], ["doc_id", "ids"])
    tracemalloc.start()
    counted = sum(pc.sum(found["n"]).as_py() for found in attention_scores.count_pairs(iter([batch] * 14), 49_408))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counted == 7_000_000 and most < 100e6


def test_document_scores(docs):
    rows = attention_scores.score_documents(docs, F.col("doc_id") % 2 == 0, VOCABULARY).collect()
    words = {i * 3: attention_scores.words_of(t) for i, t in enumerate(texts())}
    counts = Counter(w for i, ws in words.items() if i % 2 == 0 for w in ws)
    total = sum(counts.values())
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(
            sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))
        assert -np.inf < r.score < 0
    assert len(rows) == len(words)
