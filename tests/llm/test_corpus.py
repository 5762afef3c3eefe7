"""Every operator against a plain statement of its result, over made-up rows with odd ones among them."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (compression_quality, decontamination, licenses, near_dups, packing, preferences, quality_rules,
                          sentence_spans, token_counts, token_planes)
from starmart.llm.tokens import WordEncoder
from starmart.session import new_work_path
from tests.llm import brute

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids(rows):
    from tokenizers import Tokenizer
    return brute.token_rows(Tokenizer.from_file(BYTES), rows[0])


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoder_gives_the_librarys_ids(rows, path):
    encoder = WordEncoder(path, cache_entries=50)
    odd = ["a  b", "a \n b", "it's\n\nso", "ABCªé'", "a  <|endoftext|>", "é ́a", "日本 12", "x\x1cy z"]
    for text in [t for _, t in rows[0] if t] + odd:
        assert encoder.encode(text) == encoder.whole(text), text


def test_token_planes_round_trip(spark, docs, empty, ids):
    path = new_work_path(spark, "planes")
    token_planes.write_token_planes(docs, path, BYTES, block_ids=64, segment_ids=500)
    starts, at = {}, 0
    for doc, own in ids.items():
        starts[doc] = (at, len(own), brute.crc(own))
        at += len(own)
    assert {r[0]: tuple(r[1:]) for r in token_planes.document_checksums(spark, path).collect()} == starts
    path = new_work_path(spark, "planes")
    token_planes.write_token_planes(empty, path, BYTES)
    assert token_planes.document_checksums(spark, path).count() == 0


def test_packing_places_every_piece_once(docs, empty, ids):
    found, sequences = packing.pack_documents(docs, BYTES, capacity=256).collect(), {}
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found)
    for doc, own in ids.items():
        parts = [pieces[doc, k] for k in range(-(-len(own) // 256))]
        assert [p.start for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        assert sum(p.length for p in parts) == len(own) and all(p.length == 256 for p in parts[1:])
        assert all(p.ids_crc32 == brute.crc(own[p.start:p.start + p.length]) for p in parts)
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == list(np.cumsum([0] + [n for _, n in sorted(own)])[:-1]) and sum(n for _, n in own) <= 256
    assert len(sequences) <= 1.03 * -(-sum(map(len, ids.values())) // 256)
    assert packing.pack_documents(empty, BYTES).count() == 0


def test_fullest_fill_is_optimal():
    assert packing.fullest_fill({7: 1, 5: 1, 3: 1}, 10) == {7: 1, 3: 1}
    assert packing.fullest_fill({5: 1}, 4) == {} and sum(k * n for k, n in packing.fullest_fill({6: 3, 4: 1}, 17).items()) == 16


def test_token_counts(rows, docs, empty):
    encoder = WordEncoder(WORDS)
    want = {d: (len((t or "").encode()), n := len(encoder.whole(t or "")) // 4, n > 100) for d, t in rows[0]}
    assert {r[0]: tuple(r[1:]) for r in token_counts.count_tokens(docs, WORDS, limit=100, frequent=20).collect()} == want
    assert token_counts.count_tokens(empty, WORDS).count() == 0


def test_licenses(rows, docs, empty):
    found = {r[0]: r for r in licenses.scan_licenses(docs).collect()}
    assert {d: tuple(r[1:6]) for d, r in found.items()} == {d: brute.licenses(t) for d, t in rows[0]}
    assert licenses.scan_licenses(empty).count() == 0
    some = docs.sparkSession.createDataFrame([(1, "Under GNU general public license, version 3, licensed"), (2, "general license")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(some).collect()} == {1: "gpl-3", 2: ""}


def test_license_notices_over_several_lines(spark):
    some = spark.createDataFrame([
        (1, "Licensed under the GNU General Public\nLicense version 3"),
        (2, "# you can modify it under the terms of\n# the GNU General\n# Public License."),
        (3, "Licensed under the GNU General Public\n\nversion 3")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(some).collect()} == {1: "gpl-3", 2: "gpl", 3: ""}


@pytest.mark.parametrize("pass_windows", [1_000_000, 5])
def test_contamination(spark, rows, docs, empty, pass_windows):
    benchmark = spark.createDataFrame(rows[1], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark, pass_windows=pass_windows).collect()
    want = brute.contamination(*rows)
    assert {r.doc_id: (r.n_words, len(r.hits), len(r["items"])) for r in found} == {d: w[:3] for d, w in want.items()}
    assert any(w[4] for w in want.values())
    twice = decontamination.find_contamination(docs.unionAll(docs), benchmark, pass_windows=pass_windows)
    assert sorted(map(str, twice.collect())) == sorted(map(str, found + found))
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.where("false")).where("size(hits) > 0").count() == 0


def test_text_counts_and_rules(spark, rows, docs, empty):
    counted = quality_rules.with_text_counts(docs.select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in counted.collect()} == {d: brute.text_counts(t) for d, t in rows[0]}
    # Made up for the test: every third text is full of symbols, and labelled bad.
    many = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("some plain words and more of them to read here "), F.col("id").cast("string"),
                                   F.when(F.col("id") % 3 == 0, " ## %% ** ##").otherwise(" end")).alias("text"))
    rules = quality_rules.fit_quality_rules(many, many.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")))
    assert quality_rules.apply_quality_rules(many, rules).where("kept <> (doc_id % 3 <> 0)").count() == 0
    assert quality_rules.apply_quality_rules(empty, quality_rules.fit_quality_rules(empty, many.selectExpr("doc_id", "1 as quality"))).count() == 0


def test_compression_quality(spark, rows, docs, empty):
    good = [(d, t) for d, t in rows[0] if t and len(t) > 100 and "spam" not in t]
    # Made up for the test: bad texts shout.
    known = spark.createDataFrame([(2 * d, t) for d, t in good] + [(2 * d + 1, t.upper().replace(" ", "!! ")) for d, t in good], "doc_id long, text string")
    labels = known.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    held = F.col("doc_id") % 10 < 2
    model = compression_quality.fit_compression_model(known, labels.where(~held))
    scores = compression_quality.score_quality(known.where(held), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores]) > 0.9
    assert all(0 <= r.score <= 1 for r in compression_quality.score_quality(docs, model).collect())
    assert compression_quality.score_quality(empty, compression_quality.fit_compression_model(known, labels.where("false"))).count() == 0


@pytest.mark.parametrize("long_list", [64, 2])
def test_near_duplicates(rows, docs, empty, long_list):
    found = near_dups.near_duplicates(docs, 80, long_list=long_list).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.groups(rows[0], 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dups.near_duplicates(empty).count() == 0


def test_near_duplicates_of_one_template(spark):
    # Made up for the test: one form, filled in with 2 to 13 % of own text.
    rng = random.Random(3)
    form = [f"w{i}" for i in range(300)]
    filled = [(d, " ".join(form + [f"own{d}x{i}" for i in range(rng.randint(6, 40))])) for d in range(150)]
    found = near_dups.near_duplicates(spark.createDataFrame(filled, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.groups(filled, 85)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {tuple(r) for r in near_dups.connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_repeated_passages(rows, docs, empty):
    texts = dict(rows[0])
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(docs).collect()}
    passage = texts[64]
    assert found.keys() == texts.keys() and found[62].text == passage  # its first place, behind a copy of another text
    assert found[64].text == "" and passage not in found[63].text and found[60].text == ""
    assert all(found[d].text == t for d, t in texts.items() if d < 60)
    assert sentence_spans.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_with_copied_rows_and_any_column_names(spark):
    # Made up for the test: one passage in many documents, as a hash that is spread over tasks, and rows that occur twice.
    passage = "Here is the first of them. And there is the second one. Now the third ends it. "
    texts = {d: f"Own text number {d}. " + passage + f"The end of {d}." for d in range(1200)} | {2000: None, 2001: ""}
    rows = [(d, t, "i", "t", [d]) for d, t in texts.items()]
    names = "doc_id long, text string, _id string, id string, parts array<long>"
    found = sentence_spans.remove_repeated_passages(spark.createDataFrame(rows + rows[:5], names).repartition(7))
    assert found.columns == ["doc_id", "text", "_id", "id", "parts", "n_sentences", "n_removed", "n_cut_words"]
    want = {d: t if not d or not t else t.replace(passage, "") for d, t in texts.items()}
    found = found.collect()
    assert len(found) == len(rows) + 5 and all(" ".join((r.text or "").split()) == " ".join((want[r.doc_id] or "").split()) for r in found)
    assert all((r["_id"], r.id, r.parts) == ("i", "t", [r.doc_id]) for r in found)


def test_repeated_passages_without_single_blanks(spark):
    # Made up for the test: sentences without blanks between them, and with two.
    wide = "今天的天气非常好我们去公园散步。他说：「明天我们一起去图书馆看书吧。」你觉得这个计划怎么样呢？"
    double = "The first one is here.  The second one follows it.  A third one ends it."
    some = spark.createDataFrame([(1, "开头。" + wide), (2, "别的开头。" + wide + "结尾。"), (3, "One.  " + double), (4, "Two.  " + double + "  End.")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(some).collect()}
    assert found == {1: "开头。" + wide, 2: "别的开头。结尾。", 3: "One.  " + double, 4: "Two.  End."}


def test_repeated_passages_in_running_text(spark):
    # Made up for the test: a passage of 55 words and one sentence end, within other sentences.
    passage = " ".join(f"p{i}" for i in range(30)) + ". " + " ".join(f"q{i}" for i in range(25))
    texts = {d: (f"Own{d} é words{d} {passage}", f" and{d} after it.") for d in range(3)}
    some = spark.createDataFrame([(d, a + b) for d, (a, b) in texts.items()] + [(3, "spam " * 100)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_cut_words) for r in sentence_spans.remove_repeated_passages(some).collect()}
    assert found == {0: ("".join(texts[0]), 0), 1: ("Own1 é words1 and1 after it.", 55), 2: ("Own2 é words2 and2 after it.", 55),
                     3: ("spam " * 40, 60)}


def test_preferences(spark):
    # Made-up conversations; turn 2 differs, and the second pair has one side only.
    schema = "pair_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None)]
    chosen = spark.createDataFrame([*start, (1, 2, None, "more?"), (1, 3, "assistant", "yes"), (2, None, "assistant", "ok")], schema)
    rejected = spark.createDataFrame([*start, (1, 2, None, "more?"), (1, 3, "assistant", "no")], schema)
    one, two = preferences.format_preferences(chosen, rejected).orderBy("pair_id").collect()
    assert one.n_common == 3 and one.prompt.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [s.text for s in one.chosen if s.train] == ["yes<|im_end|>"] and [s.text for s in one.rejected if s.train] == ["no<|im_end|>"]
    assert two.prompt == "" and two.rejected == [] and [s.text for s in two.chosen if s.train] == ["ok<|im_end|>"]
    parts = preferences.format_preferences(chosen, rejected, block_turns=1).where("pair_id = 1").orderBy("block").collect()
    assert "".join(p.prompt for p in parts) == one.prompt and sum((p.chosen for p in parts), []) == one.chosen
