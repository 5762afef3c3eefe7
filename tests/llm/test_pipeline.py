"""Every stage of the corpus pipeline on made-up documents with odd ones among them."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rank int, words string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    text = lambda n: " ".join(" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randint(8, 14))).capitalize() + "." for _ in range(n))
    good, item = {d: text(8) for d in range(60)}, text(3)
    passage = text(7)
    texts = good | {100: good[1], 101: good[2].replace("w1", "w2", 1), 102: text(4) + " " + passage, 103: text(5) + " " + passage, 104: text(3) + " " + item,
                    105: text(40_000), 106: None, 107: "", 108: "buy buy buy now now " * 30}
    rows = [(d, t, None if d % 9 == 0 else "en", "x", None if t is None else len(t), 1, "own") for d, t in sorted(texts.items())]
    spark.createDataFrame(rows + rows[3:5], COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(d, int(d != 108)) for d in texts], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    #: Documents that a stage has to drop from the whole table; it keeps all others.
    dropped = {"quality rules": {106, 107, 108}, "near-duplicate removal": {100, 101}, "repeated passages": None, "benchmark decontamination": {104}}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        found = [r.asDict() for r in kept.collect()]
        if name == "repeated passages":
            changed = {r["doc_id"] for r in found if r["text"] != texts[r["doc_id"]]}
            assert 103 in changed and not changed & (set(range(60)) | {102, 104, 105}) and all(r["n_chars"] == len(r["text"]) for r in found if r["doc_id"] == 103)
        else:
            assert texts.keys() - {r["doc_id"] for r in found} == dropped[name], name
        assert len([r for r in found if r["doc_id"] == 3]) == 2, name  # rows that occur twice stay so
        assert all((r["rank"], r["words"]) == (1, "own") for r in found)
        assert stage(spark, docs.where("false"), folder).count() == 0, name


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept >= set(range(60)) - {3, 4} and not kept & {100, 101, 104, 106, 107, 108} and 105 in kept
    assert max(r.offset + r.length for r in packed) <= 2048
