"""Collocations against plain counting, and the automata against plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.phrases import AutomatonBuilder, find_collocations, phrases, shard_automata, unite


def automaton(counts):
    builder = AutomatonBuilder()
    for phrase in sorted(counts):
        builder.add(phrase, counts[phrase])
    return builder.finished()


def test_automata_keep_counts_and_share_equal_states():
    counts = {("a",): 2, ("a", "c"): 1, ("b",): 2, ("b", "c"): 1, ("b", "d"): 3}
    states = automaton(counts)
    assert {p: n for p, n in phrases(states) if n} == counts
    assert len(automaton({("a",): 2, ("a", "c"): 1, ("b",): 2, ("b", "c"): 1})) == 3


def test_united_automata_sum_counts_and_drop_rare_phrases():
    rng = random.Random(3)
    shards = [Counter(tuple(rng.choices("ab", k=n)) for _ in range(40) for n in (0, 1, 2, 3)) for _ in range(5)]
    # Counts as texts give them: no phrase is more frequent than its beginning.
    shards = [Counter({p: sum(n for q, n in s.items() if q[:len(p)] == p) for p in s}) for s in shards]
    total = sum(shards, Counter())
    assert dict(phrases(unite([automaton(s) for s in shards], 60))) == {p: n for p, n in total.items() if n >= 60}
    assert unite([automaton({(): 1})], 2) == []


def plain(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in long.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in long.items():
            if p not in absorbed:
                score, cut = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_plain_counting(spark, rows, top):
    texts = [t for _, t in rows[0]]
    own = [(("en", None, "fr")[i % 3], t) for i, t in enumerate(texts)]
    own += [("en", "New York new york, NEW york\tcity\x1c " * 3000), ("de", "a a a a a a"), ("de", "a a;a a\x0ba"), ("", "x y " * 9)]
    docs = spark.createDataFrame([(*row, 1) for row in own], "lang string, text string, count int").repartition(4)
    found = sorted(map(tuple, find_collocations(docs, 4, top=top).collect()))
    expected = plain([(None if lang is None else lang, t) for lang, t in own if lang != ""], 4, top)
    assert [r for r in found if r[0] != ""] == expected and any(r[0] == "" for r in found)


def test_a_task_sums_frequent_phrases_over_all_its_texts(spark):
    # Made-up texts: one with very many different words, and one so long that they are not read at once.
    texts = ["new york " + " ".join(f"w{i}" for i in range(60_000)), "new york " + "x " * 500_000]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)
    all_marked = spark.sparkContext.broadcast(np.full(1, 255, np.uint8))
    found = shard_automata(docs, all_marked, 8, 2).where(F.col("head").isin("", "new york", "x x")).select("head", "states.count").collect()
    assert sorted(map(tuple, found)) == [("", [560_004]), ("new york", [2]), ("x x", [499_999])]


def test_collocations_of_no_texts(spark, docs, empty):
    assert find_collocations(empty.withColumn("lang", F.lit("en"))).count() == 0
    assert find_collocations(docs.select(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("text"))).count() == 0
