import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: invented words in sentences, copies, leaks, notices, junk and odd texts."""
    rng = random.Random(5)
    syllables = ["ba", "ro", "ti", "nu", "les", "mon", "é", "ka"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(4, 12))).capitalize() + "."
    text = lambda n: " ".join(sentence() for _ in range(n))
    items = [(1, text(4)), (2, "Ba RO ti-nu"), (3, None), (4, "")]
    passage, long = text(8), text(400)
    docs = [text(rng.randint(2, 20)) for _ in range(60)]
    docs += [docs[0], docs[1].replace(". ", ". Zu ", 1), docs[2] + "\n" + passage, docs[3] + "\n" + passage + "\n" + docs[4], passage]
    docs += [docs[5] + " " + items[0][1], "ba ro, ti nu", long, long + " zz", "spam spam " * 40, "#%&" * 30]
    docs += ["Released under the MIT License.", "x\nLicensed under the Apache License, Version 2.0.\ncc-by-nc", None, "", " ", "  \n ", "a   b", "<|endoftext|> x", "one"]
    return list(enumerate(docs)), items


@pytest.fixture(scope="session")
def docs(spark, rows):
    # columns whose names the operators also use
    return spark.createDataFrame([(d, t, "x", 1) for d, t in rows[0]], "doc_id long, text string, n_words string, id int").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
