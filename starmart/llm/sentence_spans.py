"""Remove passages that repeat across a corpus: first by sentences, then by words.

Every run of ``span`` consecutive sentences is hashed. The hashes of all documents are counted
together; a run that occurs more than once keeps its first place (smallest document id, then
smallest position), and the sentences that any other occurrence covers are removed.

Passages in running text hold few whole sentences. In what is left, every window of ``WINDOW``
words is hashed, and of each ``REACH`` windows in a row the one with the smallest hash is
compared across the corpus. Two texts that share ``WINDOW + REACH - 1`` words choose the same
window there. Around windows that were met again, all windows are compared, which gives the
passage's exact ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from starmart.llm.arrow import text_runs
from starmart.llm.storage import stored
from starmart.llm.words import SPACE_WORDS, mix, split_words, window_hashes

SPAN = 3
#: Shorter runs ("Yes. No. Yes.") repeat by chance.
MIN_CHARS = 40
#: Every repeated passage of ``WINDOW + REACH - 1`` = 50 words is found, and no shorter one than ``WINDOW``.
WINDOW, REACH = 40, 11
#: Between a sentence's end mark and the blanks behind it, after full-width marks (and a closing quote) without
#: blanks too, or after line breaks; all characters stay.
_BOUNDARY = re.compile(r"(?<=[\n.!?…。！？｡」』”’）])(?:(?<=[.!?…。！？｡])(?=[ \t]+\S)|(?<=[。！？｡])(?![\s。！？｡」』”’）])|(?<=[。！？｡][」』”’）])(?![\s。！？｡」』”’）])"
                       r"|(?<=\n)(?!\n))")


def sentences(text: str | None) -> list[str]:
    """The sentences of a text with the blanks before and the line breaks behind them; joined, they are the text."""
    return [s for s in _BOUNDARY.split(text or "") if s]


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN,
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, at, first_id, first_at): runs of sentences that occurred before, and where they did first."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_runs(batch.column(1)):
                plain = [[s.strip(" \t\n\v\f\r") for s in sentences(text and text.lower())] for text in texts.to_pylist()]
                counts = np.array([len(own) for own in plain])
                hashes = np.fromiter((xxh3_64_intdigest(s) for own in plain for s in own), np.uint64)
                sizes = np.concatenate(([0], np.cumsum([len(s) for own in plain for s in own], dtype=np.int64)))
                # Places of the runs that lie within one text.
                rows = np.repeat(np.arange(len(counts)), np.maximum(counts - span + 1, 0))
                at = np.arange(len(rows)) - np.searchsorted(rows, rows)
                first = (np.cumsum(counts) - counts)[rows] + at
                long = sizes[first + span] - sizes[first] >= min_chars
                rows, at, first = rows[long], at[long], first[long]
                run = np.zeros(len(first), np.uint64)
                for k in range(span):
                    run = mix(run + hashes[first + k])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + start)), pa.array(at.astype(np.int32)), pa.array(run.view(np.int64))],
                                                 ["id", "at", "run"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _later_places(stored(texts.mapInArrow(runs, f"id {_kind(texts)}, at int, run long"), "sentence-runs"))


def _kind(texts: DataFrame) -> str:
    return texts.schema["id"].dataType.simpleString()


def _without_sentences(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """(id, row, text, n_sentences, n_removed) of (id, row, text, repeats): texts without the runs that start at ``repeats``."""
    for batch in batches:
        for start, texts in text_runs(batch.column("text")):
            part, kept, counts, removed = batch.slice(start, len(texts)), [], [], []
            for text, repeats in zip(texts.to_pylist(), part.column("repeats").to_pylist()):
                parts = sentences(text)
                covered = {at + k for at in repeats or () for k in range(span)}
                kept.append("".join(s for i, s in enumerate(parts) if i not in covered) if covered else text)
                counts.append(len(parts))
                removed.append(len(covered))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64())], ["id", "row", "text", "n_sentences", "n_removed"])


#: Hashes held by one row in so many are joined in ``SPREAD`` parts; there can't be more of them.
HOT_SHARE, SPREAD = 400, 32


def _repeated(runs: DataFrame) -> DataFrame:
    """(id, at, first_id, first_at) of all places of every hash that occurs more than once."""
    first = stored(runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("first")).where("n > 1"), "first-places")
    least = max(runs.count() // HOT_SHARE, 1000)
    hot = F.col("run").isin([r[0] for r in first.where(F.col("n") >= least).select("run").collect()])
    part = F.when(hot, F.pmod(F.xxhash64("id", "at"), F.lit(SPREAD))).otherwise(0)
    parts = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    spread = first.withColumn("part", F.explode(parts.cast("array<long>")))
    return runs.withColumn("part", part.cast("long")).join(spread, ["run", "part"]).select(
        "id", "at", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"))


def _later_places(runs: DataFrame) -> DataFrame:
    """All but the first place of every hash that occurs more than once."""
    return _repeated(runs).where("id != first_id or at != first_at")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, at, run) of the chosen windows of (id, text), or of all windows near those in a third column."""
    for batch in batches:
        for start, texts in text_runs(batch.column(1)):
            words = split_words(texts, SPACE_WORDS)
            hashes, rows, places, runs = window_hashes(words, WINDOW), [], [], []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                n = b - a - WINDOW + 1
                if n < REACH:
                    continue
                own = hashes[a:a + n]
                if batch.num_columns == 3:
                    near = np.zeros(n, bool)
                    for at in batch.column(2)[start + i].as_py():
                        near[max(0, at - REACH + 1):at + REACH] = True
                    at = np.flatnonzero(near)
                else:
                    at = np.unique(np.lib.stride_tricks.sliding_window_view(own, REACH).argmin(axis=1) + np.arange(n - REACH + 1))
                rows.append(np.full(len(at), start + i))
                places.append(at)
                runs.append(own[at])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32)),
                                                  pa.array(np.concatenate(runs).view(np.int64))], ["id", "at", "run"])


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, n_cut_words) of (id, text, places): the text without the windows at these places."""
    for batch in batches:
        for start, texts in text_runs(batch.column(1)):
            words, kept, counts, offset = split_words(texts, SPACE_WORDS), [], [], 0
            for i, text in enumerate(texts.to_pylist()):
                data, a, b = text.encode(), words.first[i], words.first[i + 1]
                cut = np.zeros(b - a, bool)
                for at in batch.column(2)[start + i].as_py():
                    cut[at:at + WINDOW] = True
                # A word goes with the white space behind it.
                edges = np.append(words.starts[a:b] - offset, len(data))
                parts = [data[:edges[0]]] + [data[edges[k]:edges[k + 1]] for k in np.flatnonzero(~cut)]
                kept.append(b"".join(parts).decode())
                counts.append(int(cut.sum()))
                offset += len(data)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(kept, pa.string()), pa.array(counts, pa.int64())],
                                             ["id", "text", "n_cut_words"])


def cut_repeated_words(documents: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(id, text, n_cut_words) of the documents with a passage of 50 words or more that occurred before, without it."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = f"id {_kind(texts)}"
    chosen = stored(texts.mapInArrow(_windows, f"{kind}, at int, run long"), "chosen-windows")
    near = _repeated(chosen).groupBy("id").agg(F.collect_list("at").alias("places"))
    windows = stored(texts.join(near, "id").select("id", "text", "places").mapInArrow(_windows, f"{kind}, at int, run long"), "near-windows")
    # The first place of a text that repeats itself without a break stays whole.
    later = _later_places(windows).where((F.col("id") != F.col("first_id")) | (F.col("at") >= F.col("first_at") + WINDOW))
    later = later.groupBy("id").agg(F.collect_list("at").alias("places"))
    return stored(texts.join(later, "id").select("id", "text", "places").mapInArrow(_without_windows, f"{kind}, text string, n_cut_words long"), "cut-texts")


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN,
                             min_chars: int = MIN_CHARS) -> DataFrame:
    """All documents and columns with repeated passages cut from the text, plus ``n_sentences``, ``n_removed`` and ``n_cut_words``.

    Case and white space around a sentence don't matter for a repeat. Ids identify documents: repeated
    rows are copies of one, which stay as often as they occur and are treated alike. Texts without a
    repeat stay as they are, null texts too; a text that is one whole repeat becomes empty.
    ``n_cut_words`` counts the words that went besides whole sentences. Existing columns of these
    three names are replaced; all others may have any name.
    """
    kept = [c for c in documents.columns if c not in ("n_sentences", "n_removed", "n_cut_words")]
    # Under names of their own, columns can't clash with those of the steps below. The mark keeps the struct from being empty.
    row = F.struct(F.lit(True).alias("mark"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(kept) if c != text_col))
    rows = documents.select(F.col(id_col).alias("id"), row.alias("row"), F.col(text_col).alias("text"))
    repeats = repeated_spans(documents, id_col, text_col, span, min_chars).groupBy("id").agg(F.collect_set("at").alias("repeats"))
    schema = T.StructType(rows.schema.fields + T.StructType.fromDDL("n_sentences long, n_removed long").fields)
    found = stored(rows.join(repeats, "id", "left").mapInArrow(partial(_without_sentences, span=span), schema), "sentences-cut")
    cut = cut_repeated_words(found).withColumnRenamed("text", "cut_text").dropDuplicates(["id"])
    text = F.coalesce("cut_text", "text")
    return found.join(cut, "id", "left").select(*(text.alias(c) if c == text_col else F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(kept)),
                                                "n_sentences", "n_removed", F.coalesce("n_cut_words", F.lit(0)).cast("long").alias("n_cut_words"))
