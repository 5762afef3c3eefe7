"""Token counts of whole texts without shuffling their words.

Two tiers of known lengths serve every task: a compact table of the corpus's frequent words,
broadcast once, and a cache that each Python worker fills with the words it misses. The
library encodes a word only on a miss, so counts are exact whatever the tables hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_runs
from starmart.llm.tokens import WordEncoder, word_encoder

#: Entries of the broadcast table: about 2 MB at most.
FREQUENT_WORDS = 20_000
#: Words a task counts before it drops the rare ones.
_COUNTED = 200_000


def _frequent(limit: int):
    """Words that make up at least ``1 / limit`` of a task's words: ``limit`` words at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for _, texts in text_runs(batch.column(0)):
                for text in texts.to_pylist():
                    words = (text or "").split(" ")[1:]
                    total += len(words)
                    counts.update(words)
                if len(counts) > _COUNTED:
                    counts = Counter({w: n for w, n in counts.items() if n * limit >= total})
        kept = [(w, n) for w, n in counts.items() if n * limit >= total]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])
    return run


def frequent_words(documents: DataFrame, text_col: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The words after blanks that are most frequent over all texts, at most ``limit``.

    Each task sends a bounded summary of its own words, not the words themselves.
    """
    summaries = documents.select(text_col).mapInArrow(_frequent(limit), "word string, n long")
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [r["word"] for r in top.collect()]


class LengthEncoder(WordEncoder):
    """Counts tokens by adding known lengths; ``known`` is the broadcast tier."""

    def __init__(self, path: str, known: dict[str, int]):
        super().__init__(path)
        self.known = known
        self.lengths = _Lengths(self)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.is_uncut(text):
            return len(self.whole(text)) // 4
        first, *rest = text.split(" ")
        return len(self.at_start[first]) // 4 + sum(map(self.lengths.__getitem__, rest))


class _Lengths(dict):
    """The worker's tier: starts as the broadcast table and learns what it misses."""

    def __init__(self, encoder: LengthEncoder):
        super().__init__(encoder.known)
        self.encoder = encoder

    def __missing__(self, word: str) -> int:
        n = len(self.encoder.after_blank.__missing__(word, keep=False)) // 4
        if len(self) >= self.encoder.after_blank.limit:
            self.clear()
            self.update(self.encoder.known)
        self[word] = n
        return n


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, in no order.

    Texts are counted whole, without special tokens being added. A null or empty text has no
    bytes and no tokens. Repeated rows stay; other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = word_encoder(tokenizer_path)
    table = {w: len(encoder.encode(" " + w)) // 4 for w in frequent_words(documents, text_col, frequent) if not encoder.is_uncut("a " + w + "a")}
    known = spark.sparkContext.broadcast(table)
    own: dict[str, LengthEncoder] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = own.setdefault("encoder", None) or LengthEncoder(tokenizer_path, known.value)
        own["encoder"] = lengths
        for batch in batches:
            counts = [lengths.count(t) for _, texts in text_runs(batch.column(1)) for t in texts.to_pylist()]
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_col].dataType.simpleString()
    counted = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
