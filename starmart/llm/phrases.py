"""Collocations: phrases whose words occur together more often than their parts suggest.

Only frequent phrases matter, and every part of one is frequent too. A first pass over the texts
counts the hashes of words and pairs, and marks the frequent ones in a bitmap of fixed size. Each
further pass does so for phrases of one more word whose parts are all marked, and the last one takes
the phrases themselves, with the longest ones. The bitmap may let rare phrases through, but never holds back a frequent one.

Each task sorts its phrases and builds count automata from them, one for each head (the first two
words): acyclic, a state for each way to go on, equal states shared, with the count of each phrase
on the state where it ends. The automata are sorted by head over all tasks, and those of one head
are united: their counts add up, and states that stay rare are dropped with all behind them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import lists, text_runs
from starmart.llm.storage import setting, stored
from starmart.llm.words import mix, split_words

_CODES = np.arange(256)
#: Bytes that end a piece of text, which no phrase crosses: . , ; : ! ? and line ends.
_BREAKS = np.isin(_CODES, list(b".,;:!?\n\x0b\x0c\r"))
_WORDS = ~(_BREAKS | np.isin(_CODES, list(b" \t")))

#: Count of the phrase that ends here, words that go on from here, and the states they lead to. An
#: automaton is a list in which every state follows those it leads to; the last one is the start.
State = tuple[int, tuple[str, ...], tuple[int, ...]]
STATES = pa.list_(pa.struct([("count", pa.int64()), ("words", pa.list_(pa.string())), ("next", pa.list_(pa.int32()))]))
AUTOMATA = "lang string, head string, states array<struct<count: bigint, words: array<string>, next: array<int>>>"


class AutomatonBuilder:
    """Builds the smallest acyclic automaton of sorted phrases with their counts, one phrase after another."""

    def __init__(self) -> None:
        self.states: list[State] = []
        self._known: dict[State, int] = {}
        self._path: list[list] = [[0, [], []]]  # states of the last phrase that may still grow
        self._last: tuple[str, ...] = ()

    def add(self, phrase: tuple[str, ...], count: int) -> None:
        common = 0
        while common < len(self._last) and common < len(phrase) and self._last[common] == phrase[common]:
            common += 1
        self._finish(common)
        for word in phrase[common:]:
            self._path[-1][1].append(word)
            self._path.append([0, [], []])
        self._path[-1][0] += count
        self._last = phrase

    def _finish(self, depth: int) -> None:
        while len(self._path) > depth + 1:
            state = self.state(*self._path.pop())
            self._path[-1][2].append(state)

    def state(self, count: int, words: Iterable[str], following: Iterable[int]) -> int:
        """Number of the state with this content, a new one if there is none yet."""
        content = (count, tuple(words), tuple(following))
        if content not in self._known:
            self._known[content] = len(self.states)
            self.states.append(content)
        return self._known[content]

    def finished(self) -> list[State]:
        self._finish(0)
        count, words, following = self._path[0]
        return [*self.states, (count, tuple(words), tuple(following))]


def unite(automata: list[list[State]], min_count: int) -> list[State]:
    """One automaton with the summed counts of all; states below ``min_count`` go, with all behind them."""
    if all(len(states) == 1 for states in automata):
        count = sum(states[0][0] for states in automata)
        return [(count, (), ())] if count >= min_count else []
    out = AutomatonBuilder()

    def united(places: list[tuple[list[State], int]]) -> State | None:
        count, onward = 0, {}
        for states, at in places:
            own, words, following = states[at]
            count += own
            for word, then in zip(words, following):
                onward.setdefault(word, []).append((states, then))
        if count < min_count:
            return None
        kept = [(word, state) for word in sorted(onward) if (state := united(onward[word])) is not None]
        return count, tuple(w for w, _ in kept), tuple(out.state(*s) for _, s in kept)

    start = united([(states, len(states) - 1) for states in automata])
    return [] if start is None else [*out.states, start]


def phrases(states: list[State]) -> Iterator[tuple[tuple[str, ...], int]]:
    """All phrases of an automaton with their counts, in order."""
    def walk(at: int, before: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], int]]:
        count, words, following = states[at]
        yield before, count
        for word, then in zip(words, following):
            yield from walk(then, (*before, word))
    if states:
        yield from walk(len(states) - 1, ())


class _Run:
    """The words of some texts: hashes that differ by language, and which words the next one follows in the same piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        self.words = split_words(texts, _WORDS)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(self.words.first))
        seeds = np.array([int.from_bytes(blake2b(l.encode(), digest_size=8).digest(), "big") for l in self.langs], np.uint64)
        self.hashes = mix(self.words.hashes + seeds[self.lang])
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[self.words.data], dtype=np.int32)))
        self.goes_on = breaks[self.words.ends[:-1]] == breaks[self.words.starts[1:]]
        edges = self.words.first[1:-1]
        self.goes_on[edges[(edges > 0) & (edges < len(self.hashes))] - 1] = False

    def fitting(self, bitmap: np.ndarray, slots: int, marked_size: int, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size of phrases from one word on: their hashes, and which of them may be frequent.

        All phrases of up to ``marked_size`` words must be marked in the bitmap.
        """
        hashes, fits = self.hashes, np.ones(len(self.hashes), bool)
        for size in range(1, max_words + 1):
            if size > 1:
                hashes = mix(hashes[:-1] * np.uint64(3) + self.hashes[size - 1:])
                fits = fits[:-1] & fits[1:]
            if size == 2:
                fits &= self.goes_on
            if size <= marked_size:
                slot = np.mod(hashes.view(np.int64), slots)
                fits = fits & (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0)
            yield hashes, fits


def _runs(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[_Run]:
    for batch in batches:
        for at, texts in text_runs(batch.column("text"), max_bytes):
            yield _Run(texts, batch.column("lang").slice(at, len(texts)))


def _hash_counts(batches: Iterator[pa.RecordBatch], size: int = 2, bitmap: np.ndarray | None = None, slots: int = 0) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of phrases of ``size`` words whose parts are marked, with pairs also of single words, summed over some millions of them at a time."""
    def summed(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values, counts = np.unique(np.concatenate(keys), return_counts=True)
        for at in range(0, len(values), 50_000):  # small batches take little memory on Spark's side
            part = slice(at, at + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(values[part].view(np.int64)), pa.array(counts[part].astype(np.int64))], names=["key", "count"])

    keys = []
    for run in _runs(batches, 1 << 19):
        found = [hashes[fits] for hashes, fits in run.fitting(bitmap, slots, size - 1 if size > 2 else 0, size)]
        keys += found if size == 2 else found[-1:]
        if sum(map(len, keys)) > (1_000_000 if size == 2 else 4_000_000):  # longer phrases with frequent parts repeat more often
            yield from summed(keys)
            keys = []
    if keys:
        yield from summed(keys)


def frequent_hashes(docs: DataFrame, min_count: int, slots: int, marked_size: int) -> np.ndarray:
    """A bitmap of ``slots`` bits with the slots of all frequent phrases of up to ``marked_size`` words set."""
    bitmap = _frequent(docs, _hash_counts, min_count, slots)
    for size in range(3, marked_size + 1):
        known = docs.sparkSession.sparkContext.broadcast(bitmap)
        bitmap = bitmap | _frequent(docs, lambda batches: _hash_counts(batches, size, known.value, slots), min_count, slots)
        known.unpersist()
    return bitmap


def _frequent(docs: DataFrame, hash_counts: Callable, min_count: int, slots: int) -> np.ndarray:
    counts = docs.mapInArrow(hash_counts, "key bigint, count bigint").groupBy("key").agg(F.sum("count").alias("count"))
    slot = F.pmod("key", F.lit(slots)) + 1  # Spark's bitmaps count from 1
    # At most slots / 8 bytes reach the driver, whatever the size of the corpus.
    parts = counts.where(F.col("count") >= min_count).groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator()
    bitmap = np.zeros(-(-slots // 32768) * 4096, np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _marked_size(max_words: int) -> int:
    """The longest phrases need no marks, as few have only marked parts: counting these costs less than one more pass."""
    return max(2, max_words - 2)


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class PhraseCounts:
    """Exact counts of the phrases of many texts, in little memory.

    A phrase is a number below that of its beginning: its key joins the number of all words but
    the last with the code of the last word. The first "word" of each phrase is its language.
    """

    def __init__(self) -> None:
        self._codes: defaultdict[str, int] = defaultdict()
        self._codes.default_factory = self._codes.__len__  # a new word gets the next code
        self._keys = self._numbers = np.zeros(0, np.int64)  # keys in order, and the phrase of each
        self._counts = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def _coded(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))

    def _count(self, before: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        """Count one phrase for each beginning and last word; returns their numbers."""
        own = pa.array((before << 32) + codes).dictionary_encode()
        keys, places = own.dictionary.to_numpy(), own.indices.to_numpy()
        at = np.searchsorted(self._keys, keys)
        numbers = np.full(len(keys), -1)
        known = np.flatnonzero(at < len(self))
        known = known[self._keys[at[known]] == keys[known]]
        numbers[known] = self._numbers[at[known]]
        new = np.flatnonzero(numbers < 0)
        new = new[np.argsort(keys[new])]
        numbers[new] = np.arange(len(self), len(self) + len(new))
        self._keys, self._numbers = np.insert(self._keys, at[new], keys[new]), np.insert(self._numbers, at[new], numbers[new])
        self._counts = np.concatenate((self._counts, np.zeros(len(new), np.int64)))
        self._counts[numbers] += np.bincount(places, minlength=len(keys))
        return numbers[places]

    def add(self, run: _Run, bitmap: np.ndarray, slots: int, max_words: int) -> None:
        """Count all words of each language, and the phrases that may be frequent."""
        words = run.words
        numbers = self._count(-1, self._coded(run.langs)[run.lang])
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        spelled = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(words.data[_WORDS[words.data]])])
        for size, (_, fits) in enumerate(run.fitting(bitmap, slots, _marked_size(max_words), max_words), 1):
            if size == 1:
                spelled, codes = spelled.filter(pa.array(fits)).dictionary_encode(), np.zeros(len(fits), np.int64)
                codes[fits] = self._coded(_strings(spelled.dictionary.cast(pa.large_string())))[spelled.indices.to_numpy()]
            places = np.flatnonzero(fits)
            found = self._count(numbers[places], codes[places + size - 1])
            numbers = np.zeros(len(fits), np.int64)
            numbers[places] = found

    def spelled(self) -> dict[tuple[str, ...], int]:
        """The phrases, after their language, with their counts."""
        words, found = list(self._codes), []
        keys = np.empty_like(self._keys)
        keys[self._numbers] = self._keys
        for before, last in zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()):  # beginnings have lower numbers
            found.append((*found[before], words[last]) if before >= 0 else (words[last],))
        return dict(zip(found, self._counts.tolist()))


def _automata(counts: dict[tuple[str, ...], int]) -> Iterator[tuple[str, str, list[State]]]:
    """One automaton for each language and head, from counted phrases that start with their language."""
    for head, found in groupby(sorted(counts), key=lambda phrase: phrase[:3]):
        found = list(found)
        if found == [head]:  # most heads
            yield head[0], " ".join(head[1:]), [(counts[head], (), ())]
            continue
        builder = AutomatonBuilder()
        for phrase in found:
            builder.add(phrase[3:], counts[phrase])
        yield head[0], " ".join(head[1:]), builder.finished()


def _batches(automata: Iterator[tuple[str, str, list[State]]]) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in automata:
        rows.append(row)
        if len(rows) == 5000:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple[str, str, list[State]]]) -> pa.RecordBatch:
    langs, heads, states = zip(*rows)
    counts, words, following = zip(*chain.from_iterable(states))
    sizes = list(map(len, words))
    parts = [pa.array(counts, pa.int64()), lists(list(chain.from_iterable(words)), sizes, pa.string()), lists(list(chain.from_iterable(following)), sizes, pa.int32())]
    states = lists(pa.StructArray.from_arrays(parts, fields=list(STATES.value_type)), list(map(len, states)), STATES.value_type)
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(heads, pa.string()), states], names=["lang", "head", "states"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[State]]]:
    """The automata in batches of (lang, head, states)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            states = part.column("states").flatten()
            words, following = _strings(states.field("words").flatten()), states.field("next").flatten().to_numpy().tolist()
            ends = np.cumsum(pc.list_value_length(states.field("words")).to_numpy()).tolist()
            states = [(count, tuple(words[a:b]), tuple(following[a:b])) for count, a, b in zip(states.field("count").to_numpy().tolist(), [0, *ends], ends)]
            ends = np.cumsum(pc.list_value_length(part.column("states")).to_numpy()).tolist()
            yield from zip(_strings(part.column("lang")), _strings(part.column("head")), (states[a:b] for a, b in zip([0, *ends], ends)))


def shard_automata(docs: DataFrame, bitmap: Broadcast, slots: int, max_words: int, max_phrases: int = 500_000) -> DataFrame:
    """Count automata of what each task reads; that with the empty head counts all words of a language.

    A task builds them once it has read all its texts, or holds more than ``max_phrases`` phrases:
    frequent phrases are in most texts, so automata of few texts would repeat them many times.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PhraseCounts()
        for run in _runs(batches):
            counts.add(run, bitmap.value, slots, max_words)
            if len(counts) > max_phrases:
                yield from _batches(_automata(counts.spelled()))
                counts = PhraseCounts()
        yield from _batches(_automata(counts.spelled()))
    return docs.mapInArrow(build, AUTOMATA)


def _united(automata: DataFrame, min_count: int) -> DataFrame:
    """Unite the automata of each head that stand next to each other in a partition."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def heads() -> Iterator[tuple[str, str, list[State]]]:
            for (lang, head), own in groupby(_read(batches), key=lambda row: row[:2]):
                waiting = []
                for *_, states in own:
                    waiting.append(states)
                    if len(waiting) == 50:
                        waiting = [unite(waiting, 0)]
                if states := unite(waiting, min_count):
                    yield lang, head, states
        yield from _batches(heads())
    return automata.mapInArrow(merge, AUTOMATA)


def count_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, slots: int = 1 << 27) -> DataFrame:
    """Exact counts of all phrases of up to ``max_words`` words that occur ``min_count`` times: lang, phrase, size, count.

    The phrase of size 0 has the number of all words of its language. Occurrences may overlap.
    """
    docs, spark = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), docs.sparkSession
    # Texts go to Python few at a time, as each batch takes its size several times over on the way.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        bitmap = spark.sparkContext.broadcast(frequent_hashes(docs, min_count, slots, _marked_size(max_words)))
        shards = stored(shard_automata(docs, bitmap, slots, max_words).withColumn("spread", F.monotonically_increasing_id()), "phrase-shards")
    # Heads that many shards have are first united in several tasks.
    partly = _united(shards.repartitionByRange("lang", "head", "spread").sortWithinPartitions("lang", "head").drop("spread"), 0)
    # No range partitions here: Spark would unite everything once more to find their bounds.
    whole = _united(partly.repartition("lang", "head").sortWithinPartitions("lang", "head"), min_count)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, (*head.split(" "), *tail) if head else (), count) for lang, head, states in _read(batches) for tail, count in phrases(states))
        while found := list(islice(rows, 10_000)):
            langs, words, counts = zip(*found)
            yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": [" ".join(w) for w in words],
                                              "size": pa.array(map(len, words), pa.int32()), "count": counts})
    return stored(whole.mapInArrow(spell, "lang string, phrase string, size int, count bigint"), "phrases")


def find_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, absorb_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``max_words`` words occurs ``a`` times among ``n`` words, its parts at a cut
    ``l`` and ``r`` times; its score is ``1000 a n / (l r)``, rounded down, at the cut where that is
    lowest (of equal cuts the first). A phrase goes if a longer one around it has at least
    ``absorb_percent`` of its occurrences. Ties in score go to the more frequent phrase, then to
    the first by its bytes. Text without a language counts as ``und``; null and empty texts have no
    words; repeated rows count as often as they occur; other columns than ``text`` and ``lang``
    are ignored.
    """
    counts = count_phrases(docs, min_count, max_words)
    long = counts.where("size >= 2").withColumn("words", F.split("phrase", " "))

    def part(start: int | F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    around = long.where("size > 2").select("lang", F.col("count").alias("longer"), "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    around = around.select("lang", "longer", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = around.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = long.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorb_percent} * count")

    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # One row for each language.
    cuts = cuts.join(counts.where("size = 0").select("lang", F.col("count").alias("n")), "lang")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.withColumn("score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * big("a") * F.col("n").cast("decimal(15,0)"), big("l") * big("r")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's best are among the best of each of its parts.
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    ranked = best.withColumn("rank", part_rank).where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
