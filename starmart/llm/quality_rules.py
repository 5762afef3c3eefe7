"""Readable quality rules, learned from labelled documents and run as one Spark expression.

Every text is described by a few counts. From labelled documents, sequential covering learns an
ordered list of rules for bad text: a rule grows by the threshold that separates best, is cut
back on rows it has not seen, and removes what it covers before the next one is grown.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import computed_once
from starmart.llm.labelled import labelled_sample

SAMPLE_PER_LABEL = 5000
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
_BLANKS = r"[\x20\x09-\x0D]+"


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def with_text_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals and n_exclaims (longs).

    Words are runs of anything but blanks, tabs and line breaks. ``n_dup_lines`` counts lines
    with a word that equal an earlier line. ``n_repeat_words`` counts the words inside windows
    of five words that occur more than once in the text, the first time included. A null text
    counts as empty. Existing columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = documents.withColumn("_words", F.filter(F.split(text, _BLANKS), lambda w: w != ""))
    n = F.size("_words")
    # Each window as one number: its hash in the high bits, its position in the low ones, so that
    # sorting numbers brings equal windows together.
    bits = F.length(F.bin(n.cast("long")))
    df = df.withColumn("_bits", bits)
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS), lambda i: F.call_function("shiftleft", F.xxhash64(
        *(F.get("_words", i + k) for k in range(WINDOW_WORDS))), F.col("_bits")).bitwiseOR(i.cast("long")))
    df = df.withColumn("_windows", F.when(n > WINDOW_WORDS, F.sort_array(windows)))
    key = lambda w: F.call_function("shiftright", w, F.col("_bits"))
    same = lambda w, i: (key(w) == key(F.get("_windows", i - 1))) | (key(w) == key(F.get("_windows", i + 1)))
    at = F.transform(F.filter("_windows", lambda w, i: F.coalesce(same(w, i), F.lit(False))),
                     lambda w: w - F.call_function("shiftleft", key(w), F.col("_bits")))
    df = df.withColumn("_at", F.sort_array(at))
    covered = F.aggregate(F.transform("_at", lambda p, i: F.least(F.lit(WINDOW_WORDS).cast("long"), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW_WORDS).cast("long")))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    plain = _without(text, " \t\n\x0b\f\r")
    counts = {
        "n_words": n, "word_chars": F.length(plain), "n_symbols": F.octet_length(text) - F.octet_length(_without(text, SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", "")),
        "n_exclaims": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))),
    }
    return computed_once(df, {k: v.cast("long") for k, v in counts.items()}, drop=("_words", "_bits", "_windows", "_at"))


#: What rules may test, each from the counts above.
FEATURES = {
    "n_words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] >= self.threshold if self.above else x[self.feature] <= self.threshold

    def sql(self) -> str:
        return f"({FEATURES[self.feature]} {'>=' if self.above else '<='} {self.threshold!r}D)"


def _covered(rule: list[Test], x: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.covers(x) for t in rule]) if rule else np.ones(len(next(iter(x.values()))), bool)


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, weight: np.ndarray, max_tests: int) -> list[Test]:
    """Add the test with the largest information gain until only bad rows are covered."""
    rule: list[Test] = []
    while len(rule) < max_tests:
        inside = _covered(rule, x)
        p, n = (weight * bad)[inside].sum(), (weight * ~bad)[inside].sum()
        if n == 0 or p == 0:
            break
        best, gain = None, 1e-9
        for name, values in x.items():
            for above in (True, False):
                order = np.argsort(-values[inside] if above else values[inside], kind="stable")
                v, b, w = values[inside][order], bad[inside][order], weight[inside][order]
                pos, neg = np.cumsum(w * b), np.cumsum(w * ~b)
                gains = np.where(pos > 0, pos * (np.log2(np.maximum(pos, 1e-12) / (pos + neg)) - np.log2(p / (p + n))), 0)
                gains[:-1][v[:-1] == v[1:]] = 0  # equal values stay together
                k = int(gains.argmax())
                if gains[k] > gain:
                    # Half-way to the next value, so that new rows near the edge are judged fairly.
                    edge = (v[k] + v[k + 1]) / 2 if k + 1 < len(v) else v[k]
                    best, gain = Test(name, above, float(edge)), gains[k]
        if best is None:
            break
        rule.append(best)
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, weight: np.ndarray, max_rules: int = 12, max_tests: int = 4,
                min_precision: float = 0.9) -> list[list[Test]]:
    """An ordered list of rules for bad rows; a rule that is wrong too often on unseen rows ends it."""
    rules, left, unseen = [], np.ones(len(bad), bool), np.arange(len(bad)) % 3 == 0
    while len(rules) < max_rules and (bad & left & ~unseen).sum() >= 3:
        pick = left & ~unseen
        rule = _grow({k: v[pick] for k, v in x.items()}, bad[pick], weight[pick], max_tests)

        def worth(r: list[Test]) -> tuple[float, float]:
            hit = _covered(r, x) & left & unseen
            p, n = (weight * bad)[hit].sum(), (weight * ~bad)[hit].sum()
            return ((p - n) / (p + n) if p + n else -1.0), p
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule)[0] < 2 * min_precision - 1:
            break
        rules.append(rule)
        left &= ~_covered(rule, x)
    return rules


def fit_quality_rules(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample_per_label: int = SAMPLE_PER_LABEL) -> list[list[Test]]:
    """Learn from the counts of at most ``sample_per_label`` documents of each label."""
    sample, counts = labelled_sample(documents.select(id_col, text_col), labels, sample_per_label, label_col, id_col)
    rows = with_text_counts(sample, text_col).select("_label", *(F.expr(e).alias(k) for k, e in FEATURES.items())).orderBy(F.xxhash64(id_col), id_col).collect()
    if not rows:
        return []
    bad = np.array([r["_label"] == 0 for r in rows])
    share = {v: counts[v] / max((bad == (v == 0)).sum(), 1) for v in counts}
    weight = np.where(bad, share.get(0, 0), share.get(1, 0))
    return learn_rules({k: np.array([r[k] for r in rows], float) for k in FEATURES}, bad, weight)


def verdict(rules: list[list[Test]]) -> Column:
    """The rule list as an ordered conditional: the number of the first rule that applies, else null."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"when {' and '.join(t.sql() for t in rule)} then {k}" for k, rule in enumerate(rules, 1))
    return F.expr(f"case {cases} end")


def apply_quality_rules(documents: DataFrame, rules: list[list[Test]], text_col: str = "text") -> DataFrame:
    """All rows with their counts, ``base_failed``, ``rule`` (the learned rule that rejects it) and ``kept``.

    ``base_failed`` holds for texts of fewer than ten words and those of which more than a fifth
    is repeated windows; they are rejected whatever was learned, null and empty texts included.
    """
    counted = with_text_counts(documents, text_col).withColumn("rule", verdict(rules))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rule").isNull())
