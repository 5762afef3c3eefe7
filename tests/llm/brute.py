"""Plain Python statements of what the corpus operators return, one document at a time."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_words(text):
    return PLAIN.findall((text or "").translate(CAPITALS))


def token_rows(tokenizer, docs):
    """doc_id -> ids with the end id, in ascending doc_id order."""
    return {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for d, t in sorted(docs)}


def licenses(text):
    words, places, labels = plain_words(text), [], set()
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")):
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def contamination(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (names := windows.get(tuple(words[i:i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= names
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def text_counts(text):
    text = text or ""
    words = SPACED.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [s for s in text.split("\n") if SPACED.search(s)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def groups(docs, percent):
    """doc_id -> (shingles, smallest doc_id reachable), from all pairs."""
    sets = {}
    for doc, text in docs:
        words = SPACED.findall((text or "").translate(CAPITALS))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    holders = {}
    for doc, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(doc)
    shared = Counter((a, b) for held in holders.values() for i, a in enumerate(held) for b in held[i + 1:])
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {d: (len(own), find(d)) for d, own in sets.items()}


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())
