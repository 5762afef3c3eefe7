"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: A blank between white space (or before the end) can join its neighbours into one token.
_JOINED_BLANKS = re.compile(r"\s \s|\s \Z")
#: Leading Latin letters of a piece, when the piece ends or an ASCII character that is no letter follows.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\x00-\x40\x5B-\x60\x7B-\x7F]|\Z)")
#: Entries a worker keeps before it starts over; about 200 bytes each.
CACHE_ENTRIES = 700_000


def _byte_letters() -> dict[int, str]:
    """Byte-level models write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library and gives exactly its ids for the whole text.

    Texts are cut before blanks. Tokenizers that split words before merging always end a token
    there, unless the blank stands in a longer run of white space; such texts, and those that
    contain a special token's string, go to the library uncut. Each distinct piece is encoded
    once and then looked up, as natural text repeats its words. A table of pieces that has
    ``cache_entries`` entries is emptied, which bounds memory and changes no result.
    """

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self.at_start = _Pieces(self, "", cache_entries)
        self.after_blank = _Pieces(self, " ", cache_entries)

    def whole(self, text: str) -> bytes:
        """Ids from the library, without any lookup."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_form(self, text: str) -> str | None:
        """How the model sees a word that is one unit for the tokenizer, else None."""
        normalizer = self.tokenizer.normalizer
        units = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return units[0][0] if len(units) == 1 else None

    def is_uncut(self, text: str) -> bool:
        return _JOINED_BLANKS.search(text) is not None or any(s in text for s in self.special)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as unsigned 32-bit integers of this machine; a null text has none."""
        if not text:
            return b""
        if self.is_uncut(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.at_start[first] + b"".join(map(self.after_blank.__getitem__, rest))


class _Pieces(dict):
    """Ids by piece, filled on demand; ``lead`` stands before every piece."""

    def __init__(self, encoder: WordEncoder, lead: str, limit: int):
        super().__init__()
        self.encoder, self.lead, self.limit = encoder, lead, limit
        # Whether the model gets plain words as bytes with the lead, and in lower case.
        form = encoder.word_form(lead + "Ab")
        blank = encoder._letters[32] if lead else ""
        self.model_lead = {blank + "Ab": blank, blank + "ab": blank, "Ab": "", "ab": ""}.get(form)
        self.lower = form is not None and form.endswith("ab")

    def __missing__(self, piece: str, keep: bool = True) -> bytes:
        encoder, word = self.encoder, _LETTERS.match(piece)
        line, _, more = piece.partition("\n")
        if more and line and not line[-1].isspace() and not more[0].isspace():
            # a single line break is a unit (or nothing) of its own
            ids = self[line] + encoder.at_start["\n"] + encoder.at_start[more]
        elif word is None or self.model_lead is None:
            ids = encoder.whole(self.lead + piece)
        else:
            letters = word[0].lower() if self.lower else word[0]
            if not letters.isascii():
                letters = "".join(map(encoder._letters.__getitem__, letters.encode()))
            ids = array("I", [t.id for t in encoder.tokenizer.model.tokenize(self.model_lead + letters)]).tobytes()
            if word.end() < len(piece):
                ids += encoder.at_start[piece[word.end():]]
        if keep:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return WordEncoder(path)
