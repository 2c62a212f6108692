"""Byte-pair vocabularies from tokenizer JSON files.

The file is read once on the driver and travels as text, so executors need not
see its path. Splitting a text into the pieces that merges stay within is left
to the file's own normaliser and splitting rules; merging is done here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from pathlib import Path

from tokenizers import Tokenizer


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(shifted)}


@dataclass
class Vocabulary:
    """Token ids, ranked merges and special tokens of one tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    suffix: str
    special: dict[str, int]
    rules: Tokenizer = field(repr=False)

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        content = json.loads(text)
        model = content["model"]
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        return cls(model["vocab"], merges, model.get("end_of_word_suffix") or "", special, Tokenizer.from_str(text))

    def pieces(self, part: str) -> Iterable[str | int]:
        """Pieces of a stretch of text in byte letters; a special token in it is its id."""
        if any(token in part for token in self.special):
            spans = re.split("(" + "|".join(map(re.escape, self.special)) + ")", part)
        else:
            spans = [part]
        for span in spans:
            if span in self.special:
                yield self.special[span]
            elif span:
                if self.rules.normalizer:
                    span = self.rules.normalizer.normalize_str(span)
                for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(span):
                    yield piece


def read_vocabulary(path: str) -> str:
    """The file's text, checked to be a byte-pair vocabulary whose merges build on earlier ones."""
    text = Path(path).read_text(encoding="utf-8")
    made: set[str] = set()
    later = {left + right for left, right in Vocabulary.parse(text).merges}
    for left, right in Vocabulary.parse(text).merges:
        if left + right in made or (left in later and left not in made) or (right in later and right not in made):
            raise ValueError(f"{path}: merges are not in training order")
        made.add(left + right)
    return text
