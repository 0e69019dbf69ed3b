"""Find licence notices and licence texts by conditional compression.

A document that speaks of a licence is read as one run of words, so that line breaks and
comment signs don't matter. Overlapping blocks of it are compressed once as they are and
once with each known wording as a raw zstandard dictionary. The wordings that save enough
are ranked by what they save. Each is then looked for word by word in the whole text, and
every place where it stands nearly whole is a notice, unless the licence's name, variant or
version differs. Of notices that share words the longest counts, then the one that saved
most. A null or empty text has no notice."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licences as notices name them, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
#: Wordings that stand for themselves.
WORDINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
}
for _kind, _short, _versions in (("General", "GPL", "23"), ("Lesser General", "LGPL", ("2.1", "3")), ("Affero General", "AGPL", "3")):
    for _version in _versions:
        _licence = f"{_short}-{_version}" if "." in _version else f"{_short}-{_version}.0"
        NAMES[_licence] = [f"GNU {_kind} Public License, version {_version}", f"GNU {_short} version {_version}"]
        WORDINGS[_licence] = [f"under the terms of the GNU {_kind} Public License as published by the Free Software Foundation, either version {_version} of the License"]
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_long} {_version}"]
for _licence, _names in NAMES.items():
    _names.append(_licence)
OPENINGS = ("Licensed under", "Licensed under the", "Released under", "Released under the", "SPDX-License-Identifier:")
#: A second licence named in the same sentence follows one of these.
JOINTS = ("and", "or")

BLOCK_WORDS, STEP_WORDS = 200, 100
#: Share of what a wording can save that makes it worth a comparison.
PLAUSIBLE = 0.25
#: Share of a wording's words that must be there, and words that may stand between them.
SAME_WORDS, EXTRA_WORDS = 0.9, 3
#: Words that tell one licence from another, and numbers that follow one of them. In a
#: longer text they decide only among its first words, where its title stands.
DECIDING = frozenset(
    "mit apache bsd clause gnu gpl lgpl agpl lesser library affero mozilla cc by sa nc nd attribution sharealike noncommercial noderivatives noderivs version v".split()
)
TITLE_WORDS = 40
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_NUMBER = re.compile(r"\d{1,2}(\.\d+)*")


def plain_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def decides(words: list[str], k: int) -> bool:
    return words[k] in DECIDING or bool(_NUMBER.fullmatch(words[k])) and k > 0 and (words[k - 1] in DECIDING or words[k - 1] == "license")


class Notice(NamedTuple):
    place: int
    licence: str
    bytes_saved: int
    same_words: float
    differences: list[str]


class Match(NamedTuple):
    wording: Wording
    found: list[int]  # numbers of the text's words
    share: float
    differences: list[str]


class Wording:
    def __init__(self, licence: str, text: str, joined: bool = False) -> None:
        self.licence, self.joined = licence, joined
        self.words = [plain_word(w) for w in _WORD.findall(text)]
        short = len(self.words) <= TITLE_WORDS
        self.needed = {w for k, w in enumerate(self.words) if short and decides(self.words, k)}
        raw = " ".join(self.words).encode()
        self.signs = self._signs()
        self.with_it = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.own = len(zstandard.compress(raw, 3)) - len(self.with_it.compress(raw))
        self.places: dict[str, int] = {}
        for k, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << k

    def _signs(self) -> set[str]:
        """Words of which a text with this wording has at least one: one more than may be
        missing. A joined wording follows another notice, and whole licence texts speak of
        a licence."""
        if self.joined:
            return set()
        if len(self.words) > TITLE_WORDS:
            return {"license"}
        return set(sorted(set(self.words), key=len)[-int(len(self.words) * (1 - SAME_WORDS) + 1e-9) - 1 :])

    def near_ends(self, words: list[str], limit: int) -> list[tuple[int, int]]:
        """(edits, end) wherever at most ``limit`` word edits lead to the wording, by
        bit-parallel approximate matching."""
        size = len(self.words)
        every, last = (1 << size) - 1, 1 << size - 1
        up, down, edits, ends = every, 0, size, []
        for k, word in enumerate(words):
            here = self.places.get(word, 0)
            vertical = here | down
            level = (((here & up) + up) ^ up) | here
            more, less = down | (every & ~(level | up)), up & level
            edits += bool(more & last) - bool(less & last)
            more, less = more << 1 & every, less << 1 & every
            up, down = less | (every & ~(vertical | more)), more & vertical
            if edits <= limit:
                ends.append((edits, k + 1))
        return ends

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Every place where the wording stands nearly whole; places may overlap."""
        size = len(self.words)
        missing = int(size * (1 - SAME_WORDS) + 1e-9)
        extra = max(EXTRA_WORDS, missing)
        tried: set[int] = set()
        apart = max(size // 4, 1)
        for _, end in sorted(self.near_ends(words, missing + extra)):
            if not tried.isdisjoint(range(end - apart + 1, end + apart)):
                continue
            tried.add(end)
            low = max(end - size - extra, 0)
            if not self.needed.issubset(words[low:end]):
                continue
            same = [m for m in SequenceMatcher(None, self.words, words[low:end], autojunk=False).get_matching_blocks() if m.size]
            inside = [low + k for m in same for k in range(m.b, m.b + m.size)]
            if size - len(inside) > missing or inside[-1] + 1 - inside[0] - len(inside) > extra:
                continue
            known, found = {k for m in same for k in range(m.a, m.a + m.size)}, set(inside)
            lacks = [k for k in range(size) if k not in known]
            adds = [k for k in range(inside[0], inside[-1]) if k not in found]
            if size <= TITLE_WORDS and any(decides(self.words, k) for k in lacks) or any(decides(words, k) for k in adds if k < inside[0] + TITLE_WORDS):
                continue
            yield Match(self, inside, len(inside) / size, [f"-{self.words[k]}" for k in lacks] + [f"+{words[k]}" for k in adds])


class Wordings:
    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [Wording(licence, f"{opening} {name}", opening in JOINTS) for licence, names in NAMES.items() for name in names for opening in OPENINGS + JOINTS]
        self.known += [Wording(licence, text) for licence, texts in WORDINGS.items() for text in texts]
        texts = resources.files(__package__).joinpath("licence_texts").iterdir()
        self.known += [Wording(text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in texts if text.name.endswith(".txt")]

    def plausible(self, words: list[str]) -> list[Wording]:
        """Wordings that save enough in any block, those that save most first."""
        there = set(words)
        left = [w for w in self.known if w.needed <= there and len(words) >= SAME_WORDS * len(w.words)]
        chosen: list[tuple[float, Wording]] = []
        for start in range(0, max(len(words) - STEP_WORDS, 1), STEP_WORDS):
            block = " ".join(words[start : start + BLOCK_WORDS]).encode()
            size = len(self.plain.compress(block))
            saved = [(size - len(w.with_it.compress(block))) / max(min(w.own, size), 1) for w in left]
            chosen += [(share, w) for w, share in zip(left, saved) if share >= PLAUSIBLE]
            left = [w for w, share in zip(left, saved) if share < PLAUSIBLE]
        return [w for _, w in sorted(chosen, key=lambda c: -c[0])]

    def signs(self) -> str:
        """A regular expression that every text with a known wording matches."""
        words = sorted({sign for wording in self.known for sign in wording.signs})
        spelled = "|".join(re.escape(w).replace("license", "licen[cs]e") for w in words)
        return f"(?i)(?<![a-z0-9])({spelled})(?![a-z0-9])"

    def notices(self, text: str) -> list[Notice]:
        """All notices of a text, in order."""
        spans = list(_WORD.finditer(text))
        words = [plain_word(m[0]) for m in spans]
        matches = [m for wording in self.plausible(words) for m in wording.matches(words)]
        matches.sort(key=lambda m: (m.wording.joined, m.found[0] if m.wording.joined else 0, -len(m.found), len(m.differences)))
        taken: set[int] = set()
        kept = []
        for match in matches:
            first = match.found[0]
            follows = not match.wording.joined or any(k in taken for k in range(first - EXTRA_WORDS, first))
            if follows and taken.isdisjoint(match.found):
                taken.update(match.found)
                raw = " ".join(words[first : match.found[-1] + 1]).encode()
                saved = len(self.plain.compress(raw)) - len(match.wording.with_it.compress(raw))
                kept.append(Notice(spans[first].start(), match.wording.licence, saved, match.share, match.differences))
        return sorted(kept)


def find_notices(documents: DataFrame) -> DataFrame:
    """One row per notice: doc_id, its place in the text, the licence, the bytes that the
    wording saves, the share of its words found, and the words that differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings = Wordings()
        for batch in batches:
            rows = [(doc, *notice) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for notice in wordings.notices(text)]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "licence", "bytes_saved", "same_words", "differences"])

    spoken = documents.where(F.col("text").rlike(Wordings().signs())).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return spoken.mapInArrow(run, "doc_id bigint, start bigint, licence string, bytes_saved bigint, same_words double, differences array<string>")
