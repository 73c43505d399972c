"""Finds license names and notices in texts with ordered signature rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.llm.columns import each_bytes, words_of
from storehouse.llm.license_rules import Rule, rules


@cache
def _by_keyword() -> dict[bytes, list[Rule]]:
    found = defaultdict(list)
    for rule in rules():
        found[rule.keyword].append(rule)
    return dict(found)


def places(words: bytes, phrase: bytes) -> list[int]:
    """Where a phrase starts in a text of words. Both have a space on either side of each word."""
    found, at = [], words.find(phrase)
    while at >= 0:
        found.append(at)
        at = words.find(phrase, at + 1)
    return found


def detect(words: bytes, present: set[bytes]) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each match, in order of place.

    Only rules whose keyword is ``present`` are tried. A match that lies within
    another is left out whatever its label, so the fullest notice wins over the
    names it contains. Of rules that match the same words, the first one wins.
    """
    matches = sorted((m.start(m.lastindex or 0), -m.end(), rule.order, rule.label, i, rule)
                     for keyword in present for i, rule in enumerate(_by_keyword()[keyword])
                     for m in rule.pattern.finditer(words))
    kept, reached = [], 0
    for start, end, _, _, _, rule in matches:
        # What contains this match comes before it in this order.
        if -end > reached:
            kept.append((start, -end, rule))
            reached = -end
    return kept


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], text_col: str = "text") -> DataFrame:
    """Add the words, phrases and licenses found in each whole text.

    Words are runs of letters A to Z in either case, digits and non-ASCII
    characters. ``phrases`` maps lower-case phrases to labels; each place where
    a phrase's words follow each other counts. Adds ``n_words``, ``n_phrases``,
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase, in
    words from 0, else missing), ``phrase_labels``, ``labels`` (those and the
    rules' own), both sorted; ``licenses`` (each detection's label, first word,
    number of words and confidence) and ``license_score``, the best confidence,
    or 0. A missing text is an empty one.
    """
    wanted = [(f" {phrase} ".encode(), set(phrase.encode().split()), label) for phrase, label in phrases.items()]
    fields = {"n_words": "long", "n_phrases": "long", "first_word": "long", "last_word": "long",
              "phrase_labels": "array<string>", "labels": "array<string>",
              "licenses": "array<struct<label: string, first_word: long, n_words: long, confidence: double>>",
              "license_score": "double"}
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64())])
    types = [*[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.list_(detection), pa.float64()]

    def scan(text: bytes, keywords: frozenset[bytes]) -> tuple:
        split = words_of(text)
        present = keywords.intersection(split)
        if not present:
            return len(split), 0, None, None, [], [], [], 0.0
        words = b" " + b" ".join(split) + b" "
        found = [(at, label) for phrase, parts, label in wanted if present >= parts for at in places(words, phrase)]
        starts = [words.count(b" ", 0, at) for at in (min(found)[0], max(found)[0])] if found else [None, None]
        licenses, at, before = [], 0, 0
        for start, end, rule in detect(words, present & _by_keyword().keys()):
            before, at = before + words.count(b" ", at, start), start
            licenses.append({"label": rule.label, "first_word": before - 1, "n_words": words.count(b" ", start, end) + 1,
                             "confidence": rule.confidence})
        named = {label for _, label in found}
        return (len(split), len(found), *starts, sorted(named), sorted(named | {x["label"] for x in licenses}), licenses,
                max([0.0, *(x["confidence"] for x in licenses)]) or 0.5 * bool(found))

    @F.arrow_udf("struct<" + ", ".join(f"{name}: {kind}" for name, kind in fields.items()) + ">")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keywords = frozenset(_by_keyword()).union(*(parts for _, parts, _ in wanted))
        for texts in batches:
            rows = [scan(text, keywords) for text in each_bytes(texts)]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(fields))

    return docs.withColumn("__scan", scanned(F.col(text_col))).withColumns(
        {name: F.col(f"__scan.{name}") for name in fields}).drop("__scan")
