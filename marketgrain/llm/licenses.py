"""Finding licence notices with a positional index of rare words, in built-in expressions only.

One pass counts in how many documents each word of the templates occurs. Every template is then indexed under the key
word with the highest IDF, which any match must contain, so looking up only those words loses nothing. Where one
occurs, the template's other postings are intersected with the text at their relative positions, and its key phrases
are verified word for word. The index grows with the templates alone, and no document is shuffled.

Words are runs of anything but ASCII punctuation, white space and control characters, in lower case.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.arrays import let
from marketgrain.llm.license_notices import NOTICES, LicenseTemplate
from marketgrain.llm.rows import nest_row, unnest_row, text_or_empty

# Java tests a class of single characters by one table lookup, several times faster than a union of ranges.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# By anchor word. Offsets count words from the anchor, and the weights of a template's postings add up to 1.
_INDEX_TYPE = """map<string, array<struct<
    template: int, label: string, first: int, last: int,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>,
    postings: array<struct<offset: int, word: string, weight: double>>>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICES,
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Append ``n_words`` and the ``licenses`` found in each whole text, by position and then by template.

    A finding has the words it spans, from ``start`` up to ``end``, the ``template``'s number, its ``label``, and as
    ``score`` the IDF-weighted share of its words that lie within ``slack`` words of their place. Findings may overlap,
    and every occurrence is one. A null or empty text has no words and no findings. Repeated rows are scanned alike.
    Other columns are passed on unless they are named like a result, and an empty table stays empty.
    """
    parsed = [_parse_template(template) for template in templates]
    if not parsed:
        raise ValueError("There must be at least one template")
    idf = _compute_idf(
        documents, sorted({word for words, _ in parsed for word in words})
    )
    index: dict[str, list[dict]] = {}
    for number, (words, phrases) in enumerate(parsed):
        anchor = max(
            (at for phrase in phrases for at in phrase), key=lambda at: idf[words[at]]
        )
        entry = {
            "template": number,
            "label": templates[number].label,
            **_postings(words, phrases, anchor, idf, slack),
        }
        index.setdefault(words[anchor], []).append(entry)

    scanned = nest_row(documents, words=_tokenize_text())
    return unnest_row(
        scanned,
        n_words=F.size("words"),
        licenses=_match_templates(F.col("words"), index, min_score, slack),
    )


def _tokenize_text() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), _SEPARATORS), "")


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """A template's words, and the positions of each key phrase."""
    words: list[str] = []
    phrases = []
    for number, part in enumerate(re.split(r"[\[\]]", template.text.lower())):
        found = [word for word in re.split(_SEPARATORS, part) if word]
        if number % 2 and found:
            phrases.append(range(len(words), len(words) + len(found)))
        words += found
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no key phrase in square brackets"
        )
    return words, phrases


def _compute_idf(documents: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    present = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    )
    holding = dict(
        documents.select(F.explode(present).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    total = documents.count()
    return {
        word: math.log1p((1 + total) / (1 + holding.get(word, 0)))
        for word in vocabulary
    }


def _postings(
    words: list[str],
    phrases: list[range],
    anchor: int,
    idf: Mapping[str, float],
    slack: int,
) -> dict:
    total = sum(idf[word] for word in words)
    return {
        "first": -anchor,
        "last": len(words) - 1 - anchor,
        "phrases": [
            {
                "offset": at.start - anchor,
                "slack": 0 if anchor in at else slack,
                "words": words[at.start : at.stop],
            }
            for at in phrases
        ],
        "postings": [
            {"offset": at - anchor, "word": word, "weight": idf[word] / total}
            for at, word in enumerate(words)
        ],
    }


def _match_templates(
    words: Column, index: Mapping[str, list[dict]], min_score: float, slack: int
) -> Column:
    entries = F.from_json(F.lit(json.dumps(index)), _INDEX_TYPE)

    def between(start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        return F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

    def has_phrase(anchor: Column, phrase: Column) -> Column:
        place = anchor + phrase["offset"]
        wanted = phrase["words"]
        starts = F.sequence(place - phrase["slack"], place + phrase["slack"])
        return F.exists(
            starts, lambda start: between(start, start + F.size(wanted)) == wanted
        )

    def weight_found(anchor: Column, posting: Column) -> Column:
        place = anchor + posting["offset"]
        is_there = F.array_contains(
            between(place - slack, place + slack + 1), posting["word"]
        )
        return F.when(is_there, posting["weight"]).otherwise(0.0)

    def finding(anchor: Column, entry: Column) -> Column:
        score = F.aggregate(
            entry["postings"],
            F.lit(0.0),
            lambda total, posting: total + weight_found(anchor, posting),
        )
        found = F.struct(
            F.greatest(anchor + entry["first"], F.lit(0)).alias("start"),
            entry["template"].alias("template"),
            F.least(anchor + entry["last"] + 1, F.size(words)).alias("end"),
            entry["label"].alias("label"),
            F.round(score, 9).alias("score"),
        )
        return F.when(
            F.forall(entry["phrases"], lambda phrase: has_phrase(anchor, phrase)), found
        )

    def at_anchor(anchor: Column) -> Column:
        return F.transform(entries[words[anchor]], lambda entry: finding(anchor, entry))

    anchors = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(list(index)), at))
    )
    candidates = let(anchors, lambda places: F.flatten(F.transform(places, at_anchor)))
    return F.sort_array(
        F.filter(candidates, lambda candidate: candidate["score"] >= min_score)
    )
