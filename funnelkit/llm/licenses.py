"""License scan: ordered signature rules behind a keyword filter, with containment of detections resolved."""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame

from funnelkit.llm.license_rules import Rule, build_rules
from funnelkit.llm.texts import per_text

#: Phrases whose every place is counted, whatever the rules say: label and words.
PHRASES: dict[str, str] = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a blank.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_PHRASES = [(label, words.encode(), re.compile(f"(?<= ){words}(?= )".encode())) for label, words in PHRASES.items()]
_RULES: list[Rule] = build_rules()

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "detections string, score double"
)


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, str, float]]:
    """Matches (start, end, label, confidence) that no match of an earlier rule, or an equal longer one, contains."""
    cues: dict[tuple[bytes, ...], bool] = {}
    keys: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(rules):
        if rule.cues not in cues:
            cues[rule.cues] = any(cue in text for cue in rule.cues)
        if not cues[rule.cues]:
            continue
        if rule.keyword not in keys:
            keys[rule.keyword] = rule.keyword in text
        if keys[rule.keyword]:
            found += [(rule.priority, m.start() - m.end(), order, m.start(), m.end(), rule) for m in
                      rule.pattern.finditer(text)]
    kept: list[tuple[int, int, str, float]] = []
    longest = 0
    for _, _, _, start, end, rule in sorted(found, key=lambda x: x[:5]):
        # Only matches that start within the longest kept length before this one can contain it.
        nearby = kept[bisect_left(kept, (start - longest,)) : bisect_left(kept, (start + 1,))]
        if not any(end <= e for _, e, _, _ in nearby):
            insort(kept, (start, end, rule.label, rule.confidence))
            longest = max(longest, end - start)
    return kept


def scan(text: str | None) -> tuple:
    """One row of ``SCHEMA`` for a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    flat = b" " + b" ".join(words) + b" "
    places = [(m.start(), label) for label, plain, pattern in _PHRASES if plain in flat for m in pattern.finditer(flat)]
    found = detect(flat, _RULES)
    blanks = np.cumsum(np.frombuffer(flat, np.uint8) == 32) if places or found else []
    at = lambda byte: int(blanks[byte - 1]) - 1
    base = sorted({label for _, label in places})
    return (
        len(words),
        len(places),
        at(min(places)[0]) if places else None,
        at(max(places)[0]) if places else None,
        ",".join(base),
        ",".join(sorted({*base, *(label for _, _, label, _ in found)})),
        ",".join(f"{label}:{at(s)}:{at(e) + 1}" for s, e, label, _ in found),
        max([1.0 if places else 0.0, *(c for *_, c in found)]),
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """License statements of every document.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the smallest and largest
    word (from 0) at which one starts, ``labels`` adds what the rules find, ``detections`` lists the rules' findings
    as label:first word:end word, and ``score`` is the confidence of the surest finding (0 without one). A null text
    counts as empty; repeated rows give repeated results.
    """
    scanned = docs.select("doc_id", per_text(lambda texts: [scan(t) for t in texts], SCHEMA)("text").alias("found"))
    return scanned.select("doc_id", "found.*")
