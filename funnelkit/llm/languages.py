"""Language identification: script ranges narrow the candidates, then Viterbi labels spans of words.

A word's score in each language is the log-probability of its byte n-grams. The most likely sequence of languages
over a text's words pays a penalty for every switch, so a text in one language gets one span and a mixed text gets
one for each passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.texts import as_bytes, by_size, per_text

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
TABLE_BITS = 15
#: Characters scored at once: few enough for their arrays to stay in the processor's cache.
SCORED_AT_ONCE = 300_000
#: Log-odds that a passage must gain over the surrounding language before a switch pays.
SWITCH_PENALTY = 12.0
#: Training texts per language; all statistics of the model come from these whole texts.
TEXTS_PER_LANGUAGE = 1000

#: Scripts by their first and last code points; Latin is what no range holds.
SCRIPTS: list[tuple[str, int, int]] = [
    ("Greek", 0x0370, 0x03FF),
    ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x07BF),
    ("Indic", 0x0900, 0x0DFF),
    ("Thai", 0x0E00, 0x0EFF),
    ("Georgian", 0x10A0, 0x10FF),
    ("Hangul", 0x1100, 0x11FF),
    ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7A3),
]
SCRIPT_NAMES = ["Latin", *dict.fromkeys(name for name, _, _ in SCRIPTS)]

#: A-Z in lower case; every other ASCII character that is no letter becomes a blank.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)
SCHEMA = "lang_pred string, score double, spans string"


def _two_byte_scripts() -> np.ndarray:
    """Script number by a character's first two UTF-8 bytes (0 for Latin and for what starts no character)."""
    table = np.zeros(1 << 16, np.uint8)
    for name, first, last in SCRIPTS:
        for code in range(first, last + 1, 32):
            lead = chr(code).encode()
            table[lead[0] << 8 | lead[1]] = SCRIPT_NAMES.index(name)
    return table


_SCRIPT_OF = _two_byte_scripts()


@dataclass
class Words:
    """The words of some texts: bytes with one blank before each text, word starts, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray  # index of each text's first word, with the number of words at the end
    script: np.ndarray


def split_words(texts: list[str | None]) -> Words:
    raw, ends = as_bytes([f" {t or ''}" for t in texts])
    data = _LETTERS[raw]
    letter = data != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    pairs = data[:-1].astype(np.int64) << 8 | data[1:]
    script = np.append(_SCRIPT_OF[pairs], 0) if len(data) else np.zeros(0, np.uint8)
    by_word = np.maximum.reduceat(script, starts) if len(starts) else script[:0]
    return Words(data, starts, np.searchsorted(starts, ends), by_word)


def ngrams(words: Words, order: int) -> np.ndarray:
    """Table slots of the n-grams that begin at each byte; the last places, where none fits, repeat slot 0."""
    data = words.data.astype(np.uint32)
    value = np.full(len(data), order, np.uint32)
    for k in range(order):
        value *= np.uint32(0x01000193)
        value[: max(len(data) - k, 0)] ^= data[k:]
    value *= np.uint32(0x9E3779B1)
    return value >> np.uint32(32 - TABLE_BITS)


def inside(words: Words) -> np.ndarray:
    """Whether an n-gram that begins at a byte counts: in a word, or at the blank that opens it."""
    letter = words.data != 32
    letter[:-1] |= letter[1:]
    return letter


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # n-gram order, slot, language
    allowed: np.ndarray  # script, language: 0, or a penalty where the language hardly uses the script

    @classmethod
    def fit(cls, texts: dict[str, list[str]]) -> "LanguageModel":
        """Counts the n-grams and scripts of each language's texts."""
        languages = sorted(texts)
        counts = np.zeros((len(ORDERS), 1 << TABLE_BITS, len(languages)))
        scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
        for k, language in enumerate(languages):
            words = split_words(texts[language])
            scripts[:, k] = np.bincount(words.script, minlength=len(SCRIPT_NAMES))
            for o, order in enumerate(ORDERS):
                counts[o, :, k] = np.bincount(ngrams(words, order)[inside(words)], minlength=1 << TABLE_BITS)
        smooth = counts + 0.1
        log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        log_prob -= log_prob.mean(axis=2, keepdims=True)
        share = scripts / np.maximum(scripts.sum(axis=0, keepdims=True), 1)
        known = (share > 0.01).any(axis=1, keepdims=True)
        allowed = np.where(known & (share <= 0.01), -50.0, 0.0)
        return cls(languages, (log_prob / len(ORDERS)).astype(np.float32), allowed.astype(np.float32))

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word in every language; only differences between languages matter."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        at_byte = self.log_prob[0].take(ngrams(words, ORDERS[0]), axis=0)
        for o, order in enumerate(ORDERS[1:], 1):
            at_byte += self.log_prob[o].take(ngrams(words, order), axis=0)
        at_byte[~inside(words)] = 0
        # A word's sum runs from the blank that opens it to the blank that opens the next.
        total = np.add.reduceat(at_byte, words.starts - 1, axis=0)
        return total + self.allowed[words.script]

    def label(self, texts: list[str | None]) -> list[tuple[str, float, str]]:
        """Language, its share of the words weighted by certainty, and the spans of every text."""
        parts, first = [], [np.zeros(1, np.int64)]
        for group in by_size(texts, SCORED_AT_ONCE):
            words = split_words(group)
            parts.append(self.word_scores(words))
            first.append(words.first[1:] + first[-1][-1])
        scores, first = np.concatenate(parts), np.concatenate(first)
        path = viterbi(scores, first, SWITCH_PENALTY)
        found = []
        for k, text in enumerate(texts):
            lo, hi = first[k], first[k + 1]
            if lo == hi or not any(map(str.isalpha, text or "")):
                found.append((UNDETERMINED, 0.0, ""))
                continue
            own = path[lo:hi]
            counts = np.bincount(own, minlength=len(self.languages))
            best = int(counts.argmax())
            gain = scores[lo:hi].sum(axis=0, dtype=float)
            sure = 1 / np.exp(np.minimum(gain - gain[best], 50)).sum()
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), hi - lo]
            spans = ",".join(f"{self.languages[own[a]]}:{a}:{b}" for a, b in zip(cuts, cuts[1:]))
            found.append((self.languages[best], float(min(1.0, counts[best] / (hi - lo) * max(sure, 0.5))), spans))
        return found


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word: the path of highest total score, less ``penalty`` per switch, for each text.

    All texts advance together, one word a step; the longest come first, so those still going are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    going = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
    path = np.zeros(len(scores), np.uint8 if scores.shape[1] < 256 else np.int32)
    stayed = np.zeros(scores.shape, bool)
    before = np.zeros(len(scores), path.dtype)  # the language to come from after a switch
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    for step, n in enumerate(going):
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        stayed[at], before[at] = now >= switched, best
        total[:n] = np.maximum(now, switched) + scores[at]
    last = total.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        n = going[step]
        at = starts[:n] + step
        path[at] = last[:n]
        last[:n] = np.where(stayed[at, last[:n]], last[:n], before[at])
    return path


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Fits a model on ``texts_per_language`` whole texts of each language in ``docs`` (text, lang), or all if fewer.

    Rows without a language or text are not used, and equal texts of a language count once. Texts are chosen by a hash,
    so a rerun learns the same model. If no row is labelled, every text is undetermined.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text", F.lit(seed)).alias("key"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = labelled.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= texts_per_language)
    # A bounded number of keys for each language.
    picked = labelled.join(F.broadcast(chosen.drop("place")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.toLocalIterator(), key=lambda r: (r["lang"], r["key"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    if not texts:
        return LanguageModel([UNDETERMINED], np.zeros((len(ORDERS), 1 << TABLE_BITS, 1), np.float32),
                             np.zeros((len(SCRIPT_NAMES), 1), np.float32))
    return LanguageModel.fit(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``spans`` (language:first word:end word) to the given documents.

    The label is ``und`` with score 0 for a text that is null or has no letter. All input columns but ones with these
    three names are kept.
    """
    label = per_text(model.label, SCHEMA, 32_000_000)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "spans", "found")]
    return docs.select(*kept, label("text").alias("found")).select(*kept, "found.*")
