"""Text statistics, and decision lists over them learned by sequential covering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordscan import Words, mix, text_slices

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper", "n_digits", "n_marks", "n_same_next")
WINDOW = 5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in it."""
    windows, first = words.windows(hashes, WINDOW)
    own = mix(windows ^ (words.text_of_word()[first].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    change[first[again]] += 1
    change[first[again] + WINDOW] -= 1
    return words.per_text_words(np.cumsum(change)[:-1] > 0)


def text_statistics(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """The ``kept`` columns and ``STATISTICS`` (all long) of each whole ``text``; null has none of anything.

    ``n_words`` words and ``word_chars`` code points in them; ``n_symbols``
    characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an
    earlier line; ``n_repeat_words`` words in five-word windows found twice or
    more; ASCII capitals, digits and punctuation; words equal to the one before.
    """
    rows = docs.select(*kept)
    names = rows.columns
    at = names.index("text") if "text" in names else len(names)
    if at == len(names):
        rows = docs.select(*kept, F.col("text").alias("_text"))

    def measure(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(at)):
                words = Words(texts)
                hashes, data = words.hashes(), words.data
                same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
                same[words.first[:-1][words.first[:-1] < len(hashes)]] = False
                found = [np.diff(words.first), words.per_text(words.inside & ((data & 0xC0) != 0x80)),
                         words.per_text(_SYMBOLS[data]),
                         np.array([_duplicate_lines(t.as_py()) for t in texts], np.int64),
                         _repeated_words(words, hashes), words.per_text(_UPPER[data]), words.per_text(_DIGITS[data]),
                         words.per_text(_MARKS[data]), words.per_text_words(same)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(texts)) for c in batch.columns[:len(names)]), *(pa.array(x, pa.int64()) for x in found)],
                    [*names, *STATISTICS])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(names)]]
    return rows.mapInArrow(measure, ", ".join([*schema, *(f"{x} long" for x in STATISTICS)]))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


#: Shares that rules test, each a statistic over the number of characters or words.
FEATURES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_upper", "word_chars"),
            "digits": ("n_digits", "word_chars"), "marks": ("n_marks", "word_chars"),
            "word_length": ("word_chars", "n_words"), "repeated": ("n_repeat_words", "n_words"),
            "same_next": ("n_same_next", "n_words"), "duplicate_lines": ("n_dup_lines", "n_words"),
            "words": ("n_words", None)}


@dataclass(frozen=True)
class Test:
    """One threshold: the feature is at least, or below, a value."""

    feature: str
    at_least: bool
    value: float

    def column(self) -> Column:
        part, whole = FEATURES[self.feature]
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1)) if whole else F.col(part)
        return value >= self.value if self.at_least else value < self.value

    def holds(self, features: pd.DataFrame) -> np.ndarray:
        value = features[self.feature].to_numpy()
        return value >= self.value if self.at_least else value < self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value:.6g}"


Rule = tuple[Test, ...]


def features(statistics: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({name: statistics[part] / np.maximum(statistics[whole], 1) if whole else statistics[part]
                         for name, (part, whole) in FEATURES.items()}).astype(float)


def _holds(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([t.holds(x) for t in rule]) if rule else np.ones(len(x), bool)


def _grow(x: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the highest information gain until only bad rows are left."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < longest and (~bad[inside]).any():
        hits, total = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for name in x.columns:
            value = x[name].to_numpy()[inside]
            order = np.argsort(value, kind="stable")
            value, flags = value[order], bad[inside][order]
            cuts = np.flatnonzero(value[1:] > value[:-1]) + 1
            below = np.cumsum(flags)[cuts - 1]
            for at_least, p, n in ((False, below, cuts), (True, hits - below, total - cuts)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(p > 0, p * (np.log2(p / n) - np.log2(hits / total)), 0)
                if len(gains) and gains.max() > gain:
                    k = int(gains.argmax())
                    best, gain = Test(name, at_least, float((value[cuts[k]] + value[cuts[k] - 1]) / 2)), gains[k]
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(x)
    return rule


def _worth(rule: Rule, x: pd.DataFrame, bad: np.ndarray) -> float:
    inside = _holds(rule, x)
    return (bad[inside].sum() - (~bad[inside]).sum()) / max(inside.sum(), 1)


def learn_rules(statistics: pd.DataFrame, bad: np.ndarray, precision: float = 0.98, longest: int = 4,
                least_support: int = 3, seed: int = 0) -> list[Rule]:
    """Rules in order, each a conjunction of thresholds that picks bad rows.

    Two thirds of the rows not yet covered grow a rule and the rest prune its
    last thresholds.  Covering ends when a rule picks fewer than
    ``least_support`` bad rows or is right less often than ``precision`` on all
    rows left.
    """
    x, bad = features(statistics).reset_index(drop=True), np.asarray(bad, bool)
    draw, rules = np.random.default_rng(seed), []
    while bad.any():
        growing = draw.random(len(x)) < 2 / 3
        rule = _grow(x[growing], bad[growing], longest)
        if not rule:
            break
        held = x[~growing], bad[~growing]
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, *held))
        inside = _holds(rule, x)
        if bad[inside].sum() < least_support or bad[inside].mean() < precision:
            break
        rules.append(rule)
        x, bad = x[~inside].reset_index(drop=True), bad[~inside]
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, **settings) -> list[Rule]:
    """Learn rules from documents that ``labels`` (``doc_id, quality``) calls good (1) or bad (0).

    About ``most_rows`` labels, chosen by a hash of their id, and the statistics
    of their documents reach the driver.  Without labels there are no rules.
    """
    labels = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, most_rows / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = sample.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = text_statistics(rows, "doc_id", "quality").where(~base_failed()).orderBy("doc_id").toPandas()
    return learn_rules(known, (known["quality"] == 0).to_numpy(), **settings)


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, as one ordered conditional expression; null if none does."""
    verdict = F.lit(None).cast("int")
    for k in range(len(rules) - 1, -1, -1):
        test = rules[k][0].column()
        for more in rules[k][1:]:
            test = test & more.column()
        verdict = F.when(test, F.lit(k)).otherwise(verdict)
    return verdict
