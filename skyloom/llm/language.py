"""Identify languages by comparing ranked n-gram profiles."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .wordscan import give_back_memory

#: N-grams kept per language and compared per text, most frequent first.
PROFILE = 400
UNKNOWN = "und"
_LONGEST = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters with their counts, each packed into an integer of 21 bits a character.

    Texts are lower-cased; everything between letters is one border, which is
    part of n-grams but none by itself.  No letter: no n-grams.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes[~_letters()[codes]] = 0
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:] | 1 << 63 - _LONGEST
    triples = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes > 0], pairs, triples[codes[1:-1] > 0]]), return_counts=True)


def top_ngrams(text: str) -> np.ndarray:
    """The text's ``PROFILE`` most frequent n-grams, most frequent first; ties by code."""
    grams, counts = ngrams(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(labelled: DataFrame, per_language: int = 2000) -> dict[str, list[int]]:
    """Ranked n-grams of each ``lang`` from ``text``; rows without either teach nothing.

    About ``per_language`` different texts of each language are read, chosen by
    a hash of the text; copies count once.  Their n-grams are counted by Spark; only the profiles, of bounded
    size, come back.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).dropDuplicates(["lang", "text"])

    def count(batches):
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                found = [ngrams(texts[k]) for k in np.flatnonzero(langs == lang)]
                grams, back = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(back, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                                                  pa.array(total)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Matcher:
    """Distances of a text's ranked n-grams to every profile."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique([g for lang in self.langs for g in profiles[lang]]).astype(np.int64)
        #: Rank of each gram in each language; PROFILE where it has none.
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), PROFILE)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 to 1: how much nearer it is than a text sharing nothing."""
        top = top_ngrams(text or "")
        if not len(top) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        places = np.abs(ranks - np.arange(len(top))[:, None])
        places[ranks == PROFILE] = PROFILE
        distance = places.sum(0) / (PROFILE * len(top))
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best])


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], *kept: Column | str) -> DataFrame:
    """The ``kept`` columns with ``lang_pred`` and ``score`` of each whole ``text``.

    A null text or one without letters is ``und`` with score 0.  Equal distances
    go to the language that sorts first.
    """
    rows = docs.select(*kept)
    names = rows.columns
    at = names.index("text") if "text" in names else len(names)
    if at == len(names):
        rows = docs.select(*kept, F.col("text").alias("_text"))

    def identify(batches):
        matcher = Matcher(profiles)
        for batch in batches:
            found = [matcher.identify(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                [*names, "lang_pred", "score"])
            give_back_memory()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(names)])
    return rows.mapInArrow(identify, f"{schema}, lang_pred string, score double")


def learn_least_scores(docs: DataFrame, labels: DataFrame, profiles: dict[str, list[int]], most_rows: int = 20_000) -> dict[str, float]:
    """The score below which a text is not taken to be in a language, for each language with good documents.

    It is half the median score of documents that ``labels`` (``doc_id,
    quality``) calls good, but no more than 999 in 1000 of them reach.  About
    ``most_rows`` labels are used, chosen by a hash of their id.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    share = min(1.0, most_rows / max(good.count(), 1))
    good = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id")
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(good), "doc_id")
    scored = identify_languages(rows, profiles, "lang").where("lang = lang_pred")
    reached = scored.groupBy("lang").agg(F.percentile_approx("score", [0.001, 0.5]).alias("score"))
    return {r["lang"]: min(r["score"][0], r["score"][1] / 2) for r in reached.collect()}


def is_told(least: dict[str, float]) -> Column:
    """Whether ``score`` is above 0 and reaches the least score of ``lang_pred``."""
    enough = F.lit(0.0)
    if least:
        limits = F.create_map(*[F.lit(x) for pair in sorted(least.items()) for x in pair])
        enough = F.coalesce(F.element_at(limits, F.col("lang_pred")), enough)
    return (F.col("score") > 0) & (F.col("score") >= enough)
