"""Fill-in-the-middle texts, piece ids and whitened vectors, each against a plain version."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyloom.llm import fill_middle, pieces, queries, whitening
from skyloom.llm.symmetric_eigen import leading_eigenvectors

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Made up for the tests: parts that join, repeat and break words and characters in every way.
PARTS = ["the", "The", " ", "  ", " " * 40, "\n", "\t", "é", "日本語", "▁", "x" * 30, "the" * 20, "<s>", "<0x0A>", "🙂", "\0", "a",
         "ing", "1234", "ﬁ", "…", "ab" * 9, "=" * 9, "\x85", " "]


def _mixed(seed, count=200, longest=12):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, longest))) for _ in range(count)]


def _plain_rearranged(key, text):
    """The rule, token by token."""
    text = text or ""
    tokens, digest = TOKEN.findall(text), hashlib.sha256(f"42:{key}".encode()).hexdigest()
    a, b, form, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or form % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in (a, b))
    prefix, middle, suffix = ("".join(tokens[x:y]) for x, y in ((0, low), (low, high), (high, None)))
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_the_rule_token_by_token(spark, documents):
    marked = [(900 + k, f"one two <{m}> three") for k, m in enumerate("PSMQ" * 5)]
    more = spark.createDataFrame(marked + [(1000 + k, x * 40) for k, x in enumerate(_mixed(4))], "doc_id long, text string")
    docs = documents.select("doc_id", "text").where("doc_id is not null").unionByName(more).withColumn("form", F.lit("clashes"))
    rows = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    got = sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows)
    want = sorted((r.doc_id, *_plain_rearranged(r.doc_id, r.text)) for r in docs.collect())
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in want]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id, r.back) for r in rows) == texts


def test_rearranging_takes_null_keys_and_empty_tables(spark, documents):
    assert fill_middle.fill_in_middle(documents).count() == documents.count()
    assert fill_middle.fill_in_middle(documents.limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_the_same(documents):
    draw = random.Random(8)
    passage = bytes(draw.choices(b"abcdefgh ", k=40_000))
    cut = lambda before: {before_end - len(before) for before_end in fill_middle.chunk_ends(before + passage)}
    one, other = cut(b""), cut(b"some other start " * 99)
    assert len(one) > 10 and {x for x in one if x > 100} == {x for x in other if x > 100}


def test_cuts_hold_in_texts_longer_than_a_block():
    data = ("añb  cd\n" * 300_000).encode()
    text = fill_middle.CountedText(data)
    assert text.n_tokens == 600_001
    assert text.cut(600_000) == (len(data) - 1, 300_000 * 8 - 1)
    assert text.cut(400_001) == (200_000 * 9 + 4, 200_000 * 8 + 3)


@pytest.fixture(scope="module")
def models():
    return pieces.PieceEncoder(pieces.model_path()), SentencePieceProcessor(model_file=pieces.model_path())


def test_piece_ids_and_texts_are_those_of_the_library(models):
    encoder, library = models
    texts = _mixed(5, 900) + [" " * 5001 + "a", "x" * 50_000, "the" * 9000, "日本" * 3000, "word " * 30_000, "", "a", " "]
    for _ in range(2):  # the second time from memory
        ids, borders = encoder.encode(pa.array(texts))
        want = library.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == want
        assert pieces.decode(encoder.vocabulary, ids, borders) == library.decode(want)


def test_any_ids_decode_as_in_the_library(models):
    encoder, library = models
    draw = random.Random(6)
    runs = [[draw.choice([draw.randrange(32_000), draw.randrange(262), 28705, 259]) for _ in range(draw.randint(0, 8))]
            for _ in range(1500)]
    borders = np.cumsum([0, *map(len, runs)])
    ids = np.array([x for run in runs for x in run], np.int64)
    assert pieces.decode(encoder.vocabulary, ids, borders) == [library.decode(run) for run in runs]


def test_piece_columns_hold_odd_rows(spark, documents, models):
    docs = documents.withColumn("ids", F.lit("clashes"))
    path = pieces.model_path()
    rows = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    want = sorted((str(r.doc_id), models[1].encode(r.text or ""), r.text or "") for r in docs.collect())
    assert sorted((str(r.doc_id), r.ids, r.text) for r in rows) == want
    none = spark.createDataFrame([(1, None), (None, [])], "doc_id long, ids array<int>")
    assert {r.text for r in pieces.decode_ids(none, path).collect()} == {""}
    assert pieces.decode_ids(pieces.encode_texts(docs.limit(0), path), path).count() == 0


def test_eigenvectors_match_a_general_solver():
    draw = np.random.default_rng(3)
    shapes = [draw.normal(size=(40, 40)), draw.normal(size=(9, 3)), np.eye(6), np.ones((1, 3)), np.diag([2.0, 2, 1, 1, 0])]
    for root in shapes:
        matrix = root @ root.T
        count = min(16, len(matrix))
        values, vectors = leading_eigenvectors(matrix, count)
        np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def _vectors(count, width, seed=7):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(count, width)) * np.linspace(0.2, 2, width)).astype(np.float32)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    good = _vectors(200, 6)
    rows = [(k, v.tolist(), "clashes") for k, v in enumerate(good)] + [(k, good[0].tolist(), "copy") for k in (500, 501, 501)]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1e30] * 6, [1.0, 2.0]]
    rows += [(900 + k, v, None) for k, v in enumerate(odd)] + [(None, good[1].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    found = whitening.whiten(table, components=4).collect()

    cells = lambda v: np.floor(64 * np.asarray(v, float)).astype(np.int64) + 1_000_000
    fit = np.unique([cells(v) for v in good], axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    kept = [(i, v) for i, v, _ in rows if i is None or i < 900]
    assert len(found) == 4 * len(kept)
    assert {r.n for r in found} == {n} and all(r.identity_error < 1e-9 for r in found)
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component}
        sign = None
        for vec_id, vector in kept:
            row, x = own[vec_id], cells(vector)
            want = float((x - total / n) @ vectors[:, -component] / np.sqrt(values[-component]))
            sign = sign or np.sign(want * row.whitened)
            assert row.whitened == pytest.approx(sign * want, abs=1e-9)
            assert row.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x, total))
            assert row.explained == pytest.approx(values[-component] / values.sum())


def test_whitening_leaves_out_components_without_variance(spark):
    line = [(k, [k / 8.0, k / 4.0, 1.0]) for k in range(9)]
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(table(line)).collect()} == {1}
    assert whitening.whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(table([])).count() == 0


def test_sums_of_squares_beyond_64_bits_are_null():
    assert whitening._square_sums(np.array([[3, 4], [1 << 32, 0]])).to_pylist() == [25, None]


def test_queries_give_digests_of_whole_tables(spark, tmp_path, documents, models):
    docs = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rearranged = queries.rearrange_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.restored_sha256 for r in rearranged} == {k: digest(x) for k, x in texts.items()}
    assert {r.doc_id: r.output_sha256 for r in rearranged} == {k: digest(_plain_rearranged(k, x)[4]) for k, x in texts.items()}
    coded = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.piece_ids_of_documents(spark, str(tmp_path)).collect()}
    ids = {k: models[1].encode(x) for k, x in texts.items()}
    assert coded == {k: (len(ids[k]), digest(",".join(map(str, ids[k]))), digest(texts[k])) for k in texts}
