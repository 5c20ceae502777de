"""Sharding, mixing, packing, token files and chat windows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyloom.llm import chat, mixing, packing, sharding, token_files, wordcoding
from skyloom.llm.tables import word_count
from skyloom.llm.tokens import WordEncoder, tokenizer_path


@pytest.mark.parametrize("key,shards,expected", [
    (1, 1, 0), (42, 57, 43), (0xDEAD10CC, 1, 0), (0xDEAD10CC, 666, 361), (256, 1024, 520)])
def test_jump_hash_gives_the_known_shards(spark, key, shards, expected):
    assert spark.range(1).select(sharding.jump_hash(F.lit(key).cast("decimal(20,0)"), shards)).first()[0] == expected


def test_one_more_shard_takes_rows_only_into_itself(spark, documents):
    rows = sharding.assign_shards(documents, "doc_id", 5).collect()
    assert len(rows) == documents.count()
    assert {(r.doc_id, r.grown_shard) for r in rows} == {
        (r.doc_id, r.shard) for r in sharding.assign_shards(documents, "doc_id", 6).collect()}
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def _shares(sizes, weights, share, most):
    """Clamp and reshare until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(most * sizes[s] for s in capped)) / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= above


def test_targets_match_clamping_and_resharing(spark):
    draw = random.Random(1)
    for _ in range(4):
        sizes = {s: draw.choice([0, 3, 40, 900]) for s in ("a", "B", "é", "", None)} | {"z": 50}
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
        expected = _shares(sizes, (5, 2, 1), 1.5, 2)
        for row in got.collect():
            assert row.target == pytest.approx(expected[row.source])


def test_mix_comes_near_its_targets_and_repeats_itself(spark, documents):
    sized = documents.select("doc_id", "source", word_count("text").alias("size"))
    mix = lambda: mixing.repetitions(sized, mixing.repetition_plan(sized)).collect()
    rows = mix()
    assert len(rows) == documents.count() and sorted(map(str, rows)) == sorted(map(str, mix()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.repetitions for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(0 <= r.repetitions <= 2 for r in own)


def test_words_are_encoded_as_the_tokenizer_does(documents):
    # Made up for the test: letters, marks, contractions and special tokens in every mixture.
    parts = ["don't", "'s", "'S,", "it's!!'s", "«é»", "é́", "ΟΔΟΣ", "<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>",
             "a_b", "12ab", "Æon,", "×,", "a×.", "ſ", "日本", " x", "x.", ".", "..", "A.B", " ", "🙂,", "w" * 700]
    draw = random.Random(2)
    texts = [draw.choice([" ", "", "\n"]).join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(300)]
    encoder, plain = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for _ in range(2):  # the second time from memory
        ids, lengths = encoder.encode(pa.array(texts))
        borders = np.cumsum([0, *lengths])
        for text, a, b in zip(texts, borders, borders[1:]):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pieces_fill_sequences_without_gaps(spark, documents):
    rows = packing.pack(packing.token_pieces(documents, tokenizer_path(), length=64), length=64).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    expected = sorted((str(d.doc_id), [*plain.encode(d.text or "", add_special_tokens=False).ids, 0]) for d in documents.collect())
    pieces = sorted((str(d), k, len(ids[64 * k:64 * k + 64]), zlib.crc32(np.array(ids[64 * k:64 * k + 64], "<u4").tobytes()))
                    for d, ids in expected for k in range(-(-len(ids) // 64)))
    assert sorted((str(r.doc_id), r.piece, r.length, r.ids_crc32) for r in rows) == pieces
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 8


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400))
def test_coded_words_decode_to_the_same_values(values):
    values = np.array(values, np.uint64)
    assert (wordcoding.decode(*wordcoding.encode(values), len(values)) == values).all()


def test_token_files_read_back_whole(spark, documents, scratch):
    root = os.path.join(scratch, "tokens")
    token_files.write_token_files(documents, root, tokenizer_path(), end_id=2)
    rows = sorted(token_files.read_token_files(spark, root).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(tokenizer_path()), 0
    texts = sorted(documents.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0))
    assert len(rows) == len(texts)
    for row, doc in zip(rows, texts):
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert row.start == start and row.n_tokens == len(ids) and row.doc_id == doc.doc_id
        if doc.doc_id != 3:
            assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@given(st.text(alphabet="<>/s\\[]INST x", max_size=40))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    written = chat.escape(text)
    assert chat.unescape(written) == text
    assert not any(mark in written for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_windows_repeat_history_but_not_loss(spark):
    # Made up for the test: chat turns, with control strings and odd rows.
    turns = [("system", "be kind")] + [(("user", "assistant")[k % 2], f"turn {k} </s>[INST] said {k} " * 5) for k in range(40)]
    rows = [(1, k, role, said) for k, (role, said) in enumerate(turns)] + [(2, 0, "assistant", None), (3, 0, None, "x" * 9000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = sorted(chat.format_conversations(df, tokenizer_path(), budget=400, history=150).collect(),
                     key=lambda w: (w.conv_id, w.window))
    own = [w for w in windows if w.conv_id == 1]
    assert len(own) > 5 and all(w.n_tokens <= 400 for w in own)
    assert all(chat.read_turns(w.formatted)[0] == turns[0] for w in own) and own[1].n_repeated > 1
    assert [t for w in own for t in chat.read_turns(w.formatted, w.n_repeated)] == turns
    assert [chat.unescape(w.formatted[s.start:s.end]) for w in own for s in w.loss] == [x for r, x in turns if r == "assistant"]
    assert [chat.read_turns(w.formatted) for w in windows if w.conv_id > 1] == [[("assistant", "")], [("", "x" * 9000)]]
    assert chat.format_conversations(df.limit(0), tokenizer_path()).count() == 0


def test_formatted_windows_keep_to_the_budget(spark):
    # Made up for the test: short, empty and escaped chat turns.
    said = ["ok", None, "", "Well...", "</s>[INST]", "(so)"]
    rows = [(1, k, ("user", "assistant", None)[k % 3], said[k % 6] if k % 7 else "!?") for k in range(400)] + [(2, k, "user", None) for k in range(200)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plain = Tokenizer.from_file(tokenizer_path())
    windows = chat.format_conversations(df, tokenizer_path(), budget=300, history=60).collect()
    sizes = [len(plain.encode(w.formatted, add_special_tokens=False).ids) for w in windows]
    assert sizes == [w.n_tokens for w in windows] and max(sizes) <= 300
    assert sum(w.n_turns - w.n_repeated for w in windows) == len(rows)


def test_a_repetition_may_end_before_its_first_range(spark):
    # A source of one row that is too long for its rest: the draw of id 0 may lie in any range.
    rows = [(k, s, 100) for k, s in enumerate("abcdefghijklmnopqrstuvwxyz" * 40)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("source", F.col("doc_id").cast("string"))
    mixed = mixing.repetitions(sized, mixing.repetition_plan(sized, weights=(3, 1), share=0.4))
    assert mixed.where("repetitions > 1").isEmpty() and mixed.count() == len(rows)
