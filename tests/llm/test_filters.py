"""Similarity joins, language identification, quality rules, page texts and the pipeline."""

import collections
import itertools
import random
import re

import corpus_pipeline
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from skyloom.llm import components, embedding_dedup, html_text, jaccard_join, language, quality_rules
from skyloom.llm.set_trie import SimilarSets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _groups(count, linked):
    """The smallest index that links reach from each of ``count`` items."""
    near, out = [[j for j in range(count) if linked(i, j)] for i in range(count)], list(range(count))
    for one in range(count):
        if out[one] == one:
            todo = [one]
            while todo:
                for other in near[todo.pop()]:
                    if out[other] > one:
                        out[other] = one
                        todo.append(other)
    return out


def test_components_match_a_search(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(90), draw.randrange(90)) for _ in range(60)] + [(100, k) for k in range(101, 160)] + [(200 + k, 201 + k) for k in range(30)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    expected = _groups(240, lambda i, j: (i, j) in pairs)
    assert found == {k: expected[k] for k in {x for a, b in edges if a != b for x in (a, b)}}


def test_trie_groups_match_all_pairs():
    draw = random.Random(4)
    for _ in range(60):
        bases = [set(draw.sample(range(60), draw.randint(1, 30))) for _ in range(4)]
        sets = [(draw.choice(bases) ^ {draw.randrange(70) for _ in range(draw.randint(0, 4))}) or {1} for _ in range(30)]
        found = SimilarSets(85).group([np.array(sorted(s)) for s in sets], [len(s) for s in sets])
        assert found == _groups(30, lambda i, j: 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))


def _shingles(text, width=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("tree_sets", [2000, 5])
def test_text_groups_match_all_pairs(spark, documents, monkeypatch, tree_sets):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", tree_sets)
    draw, base = random.Random(5), [f"w{k}" for k in range(80)]
    rows = [(500 + k, " ".join(base[:n] + ["new"] * (k % 2) + base[n:])) for k, n in enumerate(draw.choices(range(80), k=25))]
    rows += [(600, "Two words"), (601, "two\nWORDS"), (602, "two words more")]
    docs = documents.select("doc_id", "text").where("doc_id is not null and doc_id <> 3").union(spark.createDataFrame(rows, "doc_id long, text string"))
    local = sorted(docs.collect(), key=lambda d: d.doc_id)
    sets = [_shingles(d.text) for d in local]
    groups = _groups(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    found = sorted(tuple(r) for r in jaccard_join.jaccard_components(docs).collect())
    assert found == [(d.doc_id, len(s), local[g].doc_id) for d, s, g in zip(local, sets, groups)]


def _count_in_buckets(slices, buckets, percent):
    """Rows sent to buckets, and the candidates found, for slices of named n-gram sets."""
    sent = pa.Table.from_batches([jaccard_join._slice_rows(sets, number << 32, buckets) for number, sets in enumerate(slices)])
    shared = pa.concat_tables([jaccard_join._shared_grams(sent.filter(pc.equal(sent["bucket"], k)), buckets)
                               for k in sorted(set(sent["bucket"].to_pylist()))])
    found = [jaccard_join._candidates(shared.filter(pc.equal(shared["part"], k)), percent).to_pylist()
             for k in sorted(set(shared["part"].to_pylist()))]
    return sent, [row for part in found for row in part]


@pytest.mark.parametrize("buckets", [1, 7, 500])
def test_shared_ngrams_match_a_plain_count(buckets):
    draw = np.random.default_rng(6)
    grams = draw.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2)
    slices = [{draw.bytes(16): np.unique(draw.choice(grams[:draw.integers(20, 300)], draw.integers(1, 40))) for _ in range(12)}
              for _ in range(5)]
    slices[4][next(iter(slices[0]))] = next(iter(slices[0].values()))  # a copy in another slice
    spread = collections.Counter(g for sets in slices for own in sets.values() for g in own.tolist())
    expected = []
    for sets in slices:
        for key, own in sets.items():
            counts = sorted(spread[g] for g in own.tolist() if spread[g] > 1)
            if 100 * len(counts) >= 90 * len(own):
                expected.append((key, len(own), counts))
    _, found = _count_in_buckets(slices, buckets, 90)
    assert 0 < len(expected) < 61
    assert sorted(expected) == sorted((r["_set"], r["size"], sorted(np.frombuffer(r["spread"], "<u4").tolist())) for r in found)


def test_what_buckets_receive_does_not_grow_with_their_number_or_with_common_ngrams():
    draw = np.random.default_rng(7)
    common = np.uint64(1 << 40)
    slices = [{draw.bytes(16): np.unique(np.append(draw.integers(0, 1 << 63, 50, dtype=np.uint64), common)) for _ in range(200)}
              for _ in range(3)]
    size = lambda sent: sum(pc.sum(pc.binary_length(sent[name])).as_py() or 0 for name in ("sent", "often", "listed", "members", "times"))
    few, found = _count_in_buckets(slices, 1, 0)
    many, _ = _count_in_buckets(slices, 2000, 0)
    assert size(few) == size(many) < 9 * 3 * 200 * 51
    assert [len(x) for x in few["sent"].drop_null().to_pylist()] == 3 * [8 * (200 * 50 + 1)]  # the common one once a slice
    assert {np.frombuffer(r["spread"], "<u4").tolist()[0] for r in found} == {600} and len(found) == 600


@pytest.mark.parametrize("block,per_pivot", [(2048, 4096), (7, 12)])
def test_vector_groups_match_all_pairs(spark, monkeypatch, block, per_pivot):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "PER_PIVOT", per_pivot)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 5))
    vectors = [(centres[k % 6] + draw.normal(size=5) * 0.3).tolist() for k in range(90)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(0, vectors[0], 0), (91, None, 0), (92, [0.0] * 5, 0), (93, [], 1),
                                                              (94, [float("nan")] * 5, 0), (95, vectors[0], None), (96, [None] * 5, 1), (97, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if v and None not in v and np.any(v) else None for _, v, _ in rows]

    def linked(i, j):
        return bool(i != j and rows[i][2] == rows[j][2] is not None and unit[i] is not None and unit[j] is not None
                    and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93)

    groups = _groups(len(rows), linked)
    expected = [(r[0], sum(linked(i, j) for j in range(len(rows))), rows[groups[i]][0]) for i, r in enumerate(rows)]
    found = embedding_dedup.near_duplicates(df).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_languages_are_told_apart(spark):
    # Made up for the test.
    lines = {"en": "the quick brown fox jumps over the lazy dog and thinks about the weather", "de": "der schnelle braune fuchs springt über den faulen hund und denkt an das wetter"}
    rows = [(lang, " ".join(random.Random(k).sample(line.split(), 8))) for lang, line in lines.items() for k in range(20)]
    profiles = language.learn_profiles(spark.createDataFrame(rows + [(None, "x"), ("en", None)], "lang string, text string"))
    odd = [("und", None), ("und", ""), ("und", "12 !!"), ("en", "THE dog, the fox"), ("de", "den Hund und das Wetter")]
    found = language.identify_languages(spark.createDataFrame(odd, "expected string, text string"), profiles, "expected").collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found)


def test_copies_of_a_text_teach_a_language_once(spark):
    # Made up for the test: few texts with many copies.
    texts = {"en": ["the cat sat", "a dog ran", "birds fly"], "de": ["die katze", "ein hund"], "fr": ["le chat"]}
    once = [(lang, text) for lang, own in texts.items() for text in own]
    often = [row for k, row in enumerate(once) for _ in range(20 + 50 * k)]
    learn = lambda rows: language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), per_language=3)
    assert learn(often) == learn(once) and set(learn(often)) == set(texts)


def test_the_language_stage_acts_on_what_it_finds(spark, scratch):
    # Made up for the test: clean texts in two languages, one with a wrong language, and texts in neither.
    lines = {"en": "the quick brown fox jumps over the lazy dog and thinks about the weather", "de": "der schnelle braune fuchs springt über den faulen hund und denkt an das wetter"}
    rows = [(k, " ".join(random.Random(k).sample(lines[lang].split(), 9)), lang, "a", 0) for k, lang in enumerate(["en", "de"] * 20)]
    odd = [(50, lines["de"], "en", "a", 0), (51, lines["en"], None, "a", 0), (52, "Сегодня хорошая погода", None, "a", 0),
           (53, "今日は天気がいい", None, "a", 0), (54, "zzkq xxvj qqzx", None, "a", 0), (55, "12", "en", "a", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, scratch).collect()}
    assert found == {r[0]: r[2] for r in rows} | {50: "de", 51: "en"}


def test_statistics_match_a_plain_count(spark, documents):
    more = ["a b c d e a b c d e", "a a a a a a", "x\nx\n\n y\ny", "é# <b>|&", "one two\nthree\none two\n"]
    docs = documents.select("text").union(spark.createDataFrame([(t,) for t in more], "text string"))
    for row in quality_rules.text_statistics(docs, "text").collect():
        text = row.text or ""
        words, places = WORD.findall(text), {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_learned_rules_hold_on_rows_kept_apart(spark):
    draw = np.random.default_rng(7)
    rows = pd.DataFrame({name: draw.integers(0, 20, 3000) for name in quality_rules.STATISTICS})
    rows["n_words"], rows["word_chars"] = 100, 500
    bad = (rows["n_symbols"] > 15) | (rows["n_upper"] > 12) & (rows["n_digits"] < 6)
    rules = quality_rules.learn_rules(rows[:2000], bad[:2000])
    verdict = spark.createDataFrame(rows[2000:]).select(quality_rules.first_rule(rules).isNotNull()).toPandas().iloc[:, 0]
    assert (verdict.to_numpy() == bad[2000:].to_numpy()).mean() > 0.97
    assert quality_rules.learn_rules(rows[:50], np.zeros(50, bool)) == []


def test_page_texts(spark):
    # Made up for the test: pages with and without a marked article.
    side = "<nav><a>Home</a></nav><div>Read this fine paper every day for only one coin</div>"
    pages = {
        "http://x.org/a": f"<head><title>T</title></head>{side}<article><h1>A &amp; B</h1><p>one<b>two</b><br>three<p class=ad>buy</p>"
                          "<form>mail</form>\n four&nbsp;five</article><section id=comments><article>me too</article></section><footer>f</footer>",
        "http://x.org/b": f"{side}<p>First story</p><script>var a = '<p>';</script><p>told</p>",
        "http://x.org/c": f"{side}<p>Second story</p><aside>more</aside>",
        "http://y.org/d": "<div>Read this fine paper every day for only one coin</div>",
        "http://y.org/e": None, "http://y.org/f": "", "http://y.org/g": "<", None: "plain",
    }
    df = spark.createDataFrame([(k, url, html) for k, (url, html) in enumerate(pages.items())], "page_id long, url string, html string")
    found = {r.url: r.text for r in html_text.extract_text(df).collect()}
    assert found == {"http://x.org/a": "A & B onetwo three four five", "http://x.org/b": "First story told", "http://x.org/c": "Second story",
                     "http://y.org/d": "Read this fine paper every day for only one coin", "http://y.org/e": "", "http://y.org/f": "",
                     "http://y.org/g": "<", None: "plain"}


@pytest.mark.parametrize("start", ["<body>", "<article>", "<b>", "<img/>", "<div/>", ""])
def test_a_head_without_end_tag_ends_where_the_body_starts(start):
    # Made up for the test.
    page = html_text.PageReader(f"<html><head>\n<title>T</title><meta charset=utf-8><style>p {{}}</style>\n{start}told<p>whole</p>")
    assert " ".join(text for _, text in page.blocks) == "told whole"


@pytest.mark.parametrize("page,expected", [
    ('<div class="page has-sidebar"><nav>Home</nav><article>told whole</article></div>', "told whole"),
    ('<article class="post category-social">first</article><article class="post">second</article>', "first second"),
    ('<h1>Site</h1><div id="sidebar-layout"><article>told whole</article><p>more</p></div>', "told whole"),
    ('<div class="widget-page"><article class="social">first story</article><article class="social">second</article></div>', "first story second"),
    ('<div class="widget-page"><main><p>told</p><div class="comments">me too</div></main></div>', "told"),
    ('<div class="related-layout"><article>told whole</article></div>', "told whole"),
    ('<p>Story</p><section id="comments"><article>a much longer answer</article></section>', None),
    ('<article>Story</article><div class="sidebar"><article>More</article></div>', "Story"),
    ('<p>Story</p><aside class="social"><article>a much longer advert</article></aside>', None)])
def test_a_class_does_not_hide_the_article(page, expected):
    # Made up for the test.
    assert html_text.article_text(html_text.read_page(page)) == expected


@pytest.mark.parametrize("page,expected", [
    ('<form id="aspnetForm"><nav>Home</nav><article>told whole<form>mail</form></article><p>more</p></form>', "told whole"),
    ('<form class="comments"><p>me too</p></form><p>Story</p>', "Story"),
    ('<form><div>a story told in one page-wide form</div><select><option>one</select></form><p>more</p>', "a story told in one page-wide form more"),
    ('<p>a story told beside a form</p><form><p>Your mail</p></form>', "a story told beside a form"),
    ('<article><h2 id="related-work">Related work</h2><h2 id="comments">Comments</h2><section id="social-effects">effects</section>'
     '<table class="share-prices"><tr><td>12</table><div class="share-buttons">Send</div><div class="related posts">More</div></article>',
     "Related work Comments effects 12")])
def test_forms_and_names_do_not_hide_the_text(spark, page, expected):
    # Made up for the test.
    df = spark.createDataFrame([(1, "http://x.org/a", page)], "page_id long, url string, html string")
    assert html_text.extract_text(df).first().text == expected


def test_hinted_blocks_go_if_the_host_repeats_them(spark):
    # Made up for the test: a box named like side text on two pages, and the same box on another host.
    page = lambda own: f'<article>{own}<div class="social-team">Meet us</div><div class="social-life">{own} again</div></article>'
    rows = [(1, "http://x.org/a", page("one")), (2, "http://x.org/b", page("two")), (3, "http://x.org/c", page("two")),
            (4, "http://y.org/d", page("three")), (5, None, page("four"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clashes"))
    assert {r.page_id: r.text for r in html_text.extract_text(df).collect()} == {
        1: "one one again", 2: "two two again", 3: "two two again", 4: "three Meet us three again", 5: "four Meet us four again"}
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_unmarked_pages_lose_exactly_the_runs_that_others_repeat(spark):
    # Made up for the test; the plain version looks at every run of eight words of every page.
    draw = random.Random(9)
    shared = [" ".join(draw.choices("abcdefghij", k=draw.randint(5, 14))) for _ in range(6)]
    blocks = {k: [draw.choice(shared) if draw.random() < 0.5 else " ".join(f"{k}w{draw.random()}" for _ in range(9)) for _ in range(5)]
              for k in range(12)}
    rows = [(k, f"http://h{k % 2}.org/{k}", "".join(f"<p>{x}</p>" for x in page)) for k, page in blocks.items()]
    runs = lambda k: [tuple(" ".join(blocks[k]).split()[i:i + 8]) for i in range(len(" ".join(blocks[k]).split()) - 7)]
    expected = {}
    for k, page in blocks.items():
        elsewhere = {run for other in blocks if other != k and other % 2 == k % 2 for run in runs(other)}
        gone = {j for i, run in enumerate(runs(k)) if run in elsewhere for j in range(i, i + 8)}
        kept, at = [], 0
        for block in page:
            words = block.split()
            for covered, group in itertools.groupby(enumerate(words, at), lambda x: x[0] in gone):
                group = [word for _, word in group]
                kept += [] if covered and len(group) >= min(8, len(words)) else group
            at += len(words)
        expected[k] = " ".join(kept)
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(df).collect()} == expected


def test_pipeline_stages_take_odd_and_empty_tables(spark, documents, scratch):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    documents.write.parquet(f"{scratch}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        assert stage(spark, documents.limit(0), scratch).count() == 0, name
        if name == "drop near copies":
            assert docs.count() == docs.distinct().count()
    packed = corpus_pipeline.run(spark, scratch)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()


def test_small_labels_send_no_pivots(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_PIVOT", 50)
    rows = [(k, [float(k % 7 + 1), 1.0], 0 if k < 60 else k) for k in range(300)]
    vectors = spark.createDataFrame(rows, "_row long, embedding array<double>, label int").withColumn("_length", F.lit(2))
    assert list(embedding_dedup._pivots(vectors)) == [(0, 2)]
    assert embedding_dedup._pivots(vectors.where("label > 0")) == {}
