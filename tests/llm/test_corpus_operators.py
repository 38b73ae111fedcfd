"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from meterbook.llm.decontamination import benchmark_passages
from meterbook.llm.embeddings import similar_embeddings
from meterbook.llm.graph import connected_components
from meterbook.llm.language import fit_languages, identify_languages
from meterbook.llm.mixing import Mixture, permuted, target_sizes
from meterbook.llm.near_duplicates import near_duplicates
from meterbook.llm.quality import AdditiveModel
from meterbook.llm.repeated_passages import repeated_passages
from meterbook.llm.sharding import shard_documents
from meterbook.llm.warc import chunked, parse_records, read_archives, unchunked, write_archives
from meterbook.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
WORDS = [f"w{k}" for k in range(400)]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls, empty and very long ones, a repeated row and clashing column names."""
    base = words(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    texts = [base, base, " ".join(near), words(2, 200), words(3, 80) + " " + words(4, 60), words(5, 70) + " " + words(4, 60), None, "", " \n ", "one", "one", words(6, 30_000)]
    rows = [(k, t, "en", ["a", "b", None][k % 3], len(t or ""), "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, words(7, 90), None, "a", 1, "x", "y")], SCHEMA)


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links, Workspace(spark, "test")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_near_duplicates_match_brute_force(docs):
    rows = {r.doc_id: r for r in near_duplicates(docs, width=5).collect()}
    assert {k: rows[k].component_id for k in (0, 1, 2, 3, 4, 5, 9, 10)} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 9: 9, 10: 9}
    assert [rows[k].n_shingles for k in (6, 7, 8, 9)] == [0, 0, 0, 1]
    assert all(rows[k].kept for k in (6, 7, 8, None)) and rows[None].component_id is None and not rows[2].kept


def test_groups_around_the_threshold_match_brute_force(spark):
    """Made-up families whose members are just similar enough, or just not, to be linked."""
    draw, texts = random.Random(5), []
    for family in range(4):
        base = words(50 + family, 80).split(" ")
        for k in range(45):
            text = list(base)
            # A third of a family shares changes that set it apart from the rest.
            for at in [*range(0, 60, 10)] * (k % 3 == 0) + draw.sample(range(80), draw.randint(1, 4)):
                text[at] = f"other{at}" if at % 10 == 0 and k % 3 == 0 else f"new{draw.randrange(10**6)}"
            texts.append(" ".join(text))
    texts += [None, "", texts[3], words(90, 9_000)]
    sets = [{*zip(w, w[1:], strict=False)} for w in ((t or "").split() for t in texts)]
    group = list(range(len(texts)))
    links = [(a, b) for b in range(len(texts)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(table, width=2).collect()}
    assert found == dict(enumerate(group)) and 20 < len({*group}) < 160


def test_shards_are_even_and_gapless(docs):
    rows = shard_documents(docs, 4).collect()
    largest = max(r["size"] for r in rows)
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
        assert abs(sum(r["size"] for r in rows if r.shard == shard) - sum(r["size"] for r in rows) / 4) <= largest
    assert shard_documents(docs.limit(0), 4).count() == 0


def test_mix_meets_targets(docs):
    mix = Mixture(docs, block_words=16)
    rows = mix.taken().collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    texts = mix.texts()
    assert texts.columns == docs.columns and sum(len(r.text.split()) for r in texts.collect()) == sum(r.taken for r in rows)
    assert Mixture(docs.limit(0)).taken().count() == 0


def test_targets_and_permutation():
    assert target_sizes([100, 100, 10], [3, 1, 2]) == pytest.approx([200, 95, 20])
    for n in (1, 2, 3, 100, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, -5))) == list(range(n))


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 3000, None, "", "a\r\n\r\nb\r\n", "same", "same", "same"]
    pages = spark.createDataFrame([(k, None if k == 1 else "http://x/ y", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    path = Workspace(spark, "test").path("warc")
    write_archives(pages, path, segment_bytes=1000)
    rows = {int(r.record_id.split(":")[2]): r for r in read_archives(spark, path).collect()}
    assert {k for k, r in rows.items() if r.record_type == "revisit"} == {1, 4, 5}
    assert all(bytes(rows[k].payload) == html[k].encode() for k in (0, 2, 3, 6))
    assert rows[4].refers_to == "urn:page:6" and rows[4].http_length == 4


def test_chunks_and_records():
    assert unchunked(chunked(b"x" * 10_000)) == b"x" * 10_000 and unchunked(chunked(b"")) == b""
    assert unchunked(b"5\r\nabc") is None and unchunked(b"zz\r\n") is None
    data = b"WARC/1.1\r\nWARC-Type: a\r\nContent-Length: 5\r\n\r\n\r\n\r\nx\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert [b for _, b in parse_records(data[k : k + 3] for k in range(0, len(data), 3))] == [b"\r\n\r\nx", b""]


def test_languages_of_mixed_and_odd_texts(spark):
    english, other = "the cat and the dog went with them to that house ", "der hund und die katze gehen nicht zu dem haus "
    train = spark.createDataFrame([(k, english * 5 if k % 2 else other * 5, "en" if k % 2 else "de") for k in range(40)], "doc_id long, text string, lang string")
    rows = [(1, english * 3), (2, other * 3), (3, english * 20 + other * 12), (4, None), (5, ""), (6, "12 %%")]
    test = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(test, fit_languages(train), ["doc_id"]).collect()}
    assert [found[k].lang_pred for k in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert found[3].languages == ["en", "de"] and found[1].languages == ["en"]
    assert identify_languages(test, fit_languages(train.limit(0)), ["doc_id"]).where("lang_pred != 'und'").count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert AdditiveModel.fit(x[:0], y[:0]).score(x[:2]) == pytest.approx([0.5, 0.5])


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([rng.normal(size=(60, 16)), centres[rng.integers(0, 6, 90)] + rng.normal(size=(90, 16)) * 0.3])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0, 0.0]), (905, [2.0, 0.0])]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in similar_embeddings(table, 0.9, block=20, max_cells=5).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [found[k].n_links for k in range(150)] == links.tolist() and links.max() > 3
    assert [found[k].n_links for k in range(900, 906)] == [0, 0, 0, 0, 1, 1] and found[905].component_id == 904


def test_benchmark_passages_with_other_values(spark):
    item = "yesterday Alice bought 12 apples and gave 5 kg of them to her friend before the market closed at noon"
    other = item.replace("Alice", "Bob").replace("12", "30").replace("5", "7")
    texts = [f"{words(8, 40)} {item} {words(9, 20)}", f"{other} {words(9, 20)}", words(10, 60), None, ""]
    table = spark.createDataFrame([*enumerate(texts), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in benchmark_passages(table, benchmark).collect()) == [(0, 7, 40), (1, 7, 0)]


def test_benchmark_passages_with_one_value_changed(spark):
    item = "James writes a 3 page letter to 2 different friends every week and posts them in 2 weeks if each letter has 3 pages"
    texts = [item.replace("to 2", "to 4"), item.replace("3", "2"), item.replace("to 2", "to 4").replace("in 2", "in 5")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.cover for r in benchmark_passages(table, spark.createDataFrame([(7, item)], "item_id long, text string"), 0.1).collect()}
    assert found[0] == found[1] == 1 and 0.1 < found[2] < 1


def test_benchmark_passages_in_any_letter_case(spark):
    item = "Weng and Tina sell Bread in Paris while Omar and Lucy buy Milk in Rome"
    table = spark.createDataFrame(list(enumerate([item, item.lower(), item.upper()])), "doc_id long, text string")
    found = benchmark_passages(table, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.cover for r in found} == {0: 1, 1: 1, 2: 1}


def test_benchmark_passages_of_long_and_short_items(spark):
    long = words(30, 300)
    part = " ".join(long.split(" ")[100:160])
    table = spark.createDataFrame([(0, f"{words(31, 50)} {part} {words(32, 50)}"), (1, "He asked: who wrote the Iliad?"), (2, "Who wrote the Aeneid")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, long), (8, "Who wrote the Iliad?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word): r.cover for r in benchmark_passages(table, benchmark).collect()}
    assert found == {(0, 7, -50): 0.2, (1, 8, 2): 1}


def test_repeated_passages_are_exact(docs):
    found = {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in repeated_passages(docs, 50).collect()}
    assert {(4, 80, 60, 5), (5, 70, 60, 4), (2, 0, 60, 0), (2, 61, 59, 0), (1, 0, 120, 0)} <= found
    assert {r[0] for r in found} == {0, 1, 2, 4, 5}


def test_repeated_passages_behind_a_shorter_common_lead(spark):
    lead, more = words(40, 42), words(41, 30)
    texts = [f"{lead} {words(42, 60)}", f"{lead} {more} {words(43, 60)}", f"{lead} {more} {words(44, 60)}", f"{lead} {words(45, 60)}"]
    found = {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {(1, 0, 72, 2), (2, 0, 72, 1)}


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, words(2, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
        if name == "decontamination":
            assert {r.doc_id for r in table.collect()} == {None, 0, 4, 5, 9, 11}


def test_signs_that_are_no_letters_have_no_language(spark):
    # Made-up texts: superscripts, fractions and Roman number signs beside real words.
    rows = [(k, "die und der nicht" if k % 2 else "the and of with", "de" if k % 2 else "en", "x") for k in range(20)]
    docs = spark.createDataFrame([*rows, (90, "² ½ ³ Ⅷ 12", None, "x"), (91, "² und der", None, "x"), (92, None, None, "x"), (92, "the and " * 50_000, None, "x")], "doc_id long, text string, lang string, score string")
    model = fit_languages(docs)
    found = sorted((r.doc_id, r.lang_pred) for r in identify_languages(docs.where("doc_id >= 90"), model, ["doc_id"]).collect())
    assert found == [(90, "und"), (91, "de"), (92, "en"), (92, "und")]
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.columns == docs.columns and known.count() == 22
