"""Language, quality, toxicity and likelihood on texts made up for the tests."""

import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from hammerprice.llm import language, pseudo_likelihood, quality, toxicity

EN = "the quick brown fox jumps over the lazy dog and then runs through the green forest with his friends"
DE = "der schnelle braune fuchs springt über den faulen hund und läuft dann durch den grünen wald mit freunden"
RU = "быстрая коричневая лиса прыгает через ленивую собаку и бежит через зелёный лес"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, {"en": EN, "de": DE, "ru": RU}[lang] + f" {i}", lang, "x") for i, lang in enumerate(["en", "de", "ru"] * 5)]
    return spark.createDataFrame(rows + [(99, None, "en", "x"), (100, EN, None, "x")], "doc_id long, text string, lang string, score string")


def test_language_and_spans(spark, labelled):
    model = language.fit(labelled)
    shared = spark.sparkContext.broadcast(model)
    texts = [EN, DE, RU, None, "", "123 !!", "собака", f"{EN} {DE}", "λόγος", "a" * 50_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.p for r in df.select("doc_id", language.prediction(df.text, shared).alias("p")).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["en", "de", "ru", "und", "und", "und", "ru"]
    assert rows[3].score == 0 and rows[3].span_starts == []
    assert rows[7].span_langs == ["en", "de"] and abs(rows[7].span_starts[1] - len(EN.split())) <= 1
    assert rows[8].lang_pred in model.langs


def test_viterbi_labels_are_the_best_of_all(labelled):
    model = language.fit(labelled)
    random = np.random.default_rng(1)
    for _ in range(40):
        scores = -random.exponential(8, (6, 3))

        def total(path):
            return scores[range(6), path].sum() - model.switch_penalty * np.count_nonzero(np.diff(path))

        best = max(total(np.array(p)) for p in itertools.product(range(3), repeat=6))
        assert math.isclose(total(model.label(scores)), best, abs_tol=1e-9)
    # The first language is the best for the whole, but a change between the two others beats it.
    assert model.label(np.array([[-10.0, 0, -30], [-10, -30, 0]])).tolist() == [1, 2]


def test_texts_in_several_languages_are_kept(spark, labelled):
    mixed = spark.createDataFrame([(200, f"{EN} {DE} {RU} {RU[:20]}", None, "x"), (201, "123 !!", None, "x")], labelled.schema)
    kept = {r.doc_id for r in corpus_pipeline.identified_language(spark, labelled.union(mixed), "").collect()}
    assert 200 in kept and 201 not in kept


def test_language_without_labels(spark, labelled):
    model = language.fit(labelled.filter("lang = 'none'"))
    assert model.predict(EN)[:2] == ("und", 0.0)


def test_quality_held_out(spark):
    good = [f"{EN} {i} and so on" for i in range(60)]
    bad = [" ".join(w + "$$" for w in EN.split()[i % 5:]) for i in range(30)] + [f"word{i} " * 30 for i in range(30)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(df.filter("doc_id % 3 != 1"))
    assert np.mean([(model.score(t) >= 0.5) == label for i, t, label in rows if i % 3 == 1]) >= 0.95
    assert model.score(None) == model.score("") and 0 < model.score("x" * 100_000) < 1
    assert quality.fit(df.filter("false")).score(EN) == 0.5


def test_quality_learns_from_all_rows_up_to_its_limit(spark, monkeypatch):
    seen = []
    train = quality.train
    monkeypatch.setattr(quality, "train", lambda examples, size: seen.append(len(examples)) or train(examples, size, epochs=1))
    rows = spark.range(6_000).selectExpr("id doc_id", "concat('text ', id) text", "int(id % 2) label")
    quality.fit(rows)
    assert seen == [6_000]


def test_segments_match_their_definition():
    """A maximal segment beats all its parts, and every larger such segment contains no better one."""
    random = np.random.default_rng(2)
    for _ in range(200):
        scores = random.integers(-5, 6, 9).astype(float)
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == sorted(by_division(scores, 0, len(scores)))


def by_division(scores, a, b):
    """The best segment, the shortest of equals, then the same left and right of it."""
    options = [(-scores[i:j].sum(), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
    if not options or min(options)[0] >= 0:
        return []
    _, _, i, j = min(options)
    return [(i, j)] + by_division(scores, a, i) + by_division(scores, j, b)


def test_toxicity_finds_passages_and_unseen_forms(spark):
    # The insults are invented words of the test.
    rows = [(i, f"{EN} {i} " + (f"you grumpf{'abcdefgh'[i % 8]}x are" if i % 4 == 0 else "you are"), int(i % 4 == 0)) for i in range(200)]
    words = [w for w in EN.split()]
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words)) + t[len(EN):], label) for i, t, label in rows]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    shared = spark.sparkContext.broadcast(model)
    df = spark.createDataFrame([(0, f"{EN} grumpfzz {EN}"), (1, EN), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.p for r in df.select("doc_id", toxicity.prediction(df.text, shared).alias("p")).collect()}
    assert [got[i].predicted for i in range(4)] == [1, 0, 0, 0]
    assert [(p.start, p.stop) for p in got[0].passages] == [(len(words), len(words) + 1)]


def test_nothing_is_toxic_without_toxic_examples(spark):
    for rows in ([], [(1, EN, 0), (2, DE, 0)]):
        model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
        shared = spark.sparkContext.broadcast(model)
        texts = spark.createDataFrame([(EN,), ("",), (None,)], "text string")
        found = texts.select(toxicity.prediction(texts.text, shared).alias("p")).collect()
        assert [r.p.predicted for r in found] == [0, 0, 0]


def test_many_mildly_toxic_words_make_a_passage():
    # Invented words: "milda" to "mildj" are five times as frequent in toxic texts, the others are not.
    counts = [("", 1_000, 1_000)] + [(f"mild{c}$", 500, 100) for c in "abcdefghij"] + [(f"plain{c}$", 500, 500) for c in "abcdefghij"]
    model = toxicity.ToxicityModel(pd.DataFrame(counts, columns=["term", "toxic", "clean"]))
    assert all(0 < model.word_score(f"mild{c}") < 2 for c in "abcdefghij")
    mild, plain = " ".join(f"mild{c}" for c in "abcdefghij"), " ".join(f"plain{c}" for c in "abcdefghij")
    assert [(a, b) for a, b, _ in model.passages(f"{plain} {mild} {plain}")[0]] == [(10, 20)]


def test_texts_with_a_common_word_pair_all_count(spark):
    texts = [f"of the a{'xyz'[i % 3] * (i // 3 + 1)}" for i in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(texts + texts[:5])]
    counts = toxicity.term_counts(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert counts.filter("term = ''").first().clean > 40


def likelihood_model(docs, **options):
    counts = pseudo_likelihood.word_counts(docs)
    total = counts.agg({"n": "sum"}).first()[0]
    return pseudo_likelihood.fit(docs, counts, total, **options), counts, total


def log_likelihoods(texts, network):
    words = [pseudo_likelihood.words_of(t) for t in texts]
    return network.text_fits(words) + [sum(map(network.log_share.__getitem__, w)) for w in words]


def test_likelihood_prefers_the_known_order(spark):
    df = spark.createDataFrame([(i, EN) for i in range(50)] + [(50, None), (51, "")], "doc_id long, text string")
    network, _, _ = likelihood_model(df)
    words = EN.split()
    known, turned, nothing = log_likelihoods([EN, " ".join(words[::-1]), None], network)
    assert known / len(words) > turned / len(words) + 1 and nothing == 0
    for at in (0, 7, len(words) - 1):  # in any context the probabilities of all words add up to one
        filled = [words[:at] + [w] + words[at + 1:] for w in network.log_share]
        fits = [network.fits(pseudo_likelihood.joined([f]))[at] for f in filled]
        assert math.isclose(np.exp(fits + np.array(list(network.log_share.values()))).sum(), 1, abs_tol=1e-4)


def test_likelihood_of_rare_words_depends_on_their_context(spark):
    # Invented words with one ending, each in sentences of its own.
    rows = [(i, f"{EN} red {i}xqing blue {i}yqing green {DE}") for i in range(40)] * 3
    network, _, _ = likelihood_model(spark.createDataFrame(rows, "doc_id long, text string"))
    right, swapped = log_likelihoods([rows[3][1], f"{EN} red 3yqing blue 3xqing green {DE}"], network)
    assert right > swapped + 0.1


def test_likelihood_counts_every_word_itself(spark):
    texts = [f"{EN} word{i} Word{i % 7}" for i in range(3_000)] + ["the the", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network, counts, total = likelihood_model(df, common=10)
    want = Counter(w for t in texts for w in (t or "").lower().split())
    assert {r.word: r.n for r in counts.collect()} == want and total == want.total()
    got = {r.doc_id: r for r in pseudo_likelihood.scores(df, spark.sparkContext.broadcast(network), counts, total).collect()}
    assert len(got) == len(texts) and got[3_001].log_likelihood == got[3_002].log_likelihood == got[3_002].n_tokens == 0
    for i in (0, 6, 2_999, 3_000):
        words = texts[i].lower().split()
        shares = sum(math.log(want[w] / total) for w in words)
        assert got[i].n_tokens == len(words)
        assert math.isclose(got[i].log_likelihood, shares + network.text_fits([words])[0], abs_tol=1e-2)


def test_every_word_counts_in_the_mean_of_a_context(spark):
    # Invented words: 60,000 rare ones, of which those with one ending follow "red" and the others follow "blue".
    texts = [" ".join(f"red {i}a{k}xqing blue {i}b{k}yqong" for k in range(15)) for i in range(2_000)]
    network, counts, total = likelihood_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    words = counts.toPandas()
    rest = words[~words["word"].isin(network.single)]
    assert math.isclose(np.exp(network.group_logs).sum() + network.shares[:len(network.single)].sum(), 1, abs_tol=1e-5)
    assert len(rest) > 59_900
    tokens = pseudo_likelihood.joined([texts[7].split()])
    hidden = network.hidden(network.look_up(tokens)[:, :network.width].copy())
    exact = np.log(np.exp(hidden @ network.candidates(pseudo_likelihood.tokens_of(list(words["word"]))).T) @ (words["n"] / total))
    assert np.abs(network.log_means(hidden) - exact).mean() < 0.1


def test_likelihood_without_any_words(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, " ")], "doc_id long, text string")
    counts = pseudo_likelihood.word_counts(df)
    network = spark.sparkContext.broadcast(pseudo_likelihood.fit(df, counts, 0))
    rows = pseudo_likelihood.scores(df, network, counts, 0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.log_likelihood) for r in rows) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]
