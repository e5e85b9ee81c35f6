"""Language models, quality classifier, mixing and benchmark passages."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from made_up import CLASHING, ODD_TEXTS, documents, prose, with_odd_rows
from tripstream.llm import quality
from tripstream.llm.decontamination import alignment, drop_contaminated, find_benchmark_passages, rarest_seeds
from tripstream.llm.language_id import DISCOUNT, fit_languages, identify_language, kneser_ney
from tripstream.llm.quality import score_quality
from tripstream.llm.source_mixing import DIMENSIONS, cell_chances, fit_cells, sample_mixture, tempered_targets

SYLLABLES = {"en": "tha ing ough sto wer ly", "fr": "eau ois que é ment lle", "fi": "ää kka yö sta nen lli"}


def _language(lang: str, seed: int, words: int = 40) -> str:
    pick = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang].split() + ["a", "e"]
    return " ".join("".join(pick.choices(parts, k=3)) for _ in range(words))


def test_languages_are_told_apart_on_held_out_texts(spark):
    known = [(k, _language(lang, k), lang) for k in range(60) for lang in SYLLABLES]
    want = [lang for _ in range(20) for lang in SYLLABLES]
    held_out = [(1000 + k, _language(lang, 1000 + k), None) for k, lang in enumerate(want)]
    docs = spark.createDataFrame(known + held_out, "doc_id long, text string, lang string")
    found = identify_language(docs, F.col("doc_id") < 1000).filter("doc_id >= 1000").collect()
    assert np.mean([r["lang_pred"] == want[r["doc_id"] - 1000] for r in found]) >= 0.95


def test_every_ngram_keeps_its_own_count(spark):
    """Over more than a million n-grams, in three scripts, against a plain count."""
    texts = ["".join(chr(0x4E00 + (k * k * 7 + j * j * 3 + j) % 20_000) for j in range(3000)) for k in range(400)]
    rows = [(text, "zh") for text in texts] + [("हिन्दी में ½ ²", "hi"), ("abc abd", "en")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    want = {f" {text} "[max(0, at - 3) : at + 1] for text in texts for at in range(1, 3002)}
    want |= {f" {text} "[max(0, at - 3) : at + 1] for text in ("हिन्दी में", "abc abd") for at in range(1, len(text) + 2)}
    packed = {sum(ord(c) << 16 * k for k, c in enumerate(reversed(gram))) for gram in want}
    assert len(packed) > 1_000_000 and model.languages == ["en", "hi", "zh"]
    assert set(model.grams.tolist()) == packed and (np.diff(model.grams.astype(float)) >= 0).all()
    assert model.entropies(texts[0])[0].argmin() == 2 and model.entropies("में हिन्दी")[0].argmin() == 1


def test_language_of_odd_texts(spark):
    docs = with_odd_rows(documents(spark, [*ODD_TEXTS, "123 456", "½ ²", "\u0301"]))
    found = {r["doc_id"]: r for r in identify_language(docs, F.col("doc_id") >= 0).collect()}
    for k, text in enumerate([*ODD_TEXTS, "123 456", "½ ²", "\u0301"]):
        assert (found[k]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[k]["score"] <= 1
    assert {r["lang_pred"] for r in identify_language(docs, F.lit(False)).collect()} == {"und"}
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_smoothed_probabilities_add_up_and_match_the_formula():
    def pack(text: str) -> int:
        return sum(ord(c) << 16 * k for k, c in enumerate(reversed(text)))

    counts = {"aa": 3, "ab": 1, "ba": 2, "bc": 1}
    grams = np.array(sorted(map(pack, counts)), np.uint64)
    numbers = np.array([counts[chr(int(g) >> 16) + chr(int(g) & 0xFFFF)] for g in grams])
    every = np.array([ord("a") << 16 | c for c in range(0x10000)], np.uint64)
    assert kneser_ney(every, grams, numbers, 2).sum() == pytest.approx(1)
    single = (2 - DISCOUNT) / 4 + DISCOUNT * 3 / 4 / 0x10000  # "a" follows 2 of the 4 pairs' first letters
    want = (3 - DISCOUNT) / 4 + DISCOUNT * 2 / 4 * single
    assert kneser_ney(np.array([pack("aa")], np.uint64), grams, numbers, 2)[0] == pytest.approx(want)


def test_quality_on_held_out_documents(spark):
    bad = [prose(k, 30).replace(" ", "$$ %% ") for k in range(120)]
    docs = documents(spark, [t for k in range(120) for t in (prose(500 + k, 30), bad[k])])
    labels = docs.filter("doc_id < 120").selectExpr("doc_id", "doc_id % 2 = 0 AS good")
    scored = score_quality(docs, labels)
    held = scored.filter("doc.doc_id >= 120").selectExpr("doc.doc_id AS doc_id", "accepted").collect()
    assert np.mean([r["accepted"] == (r["doc_id"] % 2 == 0) for r in held]) >= 0.95
    assert scored.select("doc.*").columns == docs.columns
    odd = score_quality(with_odd_rows(documents(spark, ODD_TEXTS)), labels)
    assert odd.count() == len(ODD_TEXTS) + 2


def test_quality_vocabulary_is_counted_without_keeping_all_words_in_memory(spark, monkeypatch):
    asked, vectorizer = [], quality.CountVectorizer
    monkeypatch.setattr(quality, "CountVectorizer", lambda **params: asked.append(params["minDF"]) or vectorizer(**params))
    monkeypatch.setattr(quality, "LEAST_SHARE", 0.5)
    # Every text has "some", half of them "good", a quarter "rare".
    texts = [f"some {'good' if k % 2 else ''} {'' if k % 4 else 'rare'}" for k in range(40)]
    labels = spark.range(40).selectExpr("id AS doc_id", "id % 2 = 1 AS good")
    model = quality.fit_quality(documents(spark, texts), labels)
    assert asked == [20]  # a number of texts; Spark keeps all words to turn a share into one
    assert set(model.features.stages[0].vocabulary) == {"", "some", "good"}


def test_quality_looks_up_each_word_of_a_text_once(spark, monkeypatch):
    asked, transform = [], quality.PipelineModel.transform
    monkeypatch.setattr(quality.PipelineModel, "transform", lambda self, rows: asked.append(rows) or transform(self, rows))
    docs = documents(spark, ["so so and so", "and", "so", ""])
    score_quality(docs, spark.range(4).selectExpr("id AS doc_id", "id % 2 = 1 AS good"))
    assert len(asked) == 2  # to fit and to score
    for rows in asked:
        words = [sorted(row["words"]) for row in rows.orderBy("doc.doc_id").collect()]
        assert words == [["", "and", "so"], ["", "and"], ["", "so"], [""]]


def test_quality_accepts_all_where_nothing_can_be_learned(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert score_quality(docs, none).filter("accepted and score is null").count() == 2
    assert score_quality(docs.limit(0), none).count() == 0


def test_fitted_cells_meet_every_target():
    pick = random.Random(5)
    cells = pd.DataFrame(
        [(s, c, t, pick.randrange(1, 2000)) for s in "abcdef" for c in "xyz" for t in "pq"], columns=[*DIMENSIONS, "tokens"]
    )
    cells.loc[cells["source"] == "a", "tokens"] *= 20
    targets = tempered_targets(cells)
    chance = fit_cells(cells, targets)
    assert ((chance > 0) & (chance <= 1)).all()
    for name, target in targets.items():
        reached = (cells["tokens"] * chance).groupby(cells[name]).sum()
        assert np.allclose(reached / target, 1, atol=0.02)


def test_mixture_samples_by_probability(spark):
    docs = documents(spark, [*ODD_TEXTS, *(prose(k, 20) for k in range(3000))])
    mixed = sample_mixture(docs)
    got, want, rows = mixed.agg(F.sum(F.col("sampled").cast("int")), F.sum("probability"), F.count("*")).first()
    assert rows == docs.count() and abs(got - want) < 4 * want**0.5
    assert mixed.select("doc.*").columns == docs.columns
    assert sample_mixture(with_odd_rows(documents(spark, ["a", "b", "c", "d"]))).count() == 6
    assert sample_mixture(docs.limit(0)).count() == 0


def test_small_sources_have_targets_of_their_own(spark):
    rows = [(k, "word", "en", f"small{k}" if k < 400 else "large") for k in range(600)]
    mixed = sample_mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    chances = {r["source"]: r["probability"] for r in mixed.select("source", "probability").distinct().collect()}
    assert len(chances) == 401
    assert chances.pop("large") == pytest.approx((600 / 401 / 200) ** 0.3, rel=0.02)
    assert min(chances.values()) > 0.98


def test_large_cell_tables_are_fitted_alike(spark):
    pick = random.Random(6)
    rows = [(s, c, t, pick.randrange(1, 900) * (1 + 9 * (s == "a"))) for s in "abcdef" for c in "xyz" for t in "pq"]
    cells = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in DIMENSIONS) + ", tokens long")
    held, spread = (
        {tuple(r[c] for c in DIMENSIONS): r["probability"] for r in cell_chances(cells, held_cells=n).collect()}
        for n in (len(rows), 0)
    )
    assert spread == pytest.approx(held)


def _plain_alignment(a: list[int], b: list[int]) -> float:
    rows = np.zeros((len(a) + 1, len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            step = rows[i - 1, j - 1] + (1 if x == y else -0.5)
            rows[i, j] = max(0, step, rows[i - 1, j] - 0.5, rows[i, j - 1] - 0.5)
    return rows.max()


def test_alignment_matches_the_full_table():
    pick = random.Random(2)
    for _ in range(50):
        a, b = ([pick.randrange(1, 5) for _ in range(pick.randrange(1, 20))] for _ in range(2))
        assert alignment(np.array(a), np.array(b))[0] == _plain_alignment(a, b)


def test_benchmark_passages_are_found_when_edited(spark):
    items = [prose(k, 25) for k in range(5)]
    edited = items[1].split()
    edited[6], edited[14] = "changed", "also changed"
    del edited[20]
    texts = [*ODD_TEXTS, prose(50, 80) + " " + items[0].upper() + "! " + prose(51, 80), " ".join(edited), prose(52, 200)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_passages(docs, benchmark).collect()}
    whole, part = len(ODD_TEXTS), len(ODD_TEXTS) + 1
    assert set(found) == {(whole, 0), (part, 1)}
    assert (found[whole, 0]["score"], found[whole, 0]["start_word"], found[whole, 0]["end_word"]) == (1, 80, 105)
    kept = drop_contaminated(with_odd_rows(docs), benchmark)
    assert kept.count() == docs.count() + 2 - 2 and kept.columns == docs.columns
    assert set(CLASHING) <= set(kept.columns)
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_heavily_edited_passages_are_found(spark):
    item = prose(1, 24).split()
    texts = [" ".join("changed" if k % n == n - 1 else w for k, w in enumerate(item)) for n in (5, 4, 3)]
    texts += [" added ".join(item), " ".join(item[:12] + ["added"] * 20 + item[12:]), " ".join(item[:11])]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    # A changed or added word costs half a point; changed last words are not part of the copy.
    want = {0: (20 - 4 / 2) / 24, 1: (18 - 5 / 2) / 24, 2: (16 - 7 / 2) / 24, 3: (24 - 23 / 2) / 24, 4: (24 - 20 / 2) / 24}
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(want)


def test_no_edited_copy_is_lost(spark):
    """Against an alignment of every document with every item, over random edits."""
    pick = random.Random(11)
    items = [prose(k, pick.choice([1, 2, 4, 6, 9, 15, 30, 50])) for k in range(40)]
    frequent = " ".join(items[5].split()[:3])
    texts = [f"{frequent} {prose(700 + k, 5)} {frequent}" for k in range(60)]
    for k in range(300):
        words = []
        for word in pick.choice(items).split():
            edit = pick.random() / pick.choice([0.2, 0.4, 0.6])
            words += [word] if edit > 1 else [["changed"], [], [word, "added"]][int(edit * 3)]
        texts.append(" ".join([prose(1000 + k, 12), *words, prose(2000 + k, 12)]))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    numbers: dict[str, int] = {}
    as_numbers = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in t.split()]) for t in [*items, *texts]]
    want = {}
    for item_id, item in enumerate(as_numbers[: len(items)]):
        for doc_id, text in enumerate(as_numbers[len(items) :]):
            if np.isin(item, text).mean() >= 0.5 and (score := alignment(item, text)[0] / len(item)) >= 0.5:
                want[doc_id, item_id] = score
    assert len(want) > 150 and found == pytest.approx(want)


def test_only_the_rarest_pairs_are_seeds():
    pairs = pd.DataFrame({"pair": [1, 2, 3, 4, 1], "item": [0, 0, 0, 0, 1], "times": [1, 2, 1, 1, 1], "needed": [3, 3, 3, 3, 1]})
    seeds = rarest_seeds(pairs, pd.Series({1: 900, 3: 50, 2: 7}))
    assert sorted(zip(seeds["item"], seeds["pair"])) == [(0, 2), (0, 4), (1, 1)]
