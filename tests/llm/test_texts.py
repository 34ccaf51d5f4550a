"""Rules, scans, fingerprints and models, against plain versions or held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from areastats.llm import fingerprints as fp
from areastats.llm import language_model as lm
from areastats.llm.language_id import UNKNOWN, held_out, identify_languages, train_language_model
from areastats.llm.language_model import score_texts
from areastats.llm.license_scan import NOTICES, PHRASES, scan_licenses
from areastats.llm.mixing import OTHERS, leaf_budgets, mix_sources, share_out
from areastats.llm.quality_rules import keep_good_documents, quality_rules
from areastats.llm.queries import mixture
from made_up_texts import prose

SPACES = r"[^\x20\x09-\x0D]+"


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def plain_figures(text: str | None) -> tuple:
    text = text or ""
    words, lines = re.findall(SPACES, text), [x for x in text.split("\n") if re.search(SPACES, x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered.update(range(i, i + 8))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_figures_and_verdicts(docs, texts, none):
    result = quality_rules(docs)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows_of(result.select(names)) == sorted(((i, *plain_figures(t)) for i, t in texts), key=repr)
    for row in result.collect():
        bad = row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        assert row.base_failed == bad and row.kept != bad
    assert keep_good_documents(docs).columns == docs.columns
    assert keep_good_documents(docs).count() == result.where("kept").count()
    assert quality_rules(none).count() == keep_good_documents(none).count() == 0


def test_distrusted_host_loses_documents_that_fail_a_rule(spark):
    # Made-up documents: most of host "bad" are full of signs, none of host "good" are.
    signs = lambda i: prose(i, 40).replace(" ", " # ")
    rows = [(i, signs(i) if i % 10 else prose(i, 40), "bad") for i in range(200)] + [(i, prose(i, 40), "good") for i in range(200, 400)]
    rows.append((400, signs(400), "good"))
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {tuple(r) for r in judged.groupBy("host", "kept").count().collect()} == {("bad", True, 20), ("bad", False, 180), ("good", True, 201)}


def test_ordinary_host_loses_clear_junk_only(spark):
    # Made-up documents: every sixth is full of signs, and one repeats a line as clean texts do.
    rows = [(i, prose(i, 40).replace(" ", "%%% ") if i % 6 == 0 else prose(i, 40), "web") for i in range(300)]
    rows.append((300, f"Title\n{prose(300, 40)}\nTitle", "web"))
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: (r.kept, r.failed_rules) for r in quality_rules(own).collect()}
    assert {i for i, (kept, _) in judged.items() if not kept} == set(range(0, 300, 6))
    assert judged[300] == (True, ["repeated lines"])
    assert keep_good_documents(own).count() == 251


def test_license_phrases_and_notices(spark, docs, none):
    notes = {
        1: ("All rights reserved. CC-BY, all rights\nreserved", 3, 0, 5, "cc-by,reserved", "cc-by,reserved"),
        2: ("x " * 50 + "Licensed under the Apache License, Version 2.0. " + "y " * 50, 0, None, None, "", "apache"),
        3: ("the General Public License", 1, 1, 1, "gpl", "gpl"),
        4: ("released the birds under the tree", 0, None, None, "", ""),
        5: ("Released", 0, None, None, "", ""),
        6: ("under the MIT License", 0, None, None, "", "mit"),
        7: ("cc", 0, None, None, "", ""),
        8: ("by cc", 0, None, None, "", ""),
    }
    found = scan_licenses(spark.createDataFrame([(i, n[0]) for i, n in notes.items()], "doc_id long, text string").coalesce(1))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect()}
    assert got == {i: n[1:] for i, n in notes.items()}
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    assert sorted((r.doc_id or -1, r.n_words) for r in scan_licenses(docs).collect()) == sorted(
        (r.doc_id or -1, len(words.findall(low(r.text)))) for r in docs.collect())
    assert scan_licenses(none).count() == 0 and len(PHRASES) == 3


def test_notices_need_their_own_license_name(spark):
    texts = ["Released under the Apache License", "Licensed under the Eclipse License, Version 2.0", f"{prose(1, 30)} {NOTICES[7][1]}, subject to",
             NOTICES[5][1].upper(), "licensed under the apache license version 2"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == ["", "", "mit", "isc", "apache"]


def test_notices_match_a_search_of_every_block(spark):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    draw = random.Random(2)
    texts = []
    for i in range(300):
        # Made-up texts: a notice that lost some words, gained others, or was shuffled, between other words.
        own = words.findall(NOTICES[i % len(NOTICES)][1].lower())
        own = [w for w in own if draw.random() > i % 4 / 10]
        own = [x for w in own for x in ([w, prose(i, 1)] if draw.random() < 0.2 * (i % 3) else [w])]
        texts.append(" ".join([prose(i, 9), *(draw.sample(own, len(own)) if i % 5 == 0 else own), prose(i + 1, 9)]))

    def plain(text: str) -> str:
        own, labels = words.findall(text.lower()), {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {text.lower()} "}
        for label, notice, named in NOTICES:
            wanted, named = words.findall(notice.lower()), set(words.findall(named))
            for start in range(len(own)):
                held = set(own[start : start + int(1.5 * len(wanted))]) & set(wanted)
                if len(held) >= 0.8 * len(set(wanted)) and named <= held:
                    labels.add(label)
        return ",".join(sorted(labels))

    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    got = {r.doc_id: r.labels for r in found.collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert 60 < sum(not labels for labels in got.values()) < 240


def test_fingerprints_estimate_and_merge(docs, texts, none):
    made = {r.text: r.f for r in fp.add_fingerprints(docs, {"f": "text"}).collect()}
    base, close, far = texts[20][1], texts[22][1], texts[5][1]
    plain = lambda t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    true = len(plain(base) & plain(close)) / len(plain(base) | plain(close))
    assert abs(fp.resemblance(made[base], made[close]) - true) < 0.1
    assert fp.resemblance(made[base], made[far]) == 0
    assert made[base] == made[base.upper()] and made[None] == made[""] == ""
    both = fp.merge([made[base], made[far]])
    assert fp.containment(made[far], both) > 0.7 > fp.containment(both, made[far])
    assert abs(fp.distinct_shingles(both) - len(plain(base) | plain(far))) < 80
    assert fp.distinct_shingles(made["two words"]) == 1
    assert fp.add_fingerprints(none, {"f": "text"}).count() == 0


def test_languages_of_held_out_documents(spark, docs, none):
    # Two invented languages with letters of their own.
    rows = [(i, prose(i, 30, "bdgklmnprst" if i % 2 else "fhjvwxzñç"), "aa" if i % 2 else "bb") for i in range(300)]
    own = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("out", held_out(F.col("doc_id"), 4, 2))
    model = train_language_model(own.where("not out"))
    found = own.where("out").withColumn("p", identify_languages(own, model))
    assert found.count() > 30 and found.where("lang <> p.lang_pred or p.score not between 0 and 1").count() == 0
    odd = docs.select("doc_id", identify_languages(docs, model).alias("p")).where("doc_id in (25, 26, 27)")
    assert {tuple(r.p) for r in odd.collect()} == {(UNKNOWN, 0.0)}
    untaught = train_language_model(none)
    assert {r[0] for r in docs.select(identify_languages(docs, untaught)["lang_pred"]).collect()} == {UNKNOWN}


def test_unplaced_texts_go_and_missing_languages_are_named(spark):
    # Two invented languages, some texts of them without a label, and texts in a third.
    letters = {"aa": "bdgklm", "bb": "fhjvwx"}
    rows = [(i, prose(i, 60, letters[lang]), None if i % 20 < 2 else lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    rows += [(i, prose(i, 60, "cñpqßz").translate(str.maketrans("aeiou", "åøæœý")), None) for i in range(400, 420)]
    kept = corpus_pipeline.language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ("aa", "bb")[i % 2] for i in range(400)}


def test_language_model_counts_and_gain(spark, docs, texts, none):
    # The same words in a fixed order half of the time, so that context helps.
    rows = [(i, " ".join(["sun moon star sky"] * 10 + [prose(i, 20, "bd")])) for i in range(200)] + texts
    own = spark.createDataFrame(rows, "doc_id long, text string").withColumn("out", held_out(F.col("doc_id"), 7, 2))
    tokens = lambda t: (t or "").encode().lower().split() + ["end"]
    scored = score_texts(own, "out")
    seen = Counter(w for r in own.where("not out").collect() for w in tokens(r.text))
    total, distinct = sum(seen.values()), len(seen)
    wanted = sorted((r.doc_id or -1, len(tokens(r.text)), sum(seen[w] > 0 for w in tokens(r.text)), total,
                     round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens(r.text)), 5)) for r in own.collect())
    got = scored.collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == wanted
    test = [r for r in got if r.held_out]
    assert sum(r.score for r in test) > sum(r.base_score for r in test)
    assert score_texts(none.withColumn("out", F.lit(False)), "out").count() == 0


def plain_model_scores(texts: list[str], vocabulary: lm.Vocabulary) -> list[float]:
    """The model's scores of its own training texts, token by token and without any arrays of them."""
    def tokens(text: str) -> list[tuple[int, tuple, int]]:
        data = np.frombuffer(text.encode(), np.uint8)
        words, _, classes, rows = lm._sequence(data, np.array([0, len(data)]), vocabulary)
        return list(zip(classes.tolist(), zip(*(r.tolist() for r in rows)), words.tolist()))

    share, every = vocabulary.class_shares, [tokens(t) for t in texts]
    after, seen, words = Counter(), Counter(), Counter()
    for own, rows, word in (t for text in every for t in text):
        words[word] += 1
        for row in rows:
            after[row, own] += 1
            seen[row] += 1

    def evidence(row: int, c: int, less: int = 0) -> float:
        return math.log(((after[row, c] - less) / share[c] + 5) / (seen[row] + 5))

    slope, bend = np.zeros(3), 100 * np.eye(3)
    for own, rows, _ in (t for text in every for t in text):
        marks = np.array([[evidence(row, c, c == own) for c in range(lm.CLASSES)] for row in rows])
        chances = share * np.exp(0.5 * marks.sum(axis=0))
        chances /= chances.sum()
        mean = marks @ chances
        slope += marks[:, own] - mean
        bend += (marks * chances) @ marks.T - np.outer(mean, mean)
    trust = 0.5 + np.linalg.solve(bend, slope)
    types = Counter(own for own, _ in {(own, word) for text in every for own, _, word in text})
    totals = Counter(own for text in every for own, _, _ in text)
    scores = []
    for text in every:
        total = 0.0
        for own, rows, word in text:
            chances = share * np.exp([sum(t * evidence(row, c) for t, row in zip(trust, rows)) for c in range(lm.CLASSES)])
            total += math.log10(chances[own] / chances.sum() * (words[word] + 1) / (totals[own] + types[own] + 1))
        scores.append(total)
    return scores


def test_model_scores_match_plain_training_however_texts_are_dealt(spark, monkeypatch):
    texts = [" ".join(["sun moon star sky"] * (i % 4) + [prose(i, 12, "bdk")]) for i in range(30)]
    kept, vocabulary = [], lm._vocabulary
    monkeypatch.setattr(lm, "_vocabulary", lambda counts: kept.append(vocabulary(counts)) or kept[-1])
    own = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, out boolean")
    for parts in (1, 7):
        got = [r.score for r in score_texts(own.repartition(parts), "out").orderBy("doc_id").collect()]
        assert np.allclose(got, plain_model_scores(texts, kept[-1][0]), rtol=1e-4)


def test_shortages_go_to_siblings_first():
    assert share_out(100, {"a": 1, "b": 1, "c": 2}, {"a": 10, "b": 90, "c": 90}) == {"a": 10, "b": 30, "c": 60}
    leaves = {("web", "en", "x"): 10, ("web", "de", "y"): 500, ("book", "en", "z"): 500}
    got = leaf_budgets(leaves, [{"web": 1, "book": 1}, {}, {}], 400, 2)
    assert got == {("web", "en", "x"): 20, ("web", "de", "y"): 180, ("book", "en", "z"): 200}


def test_mixture_takes_prefixes_of_epochs(spark, docs, none):
    rows = [(i, prose(i, 10), "small" if i < 20 else "large") for i in range(520)]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(own, {"source": F.col("source")}, [{"small": 1, "large": 4}], share=0.5).select("source", "mix.copies", "mix.n_tokens")
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("n_tokens"))).collect()}
    assert abs(taken["small"] - 520) <= 10 and abs(taken["large"] - 2080) <= 10
    assert {r[0] for r in mixed.where("source = 'small'").select("copies").distinct().collect()} <= {2, 3}
    assert mix_sources(docs, {"source": F.col("source")}, [{}]).count() == docs.count()
    assert mix_sources(none, {"source": F.col("source")}, [{}]).count() == 0


def test_unnamed_values_share_a_weight_by_their_tokens():
    leaves = {("en",): 1000, ("it",): 300, ("",): 100}
    assert leaf_budgets(leaves, [{"en": 3, OTHERS: 1}], 800) == {("en",): 600, ("it",): 150, ("",): 50}
    assert leaf_budgets(leaves, [{"en": 3}], 800) == {("en",): 800, ("it",): 0, ("",): 0}


def test_other_and_missing_languages_stay_in_the_mixture(spark):
    langs = ["en", "de", "fr", "es"] * 24 + ["it", None, "it", None]
    rows = [(i, prose(i, 50), lang, "s") for i, lang in enumerate(langs)]
    mixed = mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert mixed.where("lang is null or lang = 'it'").where("mix.copies > 0").count() == 4


def test_large_leaf_with_whole_epochs_only(spark):
    # So many documents that some fall into the first of a leaf's parts.
    own = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    for weights, copies in (({"s": 1}, 4), ({"other": 1}, 0)):
        mixed = mix_sources(own, {"source": F.col("source")}, [weights], share=4.0)
        assert [tuple(r) for r in mixed.groupBy("mix.copies").count().collect()] == [(copies, 40_000)]


def test_mixture_is_as_large_as_the_corpus(spark):
    # Languages as the mixture wants them, so that none has to lose documents.
    langs = ["en"] * 80 + ["de", "fr", "es"] * 40 + ["it"] * 20
    rows = [(i, prose(i, 50), lang, "s") for i, lang in enumerate(langs)]
    mixed = mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert 10_900 <= mixed.agg(F.sum(F.col("mix.copies") * F.col("mix.n_tokens"))).first()[0] <= 11_000
