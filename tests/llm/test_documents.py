"""Operators on whole documents against plain-Python versions, with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanscape.llm.decontamination import clean_documents, contamination
from spanscape.llm.language_id import BUCKETS, LanguageModel, fit_languages, identify_languages, middles
from spanscape.llm.line_dedup import drop_repeated_passages
from spanscape.llm.near_duplicates import SignatureTree, near_duplicates, one_of_each
from spanscape.llm.shingles import shingle_set
from spanscape.llm.toxicity import LEAST_SURPRISE, blank_others, explained, fit_toxicity, score_toxicity, votes

DOCS = "doc_id bigint, text string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdeé", k=4)) for _ in range(n)]


def components(sets, similar):
    """Smallest id reachable over pairs of sets that are similar."""
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and label[a] != label[b] and similar(sets[a], sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: near copies of a few originals, and odd rows."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        base = made_up_words(rng, rng.randint(8, 90))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = "changed"
            rows.append(" ".join(text))
    rows += [None, "", " \t\n", "one", "ONE", "one two three four", "one  two\nthree four", "É b c d e", "é b c d e"]
    return list(enumerate(rows))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard_75(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = {i: shingles(text) for i, text in copies}
    expected = components(sets, jaccard_75)
    docs = spark.createDataFrame(copies, DOCS).withColumn("n_shingles", F.lit("clash")).withColumn("id", F.lit(-1))
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i, _ in copies}
    kept = {r.doc_id for r in one_of_each(docs).collect()}
    assert kept == set(expected.values())


def test_copies_go_whatever_their_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(made_up_words(rng, 40)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, c + " end"), (None, d), (None, d), (2, None)]
    kept = [tuple(r) for r in one_of_each(spark.createDataFrame(rows, DOCS)).collect()]
    assert Counter(kept) == Counter([(1, a), (2, b), (3, c + " end"), (None, d), (2, None)])


def test_benchmark_passages_go_whatever_their_ids(spark):
    rng = random.Random(7)
    known, nameless, own = (" ".join(made_up_words(rng, 20)) for _ in range(3))
    rows = [(1, own), (1, f"{own} {known}"), (None, f"{known} {own}"), (2, f"x {nameless}"), (None, own), (3, None)]
    benchmark = spark.createDataFrame([(1, known), (None, nameless)], "item_id bigint, text string")
    kept = [tuple(r) for r in clean_documents(spark.createDataFrame(rows, DOCS), benchmark).collect()]
    assert Counter(kept) == Counter([(1, own), (None, own), (3, None)])


def test_large_clusters_are_compared_block_by_block(spark, copies, monkeypatch):
    monkeypatch.setattr("spanscape.llm.near_duplicates.BLOCK_SHINGLES", 60)
    expected = components({i: shingles(text) for i, text in copies}, jaccard_75)
    found = near_duplicates(spark.createDataFrame(copies, DOCS)).collect()
    assert {r.id: r.component_id for r in found} == expected


def test_signature_tree_joins_what_brute_force_joins():
    rng = random.Random(5)
    base = made_up_words(rng, 60)
    texts = [" ".join(w if rng.random() > 0.03 else "x" for w in base) for _ in range(150)]
    sets = {i: set(shingle_set(t).tolist()) for i, t in enumerate(texts)}
    tree = SignatureTree([shingle_set(t) for t in texts], list(range(len(texts))), 75)
    expected = components(sets, jaccard_75)
    groups = Counter(tree.top(i) for i in range(len(texts)))
    assert sorted(groups.values()) == sorted(Counter(expected.values()).values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0
    assert contamination(empty, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert identify_languages(empty, fit_languages(empty.withColumn("lang", F.lit("xx")))).count() == 0
    assert score_toxicity(empty, fit_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(9)
    items = [" ".join(made_up_words(rng, n)) for n in (30, 12, 10, 9, 4, 1)] + [None, "", "..."]
    docs = [None, "", "?!", items[0].upper(), "x, " + items[1] + "; y"]
    for item in items[:6]:
        words = item.split()
        docs += [" ".join(made_up_words(rng, 20) + words[1:] + words[:9] + words + words), " ".join(words[:9])]
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = item_words(item)
        n = min(10, len(words))
        for start in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[start : start + n])].add(str(i))
    expected = {}
    for i, text in enumerate(docs):
        words, hit, found = item_words(text), set(), set()
        for start in range(len(words)):
            for n in range(1, 11):
                run = tuple(words[start : start + n])
                if len(run) == n and run in windows:
                    hit |= set(range(start, start + n))
                    found |= windows[run]
        expected[i] = (len(words), len(hit), sorted(found))
    table = spark.createDataFrame(list(enumerate(docs)), DOCS).withColumn("item", F.lit(0))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination(table, benchmark).collect()} == expected
    clean = {r.doc_id for r in clean_documents(table, benchmark).collect()}
    assert clean == {i for i, (_, hit, _) in expected.items() if not hit}


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = "first line\nsecond line\n\n third line \nfourth line"
    docs = [
        (1, f"intro\n{passage}\nend"),
        (2, f"{passage}\nown line"),
        (3, "first line\nsecond line\nother"),
        (4, f"{passage}\nx\n{passage}"),
        (5, None),
        (6, ""),
    ]
    found = drop_repeated_passages(spark.createDataFrame(docs, DOCS).withColumn("n_removed", F.lit("clash")))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[1] == docs[0][1] and texts[3] == docs[2][1]
    assert texts[2].split("\n")[-1] == "own line" and "first line" not in texts[2] and "fourth" not in texts[2]
    assert texts[4].replace("\n", "") == "x"
    assert texts[5] is None and texts[6] == ""


def test_short_toxic_words_are_found_in_disguise(spark):
    """Texts and the insult are made up for the test."""
    rng = random.Random(3)
    words = ["the", "green", "house", "stands", "here", "glass", "there", "a", "doctor", "pilot"]
    rows = [(i, " ".join([*rng.choices(words, k=20), *["ass"] * (i % 5 == 0)]), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs)
    for text in ("a s s", "an a$$", "an a$$$", "t h e a s s"):
        assert model.score(text) >= 0.7, text
    for text in ("g l a s s", "a glass$$$", "t h e g l a s s"):
        assert model.score(text) < 0.7, text


def test_passages_inside_paragraphs_are_cut(spark):
    rng = random.Random(8)
    passage = " ".join(made_up_words(rng, 60))
    shouted = re.sub("[a-z]", lambda m: m.group().upper(), passage)
    around = [[" ".join(made_up_words(rng, 40)) for _ in range(2)] for _ in range(4)]
    docs = [(i, f"{before} {passage if i else shouted} {after}") for i, (before, after) in enumerate(around)]
    docs += [(3, docs[3][1]), (3, " ".join(made_up_words(rng, 90))), (None, passage), (9, "é " * 50)]
    found = drop_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _ in docs)
    texts = [(r.doc_id, r.text) for r in found]
    assert all(row in texts for row in (docs[0], *docs[5:]))
    for i in (1, 2, 3):
        before, after = around[i]
        text = next(t for j, t in texts if j == i and t.startswith(before))
        assert text.endswith(after) and len(text.split()) <= 80 + 20


def test_languages_of_held_out_rows(spark):
    """Made-up languages that differ in their letters."""
    rng = random.Random(1)
    letters = {"aa": "abcdeo", "bb": "uvwxyz"}
    rows = [
        (i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang)
        for i, lang in enumerate(rng.choices(["aa", "bb"], k=200))
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs.filter("doc_id < 100"))
    found = identify_languages(docs, model).filter("id >= 100").collect()
    assert all(r.lang_pred == rows[r.id][2] and not r.rejected and 0 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 3!"), (3, "漢字漢字漢字"), (3, "漢字漢字漢字")], DOCS)
    odd = sorted((r.id, r.lang_pred if r.id < 3 else None, r.rejected) for r in identify_languages(odd, model).collect())
    assert odd == [(0, "und", True), (1, "und", True), (2, "und", True), (3, None, True), (3, None, True)]


def test_centroids_lie_in_the_middle_of_all_texts(spark):
    """Made-up texts, many more than the search for centroids starts from."""
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(10)), "aa") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    plain = LanguageModel(["aa"], np.eye(1, BUCKETS), np.ones(BUCKETS), np.zeros(1))
    middle = sum(plain.vector(text) for _, text, _ in rows)
    assert np.allclose(middles(docs.select("lang", "text"), plain), middle / np.linalg.norm(middle), atol=1e-6)
    # Whatever the search starts from, the centroids' texts are all texts.
    model = fit_languages(docs, starts_per_language=30)
    nearest = [int((model.centroids @ model.vector(text)).argmax()) for _, text, _ in rows]
    for i, centroid in enumerate(model.centroids):
        own = sum(model.vector(text) for (_, text, _), place in zip(rows, nearest) if place == i)
        assert centroid @ own / np.linalg.norm(own) > 0.95


def test_every_language_is_learned_from_few_starts(spark):
    """Made-up languages, each of letters of its own."""
    rng = random.Random(6)
    letters = {f"l{n}": "abcdefghijklmnopqrstuvwx"[2 * n : 2 * n + 2] for n in range(12)}
    texts = [(lang, " ".join("".join(rng.choices(own, k=5)) for _ in range(20))) for lang, own in letters.items() for _ in range(15)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs, starts_per_language=1)
    assert set(model.languages) == set(letters)
    assert all(model.identify(text)[0] == lang for lang, text in texts)


def test_paragraphs_in_languages_that_were_not_learned_are_rejected(spark):
    """Learned texts are shuffled words of two paragraphs; all paragraphs are made up for the test."""
    learned = {
        "en": "the old mill at the edge of the village was repaired last year and now visitors can watch how the grain "
        "is ground on saturdays the miller sells bread that is baked in the small oven behind the house while children "
        "play near the river and their parents talk about the weather",
        "de": "die alte mühle am rand des dorfes wurde im letzten jahr repariert und nun können besucher sehen wie das "
        "korn gemahlen wird am samstag verkauft der müller brot das im kleinen ofen hinter dem haus gebacken wird "
        "während kinder am fluss spielen und ihre eltern über das wetter reden",
    }
    foreign = [
        "De oude molen aan de rand van het dorp werd vorig jaar hersteld, en nu kunnen bezoekers zien hoe het graan "
        "wordt gemalen. Op zaterdag verkoopt de molenaar brood dat in de kleine oven wordt gebakken.",
        "Il vecchio mulino ai margini del paese è stato riparato l'anno scorso, e ora i visitatori possono vedere come "
        "si macina il grano. Il sabato il mugnaio vende il pane cotto nel piccolo forno dietro la casa.",
        "Stary młyn na skraju wsi został naprawiony w zeszłym roku, a teraz goście mogą zobaczyć, jak miele się zboże. "
        "W soboty młynarz sprzedaje chleb, który piecze w małym piecu za domem.",
    ]
    rng = random.Random(4)
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "de"])
        rows.append((i, " ".join(rng.choices(learned[lang].split(), k=rng.choice([3, 10, 40, 120]))), lang))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs.filter("doc_id < 300"))
    found = identify_languages(docs.filter("doc_id >= 300"), model).collect()
    assert sum(r.rejected for r in found) <= 2 and all(r.lang_pred == rows[r.id][2] for r in found)
    assert all(r.rejected for r in identify_languages(spark.createDataFrame(list(enumerate(foreign)), DOCS), model).collect())


def test_copies_without_a_label_take_no_share_of_the_vote(spark):
    docs = spark.createDataFrame([(i, "one two three four five six seven") for i in range(10)], "id bigint, text string")
    found = votes(docs, docs.filter("id < 2").select("id")).collect()
    assert sorted((r.id, r.vote) for r in found) == [(0, 0.5), (1, 0.5)]


def test_few_words_are_left_to_count_if_few_are_wanted(spark):
    words = spark.createDataFrame([(f"w{i % 5000}",) for i in range(10_000)] + [(None,)], "word string")
    wanted = spark.createDataFrame([("w7",), ("w8",), ("absent",), (None,)], "word string")
    counts = {r.word: r["count"] for r in blank_others(words, "word", wanted).groupBy("word").count().collect()}
    assert counts["w7"] == counts["w8"] == 2
    assert sum(counts.values()) == 10_001 and len(counts) < 20
    assert blank_others(words, "word", wanted.limit(0)).dropna().count() == 0


def test_toxic_evidence_equals_brute_force(spark):
    """Rows have null, empty and repeated texts, ids and labels; the texts and insults are made up for the test."""
    rng = random.Random(11)
    common = made_up_words(rng, 150)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        insult = rng.choice(["wombler", "womblers", "gr1mpf", "drazzle"]) if toxic or i % 50 == 1 else "plain"
        docs.append((i, " ".join([*rng.choices(common, k=12), insult])))
        labels.append((i, int(toxic)))
    docs += [docs[6], (7, "another text with the same id"), (600, None), (601, ""), (None, "wombler"), (602, "1 2 3")]
    labels += [(6, 1), (12, 0), (600, 1), (601, 0), (None, 1), (5, None), (999, 1)]
    table = spark.createDataFrame(docs, DOCS)
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity(table, marks)

    marked = marks.dropna().selectExpr("doc_id AS id", "toxic")
    shares = votes(table.withColumnRenamed("doc_id", "id"), marked)
    share = {r.id: r.vote for r in shares.collect()}
    tallies, total = defaultdict(lambda: [0.0, 0.0]), [0.0, 0.0]
    for i, toxic in labels:
        for text in [text for j, text in docs if i is not None and j == i and toxic is not None and i in share]:
            total[toxic] += share[i]
            for feature in model.features(model.words(text)):
                tallies[feature][toxic] += share[i]
    rate, weights, toxic_texts = total[1] / sum(total), {}, {}
    for feature, (good, bad) in tallies.items():
        n, rest = good + bad, max(good, 1e-9)
        if bad > n * rate:
            surprise = bad * math.log(bad / (n * rate)) + rest * math.log(rest / (n * (1 - rate)))
            if surprise >= LEAST_SURPRISE:
                weights[feature] = math.log((bad + 0.5) / (total[1] + 1) / ((good + 0.5) / (total[0] + 1)))
                toxic_texts[feature] = bad
    for feature in explained(toxic_texts, weights):
        del weights[feature]
    assert "wombler" in tallies and len(weights) > 2
    assert model.weights == pytest.approx(weights)


def test_rare_toxic_words_are_learned_from_many_labels(spark):
    """All labels count, however many there are; the texts and insults are made up for the test."""
    rng = random.Random(5)
    letters = "bcdfghklmnprstvz"
    rows = [(i, " ".join("".join(rng.choices(letters, k=3)) for _ in range(6)), 0) for i in range(40_000)]
    for i in range(0, 40_000, 4000):
        rows[i] = (i, rows[i][1] + " wombler", 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(8)
    model = fit_toxicity(docs, docs)
    assert np.isclose(model.prior, math.log(11 / (40_000 - 10 + 1)), atol=0.01)
    assert "wombler" in model.weights


def test_toxic_words_are_found_in_disguise(spark):
    """Texts and insults are made up for the test."""
    rng = random.Random(2)
    words = ["the", "green", "house", "stands", "here", "and", "there", "idle", "doctor", "pilot"]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=20)
        if i % 5 == 0:
            text[rng.randrange(20)] = "idiot"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs.filter("doc_id < 300"))
    scores = {r.id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 300)
    for text in ("an 1d1ot", "IDIOOOOT!", "i d i o t", "id!ot", "i.d.i.o.t"):
        assert model.score(text) >= 0.7, text
    spaced = ("what a i d i o t", "g r e e n i d i o t", "i d ! o t", "i d i o t !", "i, d i o t", "1 d i 0 t h e r e")
    for text in (*spaced, "!diot", "idio+", "an idio+!"):
        assert model.score(text) >= 0.7, text
    for text in ("g r e e n h o u s e", "i d l e", "the pilot!", "green*** house$$$", "1 2 3 4 5"):
        assert model.score(text) < 0.7, text
    assert model.score(None) == model.score("") < 0.7
    assert model.score("a b2b pilot, 2nd floor") < 0.7
