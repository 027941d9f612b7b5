"""Near duplicates, phrases and filter interactions against plain computations. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import filter_interactions, minhash, personal_data, phrases, source_mixing, toxicity_chain, vector_search

BLANKS = "[^\x20\x09-\x0d]+"
ODD = [None, "", "   ", "one", "One", "é ñ x 1.2.3.4", "word " * 3000, "\n\n\n", "aaaa" * 20000]
DOCS = "doc_id bigint, text string, lang string, bucket string, n string"


def prose(seed, n, letters="abcdefghijklmno"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, 8))) for _ in range(n))


def docs(spark, texts, lang=lambda i: "en"):
    return spark.createDataFrame([(i, t, lang(i), "x", "y") for i, t in enumerate(texts)], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_classes(texts, percent):
    words = [re.findall(BLANKS, lower(t)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, n) for i, n in enumerate([6, 9, 12, 40, 80, 300])]
    edited = [" ".join(w for j, w in enumerate(b.split()) if (j + i) % (17 * k)) for i, b in enumerate(base) for k in (1, 2, 3, 4)]
    texts = [*ODD, *base, *edited, *(b + " end" for b in base), base[3].upper()]
    rows = docs(spark, texts)
    got = {r.doc_id: r for r in minhash.near_duplicates(rows.union(rows.where("doc_id = 3"))).collect()}
    want = plain_classes(texts, 85)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == want
    assert all(got[i].kept == (r == i) for i, (_, r) in enumerate(want))


def test_chains_and_shared_passages_keep_every_link(spark):
    """Neighbours in a chain are similar, its ends are not; texts around one long passage share buckets but no link."""
    words = prose(5, 200).split()
    chain = [" ".join([f"new{j}" for j in range(5 * i)] + words[5 * i :]) for i in range(30)]
    passage = prose(6, 160)
    around = [passage + " " + prose(100 + i, 40 if i % 3 else 14) for i in range(40)]
    got = [r.component_id for r in minhash.near_duplicates(docs(spark, chain + around)).orderBy("doc_id").collect()]
    assert got == [r for _, r in plain_classes(chain + around, 85)]


def test_signatures_of_short_texts_estimate_similarity():
    pick = np.random.default_rng(1)
    shared = pick.integers(-(2**63), 2**63, 6)
    agree = [np.mean(minhash.signature(np.sort(shared)) == minhash.signature(np.sort(np.append(shared, x)))) for x in pick.integers(-(2**63), 2**63, 60)]
    assert abs(np.mean(agree) - 6 / 7) < 0.03


def plain_collocations(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least or any(100 * f[x] >= 50 * a for x in f if len(phrase) == 2 and len(x) == 3 and f[x] >= least and phrase in (x[:2], x[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("proposed", [1, 2, 10**9])
def test_collocations_match_plain_counts(spark, monkeypatch, proposed):
    """The last case proposes nothing, so that everything is found by passes that widen the border."""
    monkeypatch.setattr(phrases, "PROPOSED", proposed)
    monkeypatch.setattr(phrases, "GATHERED", 50)
    pick = random.Random(3)
    vocabulary = ["Ab", "ab", "é", "cd", "x1", "(z)", "of", "the", "the", "ü-b"]
    texts = ["".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n"]) for _ in range(60)) for _ in range(40)]
    texts += [*ODD, "a a a a a a a a a a a a", None]
    lang = lambda i: ["en", "fr", None][i % 3]
    got = phrases.top_collocations(docs(spark, texts, lang), top=25, least=8).collect()
    assert sorted(map(tuple, got)) == plain_collocations([(t, lang(i)) for i, t in enumerate(texts)], 25, 8)


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3 * 10**12
    counts = spark.createDataFrame([("en", "", 9 * n), ("en", "a", n), ("en", "b", n + 1), ("en", "a b", n - 1)], "lang string, phrase string, n bigint")
    assert phrases.collocations(counts).first().score == 10**6 * (n - 1) ** 2 // (n * (n + 1))


def test_filter_steps_and_shapley_match_all_orders(spark):
    pick = random.Random(8)
    shout = lambda t: t.title() if pick.random() < 0.3 else t
    texts = [shout(prose(i % 50, pick.choice([20, 150, 250]), pick.choice(["ab", "abcdefgh"]))) + pick.choice(["", "", "$", "\n|"]) for i in range(120)]
    texts += [*ODD, *texts[:20]]
    lang = lambda i: ["en", None, "fr", ""][i % 4]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, len(texts), 2)] + [(4, 1, 0), (None, 1, 1), (10**6, 1, 1)]
    judged = filter_interactions.judged_documents(docs(spark, texts, lang), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    limits = {"A": F.expr("n_words < 200"), "B": F.expr("100 * n_distinct < 50 * n_words"), "C": F.expr("100 * n_capitals > 3 * n_chars"), "D": F.col("has_symbols"), "E": F.col("repeated")}
    got = filter_interactions.filter_interactions(judged, limits, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("is_toxic")})

    good, toxic = ({i for i, *y in labels if y[k] == 1} for k in (0, 1))
    fails, first = {}, {}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(BLANKS, text)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), first.setdefault(text, i) < i]
        fails[i] = {x for x, bad in zip("ABCDE", tests, strict=True) if bad}
    want, total = {}, Counter()
    for part in ("en", "", "fr"):
        own = [i for i in fails if (lang(i) or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, x in enumerate(order, 1):
                out = {i for i in left if x in fails[i]}
                failing = [i for i in own if x in fails[i]]
                left -= out
                total[part, x] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), len(failing) - len(out), sum(fails[i] == {x} for i in own), len(out & good), len(out & toxic)]
    rows = {tuple(r)[:3]: [*tuple(r)[3:]] for r in got.collect()}
    assert rows == {k: [*v, total[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_empty_tables_give_empty_counts(spark):
    none = docs(spark, ["a"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    audit = filter_interactions.filter_interactions(filter_interactions.judged_documents(none, labels), {"A": F.col("repeated")}, F.col("lang"), {})
    assert [x.count() for x in (minhash.near_duplicates(none), phrases.top_collocations(none), audit)] == [0, 0, 0]


def test_small_and_large_vectors_find_their_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(300, 8))
    scales = [1e-25, 1, 1e25]
    rows = spark.createDataFrame([(i, (v * scales[i % 3]).tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, int(j)) for q in range(0, 300, 50) for j in [j for j in np.argsort(-(unit @ unit[q])) if j != q][:5]}
    assert len(got & want) >= 0.9 * len(want)


def test_nothing_is_toxic_without_labels(spark):
    texts = docs(spark, ["a b", "c d", "", None])
    chain = toxicity_chain.table_chain(texts, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))
    assert [r.toxic for r in toxicity_chain.toxicity(texts, chain).collect()] == [False] * 4


def test_mixes_reach_entropies_below_the_natural_one(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens bigint")
    power = source_mixing.mixing_power(sources, repeats=None, entropy=0.2)
    share = np.array([900, 90, 10]) ** power
    share /= share.sum()
    assert power > 1 and abs(-(share * np.log(share)).sum() - 0.2) < 1e-3


def test_texts_full_of_personal_data_are_masked(spark):
    """Made-up addresses, 2,000 in one text."""
    text = " ".join(f"a{i}@b.example 10.0.{i % 256}.{i % 100}" for i in range(1000))
    rows = docs(spark, [text, None, "", "nothing"])
    found = personal_data.personal_data(rows).where("doc_id = 0").first()
    assert (found.n_email, found.n_ip) == (1000, 1000)
    places = [tuple(map(int, x.split(":")[1:])) for x in found.spans.split(",") if x[:2] in ("em", "ip")]
    assert [text[a:b] for a, b in places] == text.split(" ")
    assert [r.text for r in personal_data.masked(rows).orderBy("doc_id").collect()] == [" ".join(["[EMAIL] [IP]"] * 1000), None, "", "nothing"]
