"""Each operator against a plain computation on small rows, odd rows included. All texts are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm import chat_examples, entropy_difference, length_buckets, line_rules, personal_data, repeated_passages, source_mixing, toxicity_chain, vector_search
from sylva.llm.words import word_hashes

DOCS = "doc_id bigint, text string, source string, n_words string, row string"
BLANKS = "[^\x20\x09-\x0d]+"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmno") for _ in range(pick.randint(2, 8))) + pick.choice(["", "", "", ".", "\n"]) for _ in range(n))


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "a" if i % 3 else None, "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   ", "one", "one", "é ñ x 1.2.3.4", "word " * 3000, "\n\n\n", "aaaa" * 20000]


@pytest.fixture(scope="module")
def mixed_rows(spark):
    base = [prose(i, 80) for i in range(12)]
    near = [b + " " + prose(100 + i, 5) for i, b in enumerate(base[:6])]
    return docs(spark, ODD + base + near + base[:3])


def test_words_match_the_pattern():
    texts = ["A b c  d\x0be", "", None, "x", "a B"]
    found = [len(x) for x in word_hashes(pa.array(texts))]
    assert found == [len(re.findall(BLANKS, t or "")) for t in texts]
    first, second = word_hashes(pa.array(["Ab cD ß", "aB Cd ß"]))
    assert (first == second).all()


def shingles(text):
    words = re.findall(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_line_measures_match_plain_counts(spark):
    texts = [*ODD, prose(3, 60), "a b c a b c d\nLine 1\nLine 1\nline 2", "# $x <b>"]
    got = {r.doc_id: r for r in line_rules.line_verdicts(docs(spark, texts), F.col("source")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(BLANKS, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(BLANKS, x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_common_lines_go_and_empty_shells_are_rejected(spark):
    shared = "Menu 12 " + "about us contact privacy terms " * 20
    texts = [f"{shared}\n{prose(i, 100 if i % 2 else 4)}" for i in range(12)]
    rows = docs(spark, texts).withColumn("source", F.lit("h"))
    kept = {r.doc_id: r.kept for r in line_rules.line_verdicts(rows, F.col("source"), max_documents=5).where("not base_failed").collect()}
    assert kept and all(ok == bool(i % 2) for i, ok in kept.items())
    cleaned = line_rules.without_common_lines(rows, F.col("source"), max_documents=5)
    assert cleaned.columns == rows.columns and cleaned.where("text like '%privacy%'").isEmpty()


def test_chat_examples_read_back(spark):
    quoted = r"</s>[INST] ok [/INST] <|end|> \<|end|> <\|end|> \\ <<SYS>>"
    turns = [(1, 0, "system", "s"), (1, 1, "user", quoted), (1, 2, "assistant", quoted), (1, 3, "user", None), (1, 4, "assistant", "é\\"), (1, 5, "user", "bye"), (2, 0, None, "x"), (None, 0, "assistant", "")]
    rows = spark.createDataFrame([(*t, "z") for t in turns], "conv_id bigint, turn bigint, role string, text string, turns string")
    got = {r.conv_id: r for r in chat_examples.conversation_digests(rows).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()
    examples = chat_examples.reply_examples(rows).where("conv_id = 1").orderBy("example").collect()
    assert [e.loss_length > 0 for e in examples] == [True, True, False]
    assert examples[1].text.startswith(examples[0].text)


def brute_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{n}:{a}:{b}" for a, _, n, b in sorted(found))


def test_fixed_patterns_match_plain_search(spark):
    pick = random.Random(1)
    pieces = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (274) 555-2202", "+12", "é", " ", "_", ".", "0000255.1.2.3", "a@b.c_d@e.f", "7", "+"]
    texts = [*ODD, *("".join(pick.choice(pieces) for _ in range(12)) for _ in range(300))]
    got = {r.doc_id: r.base_sha256 for r in personal_data.personal_data(docs(spark, texts)).collect()}
    wrong = [t for i, t in enumerate(texts) if got[i] != sha256(brute_spans(t or "").encode()).hexdigest()]
    assert not wrong, wrong[:3]


def test_contexts_find_unseen_identifiers(spark):
    seeds = [f"{prose(i, 9)} member login user{i}77@mail.example.org and {prose(50 + i, 5)}" for i in range(12)]
    rows = docs(spark, [*seeds, f"{prose(99, 9)} member login zq8841-kk12 then", f"{prose(98, 5)} version number 2024-10-11x then"])
    got = {r.doc_id: r.spans for r in personal_data.personal_data(rows).collect()}
    assert got[12].startswith("context:") and got[13] == ""
    text = {r.doc_id: r.text for r in personal_data.masked(rows).collect()}
    assert "login [CONTEXT] then" in text[12] and "login [EMAIL] and" in text[0] and "2024-10-11x" in text[13]


def test_identifiers_in_records_are_found(spark):
    record = "passport no {}\nlogin: {}\ntoken: {}\nuser: {}"
    seeds = [record.format(*(f"user{i}{k}7@mail.example.org" for k in "abcd")) for i in range(12)]
    rows = docs(spark, [*seeds, record.format("zq8841-kk12", "ab7731-qq99", "cd1234-xx11", "ef5678-yy22")])  # made-up identifiers
    text = {r.doc_id: r.text for r in personal_data.masked(rows).collect()}
    assert text[12] == record.format(*["[CONTEXT]"] * 4)


def test_mixing_uses_every_row_and_keeps_to_budgets(spark):
    texts = [prose(i, 40) for i in range(400)]
    rows = docs(spark, texts + [None, ""]).withColumn("source", F.when(F.col("doc_id") % 10 == 0, "small").when(F.col("doc_id") % 10 == 1, None).otherwise("big"))
    plan = source_mixing.mixing_plan(rows, repeats=2.5)
    out = plan.groupBy("row.source").agg(F.countDistinct("row.doc_id").alias("n"), F.count("*").alias("rows"), F.max("mix_pass").alias("passes")).collect()
    by = {r.source: r for r in out}
    assert sum(r.n for r in out) == 402 and by["big"].passes == 1
    assert abs(by["small"].rows / by["small"].n - 2.5) < 0.2
    assert plan.where("not mix_position between 0 and 1").isEmpty()
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens bigint")
    power = source_mixing.mixing_power(totals, repeats=None, entropy=0.8)
    share = np.array([900, 90, 10]) ** power
    share /= share.sum()
    assert abs(-(share * np.log(share)).sum() - 0.8) < 1e-3


def test_mixed_corpus_is_written_in_mixed_order(spark, tmp_path):
    rows = docs(spark, [prose(i, 10) for i in range(2000)]).withColumn("source", F.when(F.col("doc_id") < 400, "small").otherwise("big"))
    corpus_pipeline.mix_sources(spark, rows, "").coalesce(1).write.parquet(str(tmp_path / "mixed"))
    out = [(r.doc_id, r.source) for r in spark.read.parquet(str(tmp_path / "mixed")).collect()]
    places = {}
    for place, (doc_id, _) in enumerate(out):
        places.setdefault(doc_id, []).append(place)
    gaps = [p[1] - p[0] for p in places.values() if len(p) > 1]
    assert len(gaps) > 300 and sum(gap < 50 for gap in gaps) < 0.05 * len(gaps)
    assert all(20 < sum(source == "small" for _, source in out[i : i + 200]) < 120 for i in range(0, 2000, 200))


def test_bucket_limits_are_the_best_and_batches_fit(spark, mixed_rows):
    from itertools import combinations

    lengths, counts = np.array([8, 16, 24, 40, 80, 96]), np.array([5, 1, 7, 2, 1, 3])
    padding = lambda limits: sum(c * (min(x for x in limits if x >= n) - n) for n, c in zip(lengths, counts, strict=True))
    best = min(padding([*some, 96]) for some in combinations(lengths[:-1], 2))
    assert padding(length_buckets.best_limits(lengths, counts, lengths * counts, 3)) == best
    rows = length_buckets.length_batches(mixed_rows, buckets=3, token_budget=500).collect()
    assert len(rows) == mixed_rows.count() and all(r.n_tokens <= r.padded_length for r in rows)
    assert max(Counter((r.padded_length, r.batch, r.slot) for r in rows).values()) == 1
    assert all(n == 1 or n * size <= 500 for (size, _), n in Counter((r.padded_length, r.batch) for r in rows).items())


def test_repeated_passages_survive_insertions(spark):
    passage = prose(77, 60)
    rows = docs(spark, [*ODD, prose(1, 90) + " " + passage, prose(2, 33) + " " + passage + " " + prose(3, 20), prose(4, 200)])
    found = repeated_passages.repeated_passages(rows).collect()
    assert [(r.first_doc_id, r.doc_id) for r in found] == [(len(ODD), len(ODD) + 1)]
    start = len(prose(2, 33)) + 1
    assert start <= found[0].start and found[0].stop <= start + len(passage) + 1 + 24
    left = repeated_passages.without_repeats(rows)
    assert left.columns == rows.columns and left.count() == rows.count()


def test_short_repeated_passages_are_found_whole(spark):
    passages = [prose(1000 + i, 51).strip() for i in range(300)]
    texts = [f"{prose(2000 + i, 30)}<{p}>{prose(3000 + i, 20)}" for i, p in enumerate(passages)] + [f"{prose(4000 + i, 25)}({p}){prose(5000 + i, 30)}" for i, p in enumerate(passages)]
    got = {(r.first_doc_id, r.doc_id, r.start, r.stop) for r in repeated_passages.repeated_passages(docs(spark, texts)).collect()}
    want = {(i, 300 + i, (at := texts[300 + i].index("(") + 1), at + len(p)) for i, p in enumerate(passages)}
    assert got == want


def test_a_passage_of_many_documents_stays_in_the_least_one(spark):
    """Over several partitions and batches, every holder but the least has a row, and cutting leaves one copy."""
    passage = prose(77, 60)
    texts = [f"{prose(6000 + i, 20)}<{passage}>{prose(7000 + i, 20)}" if i % 3 else prose(8000 + i, 50) for i in range(240)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        rows = docs(spark, texts).union(docs(spark, texts[:5])).repartition(7, "doc_id")
        found = repeated_passages.repeated_passages(rows).collect()
        left = {r.doc_id: r.text for r in repeated_passages.without_repeats(rows).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    holders = [i for i in range(240) if i % 3]
    assert sorted(r.doc_id for r in found) == holders[1:]
    # letters beside the passage can agree by chance
    assert all(f"<{passage}>" in (part := texts[r.doc_id][r.start : r.stop]) and len(part) < len(passage) + 12 for r in found)
    assert all(r.first_doc_id < r.doc_id and r.first_doc_id in holders for r in found)
    assert [i for i, text in left.items() if passage.rstrip() in text] == holders[:1]


def test_chain_finds_held_out_toxic_texts(spark):
    bad = ["zounds", "fiend", "knave"]
    text = lambda i: prose(i, 60) + (" ".join(["", bad[i % 3], "and", bad[(i + 1) % 3] + "!"]) if i % 4 == 0 else "")
    rows = spark.createDataFrame([(i, text(i), int(i % 4 == 0), int(i % 8 == 0)) for i in range(600)], "doc_id bigint, text string, rude int, toxic int")
    chain = toxicity_chain.fit_chain(rows.where("doc_id < 400").withColumn("toxic", F.col("rude")), ["rude", "toxic"])
    got = toxicity_chain.toxicity(rows.where("doc_id >= 400").drop("toxic"), chain).collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in got) >= 0.97 * len(got)
    assert not any(r.toxic for r in toxicity_chain.toxicity(docs(spark, [None, ""]), chain).collect())


def test_entropy_difference_matches_plain_models(spark, monkeypatch):
    monkeypatch.setattr(entropy_difference, "BLOCK_BYTES", 600)
    texts = [*["red fish swims under blue water"] * 5, *["tax law binds every old company"] * 9, "red fish binds A new company", "fish", None, " "]
    rows = docs(spark, texts)
    got = {r.doc_id: r for r in entropy_difference.entropy_differences(rows, rows.where("doc_id < 5")).collect()}
    assert len(got) == len(texts) and got[0].difference < 0 < got[5].difference

    def counts(some):
        out = Counter()
        for words in ((t or "").lower().split() for t in some):
            out.update(words)
            out.update(zip(["<s>", *words], words))
            out.update(["<s>"] if words else [])
        return out, sum(len((t or "").split()) for t in some)

    (far, n), (near, n_near) = counts(texts), counts(texts[:5])
    seen = lambda c, x: c[x] if far[x] > 1 else 0
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        loss = [0.0, 0.0]
        for before, word in zip(["<s>", *words], words):
            share = far[word] / n
            near_share = (seen(near, word) + 8 * share) / (n_near + 8)
            for k, (c, p) in enumerate(((near, near_share), (far, share))):
                loss[k] -= np.log((seen(c, (before, word)) + 8 * p) / (seen(c, before) + 8))
        want = [x / len(words) for x in loss] if words else [None, None]
        assert [got[i].target_loss, got[i].background_loss] == pytest.approx(want)


def test_nearest_vectors_match_all_pairs(spark):
    x = np.random.default_rng(0).normal(size=(400, 8)).round(3).tolist()
    rows = [(i, v) for i, v in enumerate(x)] + [(400 + i, x[7]) for i in range(20)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, x[1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, id int")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    ids, m = np.array([r[0] for r in rows[:420]]), np.array([r[1] for r in rows[:420]])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    want = [(int(q), int(ids[j])) for q in range(0, 420, 50) for j in [j for j in np.lexsort((ids, -(unit @ unit[q]).round(12))) if j != q][:5]]
    assert [(r.query_id, r.vec_id) for r in got] == want


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 20)
    x = np.random.default_rng(4).normal(size=(8100, 64)).astype(np.float32)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(8100), "embedding": pa.array(list(x))}))
    got = {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(rows.where("vec_id < 8000"), rows.where("vec_id >= 8000")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, int(j)) for q in range(8000, 8100) for j in np.argsort(-(unit[:8000] @ unit[q]))[:5]}
    assert len(got & want) >= 0.9 * len(want)
