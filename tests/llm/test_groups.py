"""Operators over groups of rows: near copies, URL rules, language and toxicity models."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np

from corpus_rows import prose, table
from solarlens.llm import language, near_copies, toxicity, url_rules, vectors
from solarlens.llm.components import connected_components


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes(n, links):
    root = list(range(n))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def edited(text, every, word):
    words = text.split(" ")
    words[::every] = [word] * len(words[::every])
    return " ".join(words)


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (9, 8), (8, 7), (5, 5), (20, 30), (30, 25), (2, 1)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7, 9: 7, 20: 20, 25: 20, 30: 20}
    assert connected_components(links.limit(0)).count() == 0


def test_components_leave_no_shuffle_files(spark):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before, links = files(), spark.range(200).selectExpr("id a", "id + 1 b")
    assert connected_components(links).where("root = 0").count() == 201
    # The last count is the caller's own query, and files are removed in the background.
    for _ in range(50):
        left = {x.split("_")[1] for x in files() - before if x.startswith("shuffle_")}
        if len(left) <= 3:
            break
        time.sleep(0.2)
    assert len(left) <= 3


def test_near_copies_match_brute_force(spark):
    texts = [prose(i, 200) for i in range(12)]
    texts += [edited(texts[i % 6], 60 + 40 * (i % 4), f"new{i}") for i in range(24)] + texts[:3] * 3
    texts += ["one two three", "one two three", "one two  three", "one two four", "", "", None, None, texts[7] * 3]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    bags, links = [shingles(t) for t in texts], []
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            same = texts[i] == texts[j] and texts[i] is not None
            shared = sum((a & b).values())
            if same or (a and b and shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared)):
                links.append((i, j))
    docs = table(spark, rows)
    got = {r.doc_id: (r.class_id, r.kept) for r in near_copies.group_near_copies(docs).collect()}
    expected = classes(len(texts), links)
    assert {i: got[i][0] for i in got} == dict(enumerate(expected))
    assert all(kept == (i == root) for i, (root, kept) in got.items())
    left = near_copies.drop_near_copies(docs.union(docs.limit(3)))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("text is not null").collect()) == sorted({r for i, r in enumerate(expected) if texts[i] is not None})
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_alike_texts_are_linked_whatever_text_is_central(spark, monkeypatch):
    from pyspark.sql import functions as F

    # All texts share one bucket, so at most one of the groups is like its central member.
    monkeypatch.setattr(near_copies, "text_bands", lambda text: F.when(F.length(text) > 0, F.array(F.lit(1).cast("long"))))
    bases = [prose(i, 60 + 40 * i) for i in range(5)]
    bases += ["w " * 300 + bases[0], "one two three"]
    texts = bases + [t + " tail" for t in bases] + [edited(bases[3], 40, "x")] + [edited(bases[4], 12, "y"), bases[2] + " " + bases[1]]
    bags = [shingles(t) for t in texts]
    alike = [(i, j) for i, a in enumerate(bags) for j, b in enumerate(bags[:i]) if 5 * sum((a & b).values()) >= 4 * sum((a | b).values())]
    assert len(alike) > 6
    got = near_copies.group_near_copies(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(classes(len(texts), alike)))


def test_near_copies_read_each_text_in_one_python_step(spark, monkeypatch):
    plans = []

    def noted(df, stored=near_copies.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(near_copies, "stored", noted)
    texts = [edited(prose(1, 200), 20 + i, f"edit{i}") for i in range(30)]
    assert near_copies.group_near_copies(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).count() == 30
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_texts_at_the_threshold_share_a_bucket():
    import pyarrow as pa

    for i in (7717, 12039):
        pair = [" ".join([f"w{i}-{j}" for j in range(12)] + [last]) for last in ("here", "there")]
        assert near_copies.overlap(pa.array(pair[:1]), pa.array(pair[1:])).to_pylist() == [near_copies.MIN_SIMILARITY]
        a, b = near_copies.band_keys(pa.array(pair)).to_pylist()
        assert set(a) & set(b)


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(1, a, "s"), (1, b, "s"), (1, b, "s"), (None, c, "s"), (None, c, "s"), (None, d, "s"), (7, d, "s"), (None, None, "s")]
    left = near_copies.drop_near_copies(table(spark, rows)).select("doc_id", "text").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (1, b), (None, c), (7, d), (None, None)])


def test_near_copies_keep_columns_of_any_name(spark):
    docs = table(spark, [(2, prose(1, 80), "s"), (1, prose(1, 80), "s"), (3, None, "s")])
    for name in ("__text", "copy", "row", "stays", "root"):
        docs = docs.withColumn(name, docs["doc_id"] * 10)
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r["__text"], r.copy, r.row, r.stays, r.root) for r in left.select("doc_id", "__text", "copy", "row", "stays", "root").collect()) == [(1,) + (10,) * 5, (3,) + (30,) * 5]


def test_signatures_estimate_weighted_overlap():
    import pyarrow as pa
    from solarlens.llm.text_arrays import bags, chunks, words

    pairs = [(t := prose(i, 150) * (i % 3 + 1), edited(t, 25, "zz")) for i in range(300)]
    flat = pa.array([t for pair in pairs for t in pair])
    parts = []
    for chunk in chunks(flat):
        found = words(chunk)
        keys, text, times = bags(found, 5)
        parts.append(near_copies.signatures(len(chunk), near_copies._own_keys(found, keys), text, times, 125))
    signature = np.concatenate(parts)
    estimate = (signature[::2] == signature[1::2]).mean(axis=1)
    true = near_copies.overlap(flat.take(pa.array(range(0, 600, 2))), flat.take(pa.array(range(1, 600, 2)))).to_numpy()
    for (a, b), value in list(zip(pairs, true))[:20]:
        a, b = shingles(a), shingles(b)
        shared = sum((a & b).values())
        assert value == shared / (sum(a.values()) + sum(b.values()) - shared)
    assert abs((estimate - true).mean()) < 0.01


def test_bands_do_not_depend_on_the_other_texts():
    import pyarrow as pa

    short = [prose(i, 20) for i in range(100)]
    alone = [near_copies.band_keys(pa.array([x])).to_pylist()[0] for x in short]
    among = near_copies.band_keys(pa.array(short + [prose(i, 100) for i in range(100, 800)])).to_pylist()
    assert among[: len(short)] == alone


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
URLS = [
    None, "", "no scheme", "https://Example.COM/en/x?q#f", "http://www.example.com/en/", "http://a.www.example.com/en/1", "http://www.example.com/fr",
    "http://com", "http://com/", "https://x.net/es/1", "https://x.net/esp", "ftp://net/fr/#a/b", "http://example-x.com/en/", "http://badexample.com/en/",
    "http://example.com:80/en/", "http://a..com/", "http://?q=http://b.com/", "x://h.org/p\nq", "http://example.com./en/", "//example.com/en/",
]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_url_rules(spark):
    rows = [(i % 17, u, "h", "k") for i, u in enumerate(URLS * 3)] + [(None, URLS[3], "h", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = Counter(tuple(r) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == Counter((i, *judged(u)) for i, u, _, _ in rows)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_languages_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"))
    found = language.predict_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 2 = 1").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(table(spark, [(1, None, "s"), (2, "", "s"), (3, "12 !? 3 ½ ² ① Ⅷ", "s")]), model).collect()}
    assert set(odd.values()) == {"und"}
    assert language.train(docs.limit(0)).predict("word") == ("und", 0.0)


def test_unseen_words_fall_back_to_shorter_grams():
    model = language.build_model([("aa", "haus", 5), ("bb", "casa", 5)])
    assert model.predict("haus")[0] == "aa" and model.predict("hausboot")[0] == "aa" and model.predict("zzcas")[0] == "bb"


def test_toxicity_on_held_out_texts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0"))
    found = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1").collect()
    toxic, clean = [r for r in found if r.toxic], [r for r in found if not r.toxic]
    assert np.mean([r.predicted for r in toxic]) > 0.9
    assert np.mean([r.predicted for r in clean]) < 0.01
    odd = toxicity.score_toxicity(table(spark, [(1, None, "s"), (2, "", "s")]), model).collect()
    assert all(r.predicted == 0 for r in odd)


def test_vector_links_match_brute_force(spark):
    draw = np.random.RandomState(3)
    base = draw.randn(300, 16)
    near = [base[i % 40] + 0.08 * draw.randn(16) for i in range(300)]
    rows = [x.tolist() for x in [*base, *near, *base[:5], 3 * base[0]]] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    embeddings = spark.createDataFrame([(i, x, 1) for i, x in enumerate(rows)], "vec_id long, embedding array<double>, node int")
    sound = np.array(rows[:606])
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    true = unit @ unit.T >= 0.95
    np.fill_diagonal(true, False)
    linked = vectors.link_vectors(embeddings).cache()
    got = {r.vec_id: r for r in linked.collect()}
    assert len(got) == len(rows)
    links = np.array([got[i].n_links for i in range(606)])
    assert (links <= true.sum(axis=1)).all() and links.sum() >= 0.98 * true.sum()
    expected = classes(606, zip(*np.nonzero(true)))
    assert np.mean([got[i].component_id == expected[i] for i in range(606)]) > 0.98
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(606, len(rows)))
    assert vectors.measured_recall(embeddings.where("vec_id < 606"), linked, 5) > 0.95
    assert vectors.link_vectors(embeddings.limit(0)).count() == 0


def test_toxicity_does_not_depend_on_how_many_texts_are_drawn(spark, data_dir, monkeypatch):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    everything = toxicity.train(docs, labels)
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 400)
    drawn = toxicity.train(docs, labels)
    assert abs(drawn.bias - everything.bias) < 0.7


def around(draw, centre, n, spread):
    """Unit vectors at an equal distance from a centre."""
    return vectors.unit_rows(centre + spread * vectors.unit_rows(draw.randn(n, len(centre))))


def test_large_group_of_near_copies_keeps_its_links(spark):
    draw = np.random.RandomState(5)
    rows = np.vstack([vectors.unit_rows(draw.randn(1000, 64)), around(draw, np.eye(64)[0], 3000, 0.2)])
    true = (rows @ rows.T >= 0.95).sum(axis=1) - 1
    linked = vectors.link_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>"))
    found = dict(linked.select("vec_id", "n_links").collect())
    assert all(found[i] <= n for i, n in enumerate(true)) and sum(found.values()) >= 0.98 * true.sum()


def test_search_reaches_every_group_of_a_shard():
    draw = np.random.RandomState(6)
    rows = np.vstack([around(draw, x, 100, 0.2) for x in vectors.unit_rows(draw.randn(10, 64))])
    true = rows @ rows.T >= 0.95
    np.fill_diagonal(true, False)
    found = vectors.range_search(rows, vectors.pruned_lists(rows), 0.95)
    assert not (found & ~true).any() and found.sum() >= 0.99 * true.sum()


def test_shared_beginnings_count_by_different_words():
    assert set(toxicity.starred([*toxicity.marks("grumb"), *toxicity.marks("grumpy")])) >= {"grum*", "grum**", "grumb", "grumpy*"}
    model = toxicity.ToxicityModel(["grum**"], np.zeros(1), 0.0)
    assert [model.votes(x)[0] for x in ("grumb grumb", "Grumb, grumpy!", "", None)] == [0, 1, 0, 0]
