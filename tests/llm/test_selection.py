"""Mixing, toxicity, licences, URL verdicts and vector search on small made-up tables."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from mercato.llm import known_licences, licences, mixing, toxicity, url_trust, vector_search
from mercato.llm.url_trust import Rule
from mercato.sources.tables import read_table


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.choice([0, 3, 40, 900])) for i in range(200)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id bigint, source string, words bigint")
    planned = mixing.plan_mix(docs, F.col("words"), shards=3)
    got = planned.collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.plan_mix(docs, F.col("words"), shards=3).collect()))
    assert len(got) == 201
    taken, target = Counter(), {}
    for r in got:
        assert all(0 < d.words <= r.size for d in r.draws) and len(r.draws) <= 3
        taken[r.source] += sum(d.words for d in r.draws)
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    assert mixing.plan_mix(docs.limit(0), F.col("words"), shards=3).count() == 0


def test_mix_targets_follow_the_weights(spark):
    """Weights 5, 2, 1, 5 by source name, NULL last; no target above 3 times its source."""
    sizes = {"a": 100, "b": 5000, "c": 900, None: 4000}
    left, targets, pool = dict(zip(sizes, (5, 2, 1, 5))), {}, float(sum(sizes.values()))
    while full := [s for s, w in left.items() if pool * w / sum(left.values()) > 3 * sizes[s]]:
        for s in full:
            targets[s] = 3.0 * sizes[s]
            del left[s]
        pool = sum(sizes.values()) - sum(targets.values())
    targets |= {s: pool * w / sum(left.values()) for s, w in left.items()}
    rows = [(i, s, n // 10) for s, n in sizes.items() for i in range(10)]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, source string, words bigint"), F.col("words"), shards=2)
    got = {r.source: r.target for r in planned.collect()}
    assert got.keys() == targets.keys() and all(math.isclose(got[s], t) for s, t in targets.items())


def test_mixed_documents_are_what_the_plan_draws(spark):
    """Column names clash with helpers; each shard is one partition."""
    rows = [(i, "ab"[i % 2], " ".join(["w"] * (i % 50)), i, i, i, i, i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, target int, repeats int, n_blocks int, draw int, place int")
    planned = mixing.plan_mix(docs, F.size(F.split("text", " ")) - (F.col("text") == "").cast("int"), shards=7)
    mixed = mixing.mixed_documents(planned, shards=7).select("*", F.spark_partition_id().alias("part")).collect()
    assert {(r.draw.shard, r.part) for r in mixed} == {(s, s) for s in range(7)}
    assert all(r.place == r.repeats == r.n_blocks == r.doc_id and len(r.text.split()) == r.draw.words for r in mixed)
    planned_words = Counter({r.doc_id: sum(d.words for d in r.draws) for r in planned.collect()})
    drawn = Counter()
    for r in mixed:
        drawn[r.doc_id] += len(r.text.split())
    assert +planned_words == +drawn


def test_hypergeometric_frequencies(spark):
    n = 5000
    drawn = spark.range(n).select(mixing.hypergeometric(
        F.lit(50), F.lit(20), F.lit(12), (F.col("id") + 0.5) / n).alias("x")).groupBy("x").count().collect()
    for r in drawn:
        chance = math.comb(20, r.x) * math.comb(30, 12 - r.x) / math.comb(50, 12)
        assert abs(r["count"] / n - chance) < 5e-4


def test_quotas_are_dealt_out_whole(spark):
    quotas = {0: 100, 1: 0, 2: 7, 3: 1000}
    dealt = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, blocks bigint"), 5)
    by_source, by_shard = Counter(), Counter()
    for r in dealt.collect():
        assert r.blocks >= 0
        by_source[r.source_no] += r.blocks
        by_shard[r.shard] += r.blocks
    assert dict(by_source) == quotas and len(by_shard) == 5
    assert max(by_shard.values()) - min(by_shard.values()) <= 3


def test_toxicity_on_held_out_texts(spark):
    """The insults are placeholders made up for the test."""
    rng = random.Random(4)
    plain = [f"w{i}" for i in range(300)]
    rude = ["zonk", "blarg", "fnord", "grumpf"]

    def text(toxic):
        words = rng.choices(plain, k=60)
        return " ".join(words + rng.choices(rude, k=rng.randint(1, 6)) if toxic else words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)] + [(5000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = docs.where("doc_id < 600").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    judged = toxicity.severity(docs.withColumnRenamed("toxic", "truth"), model).collect()
    held_out = [r for r in judged if r.doc_id >= 600]
    assert sum(r.toxic == (r.truth == 1) for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.severity <= toxicity.GRADES for r in judged)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    blank = toxicity.train(docs, labels.limit(0))
    assert toxicity.severity(docs, blank).where("toxic").count() == 0


def test_toxicity_in_every_language_of_labelled_documents(spark, data_root):
    """Half of the labels train the model, the other half tests it."""
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    half = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(2)) == 0
    judged = toxicity.severity(docs.select("doc_id", "lang", "text"), toxicity.train(docs, labels.where(half)))
    found = judged.join(labels.where(~half).select("doc_id", F.col("toxic").alias("truth")), "doc_id").groupBy("lang").agg(
        F.count_if(F.expr("truth = 1 and toxic")).alias("caught"), F.count_if(F.expr("truth = 1")).alias("toxic"),
        F.count_if(F.expr("truth = 0 and toxic")).alias("wrong"), F.count_if(F.expr("truth = 0")).alias("clean")).collect()
    assert sum(r.caught for r in found) >= 0.9 * sum(r.toxic for r in found)
    assert all(r.caught >= 0.6 * r.toxic for r in found)
    assert sum(r.wrong for r in found) <= 0.02 * sum(r.clean for r in found)


def test_toxic_words_that_clean_texts_also_hold(spark):
    """The insult is a placeholder made up for the test; an eighth of the clean texts hold it."""
    rows = [(i, "one two three" + " zonk" * (i % 4 == 0 or i % 32 == 1 or i % 32 in (2, 3)), int(i % 4 == 0))
            for i in range(1280)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth int")
    model = toxicity.train(docs, docs.where("doc_id < 640").select("doc_id", F.col("truth").alias("toxic")))
    judged = toxicity.severity(docs.where("doc_id >= 640"), model)
    assert judged.where("truth = 1 and not toxic").count() == 0
    assert judged.where("toxic and text not like '%zonk%'").count() == 0


def test_licence_texts_in_other_clothes(spark):
    mit, bsd = known_licences.LICENCES[0][1], dict(known_licences.LICENCES)["BSD-2-Clause"]
    rows = [(1, "Copyright (c) 2020 Some Body\n" + mit.upper().replace("\n", "  ")),
            (2, bsd.replace('"', "''")), (3, mit + " extra"), (4, None),
            (5, "Some prose.\nReleased under the MIT Licence\n-- Licensed under CC BY-NC 4.0. --\nMore.")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        known_licences.LICENCES, known_licences.NOTICES).collect()}
    assert got == {1: ("MIT", []), 2: ("BSD-2-Clause", []), 3: (None, []), 4: (None, []),
                   5: (None, ["CC-BY-NC-4.0", "MIT"])}


def _scan(spark, texts):
    return [(r.licence, r.notices) for r in licences.scan_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        known_licences.LICENCES, known_licences.NOTICES).orderBy("doc_id").collect()]


def test_long_licences_and_headings(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    known = dict(known_licences.LICENCES)
    texts = [known[n].upper() for n in names] + ["The MIT License (MIT)\n\n" + known_licences.LICENCES[0][1]]
    assert [licence for licence, _ in _scan(spark, texts)] == [*names, "MIT"]


def test_reserved_rights_are_a_notice(spark):
    assert _scan(spark, ["Some prose.\n\nAll rights reserved.\n", "Some prose.\n\n"]) == [
        (None, ["All rights reserved"]), (None, [])]


def test_licence_at_any_line_width(spark):
    known = dict(known_licences.LICENCES)
    names = [n for n in ("MIT", "BSD-3-Clause", "Apache-2.0") for _ in range(20, 100, 4)]
    body = {"MIT": known_licences.LICENCES[0][1], "BSD-3-Clause": known["BSD-3-Clause"],
            "Apache-2.0": known["Apache-2.0"].split("APPENDIX:")[0]}
    texts = [textwrap.fill(body[n], width, break_long_words=False) for n, width in zip(names, [*range(20, 100, 4)] * 3)]
    digests = licences.known_digests(spark, [(str(i), t) for i, t in enumerate(texts)])
    assert digests.count() == 3


def test_url_rules_and_links(spark):
    """Hosts and links are made up: a.org is linked from good.com, b.org links to bad.net."""
    rules = [Rule("allow", "com"), Rule("block", "good.com", "/x/"), Rule("block", "bad.net")]
    rows = [(1, "http://GOOD.com/a?x", '<a href="http://a.org/1">'), (2, "http://w.good.com/x/1", None),
            (3, "http://bad.net/", ""), (4, "https://b.org/z#t", "<a href=//bad.net>"), (5, "http://a.org", ""),
            (6, None, None), (7, "no address", ""), (8, "http://com", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("w.good.com", "/x/1", "good.com/x/", "block"),
        3: ("bad.net", "/", "bad.net/", "block"), 4: ("b.org", "/z", None, "block"),
        5: ("a.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("com", "", None, "allow")}


def test_distrust_follows_long_chains(spark):
    """Forty made-up hosts link on to the next, the last one to a blocked host; names clash."""
    rows = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">', 1) for i in range(40)] + [
        (40, "http://h40.org/", "", 1), (41, "http://apart.org/", "", 1)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, bad_host int")
    got = {r.page_id: r.verdict for r in url_trust.judge_pages(pages, [Rule("block", "h40.org")]).collect()}
    assert got == {i: "block" for i in range(41)} | {41: "allow"}
    assert url_trust.judge_pages(pages.limit(0), []).count() == 0


def test_vector_search_with_missing_and_repeated_ids(spark):
    rows = [(None, [9.0]), (0, [1.0]), (0, [1.0]), (1, [2.0]), (2 ** 60 + 1, [3.0])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = vector_search.top_products(vectors, vectors.where("vec_id is null or vec_id = 0")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2 ** 60 + 1, 768 * 256), (0, 2, 1, 512 * 256)]
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(rng.choice([8, 8, 5]))]) for i in range(700)]
    rows += [(700, None), (701, [1.0, None]), (702, [float("nan")]), (703, []), (704, [1e12] * 8), (705, rows[0][1])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = {}
    for r in vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 4).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (700, 701, 702)}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert [got[q, n + 1] for n in range(4)] == [(i, -s) for s, i in scores[:4]]
