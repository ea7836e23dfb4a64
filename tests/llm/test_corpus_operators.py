"""Corpus operators against plain readings of their rules, on small tables with odd rows.

All texts and labels here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import (bpe, components, decontaminate, jobs, labelled, near_copies, neighbours, quality, sharding,
                          token_counts, token_store, toxicity, url_rules)

BYTES, LOWER = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "word_bpe_49k.json"))
DDL = "doc_id bigint, text string, score double, row string, ids string, hub string, bands string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "...", "one", "One, two.", "é ß 世界 👍🏽 İ", "<|endoftext|>x", "x" * 70_000, "a b " * 20_000]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i + first, t, 0.5, "r", "i", "h", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL)


@pytest.fixture(scope="module")
def texts():
    base = prose(1)
    near = base.split()
    near[40] = "changed"
    return [*ODD, *ODD, base, " ".join(near), base, *(prose(i) for i in range(2, 8))]


def test_encoding_equals_the_tokenizer_and_decodes_back(spark, texts):
    docs, reference = table(spark, texts), Tokenizer.from_file(BYTES)
    rows = bpe.decode(bpe.encode(docs, BYTES), BYTES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert list(r.ids) == reference.encode(text, add_special_tokens=False).ids
        assert r.text == text
    once = bpe.encode(docs, BYTES, decoded=True).collect()
    assert sorted(once) == sorted(rows)
    assert bpe.encode(docs.limit(0), BYTES).count() == 0


def test_token_files_hold_all_ids_in_order(spark, texts, scratch):
    reference = Tokenizer.from_file(LOWER)
    token_store.write_tokens(table(spark, texts), scratch + "/ids", LOWER, end_id=2, partitions=3)
    found = {r.doc_id: r for r in token_store.token_spans(spark, scratch + "/ids").collect()}
    at = 0
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    one = token_store.read_tokens(spark, scratch + "/ids").where("doc_id = 4")
    assert one.count() == 1
    token_store.write_tokens(table(spark, []), scratch + "/none", LOWER, end_id=2)
    assert token_store.token_spans(spark, scratch + "/none").count() == 0


@pytest.mark.parametrize(("rule", "counts"), [("most", [2, 1, 1]), ("first", [2, 1, 1]), ("last", [1, 2, 1])])
def test_tokens_over_a_boundary_go_to_one_section(rule, counts):
    # Tokens end at 2, 6, 8, 10; sections at 4, 8, 10.  The second token has half in each.
    got = token_counts.attribute(np.array([2, 6, 8, 10]), np.array([4, 8, 10]), rule)
    assert got.tolist() == counts


def test_section_counts_add_up(spark, texts):
    reference = Tokenizer.from_file(BYTES)
    for r in token_counts.section_tokens(table(spark, [*texts, "a\n\nb c\n", "\n"]), BYTES).collect():
        text = ([*texts, "a\n\nb c\n", "\n"])[r.doc_id] or ""
        assert r.n_tokens == sum(s.n_tokens for s in r.sections) == len(reference.encode(text).ids)
        assert "".join(text[s.start:s.end] for s in r.sections) == text
        assert len(r.sections) == len(text.split("\n")) - (text == "" or text.endswith("\n"))


def test_near_copies_share_a_class(spark, texts):
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_copies.near_copy_classes(table(spark, texts)).collect()}
    n = len(ODD)
    assert len(got) == len(texts)
    assert got[0] == (0, 1) and got[n] == (n, 1)                     # null texts stay apart
    assert all(got[i] == got[n + i] == (i, 2) for i in range(1, n))
    assert {got[2 * n + i] for i in range(3)} == {(2 * n, 3)}
    assert all(got[i] == (i, 1) for i in range(2 * n + 3, len(texts)))
    kept = near_copies.drop_near_copies(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in got.values()}
    assert near_copies.near_copy_classes(table(spark, [])).count() == 0


def test_one_row_of_each_class_stays(spark):
    a, b, c, d = (prose(i) for i in range(60, 64))
    rows = [(1, a), (1, a), (2, a), (1, b), (0, b), (None, c), (None, c), (None, d), (3, None), (3, None),
            (None, None), (None, None)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(1, a), (0, b), (None, c), (None, d), (3, None), (None, None), (None, None)]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)


def test_repeated_lines_do_not_hide_near_copies(spark):
    pairs = [(prose(i, 100), " " + prose(1000 + i, 30)) for i in range(200, 240)]
    docs = table(spark, [text + line * k for text, line in pairs for k in (2, 1000)])
    assert {r.class_size for r in near_copies.near_copy_classes(docs).collect()} == {2}


def test_pieces_grow_to_all_links():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**32, 100, dtype=np.uint32)
    sets = []
    for _ in range(60):
        own = base.copy()
        own[draw.choice(100, draw.integers(0, 25), replace=False)] = draw.integers(0, 2**32)
        sets.append(np.unique(own))
    links = set(near_copies.linked(sets, np.arange(60), 0.8))
    same = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) - 1e-9
    every = {(i, j) for i in range(60) for j in range(60) if i != j and same(sets[i], sets[j])}
    assert links <= every

    def parts(pairs):
        name = list(range(60))
        for _ in range(60):
            for i, j in pairs:
                name[i] = name[j] = min(name[i], name[j])
        return name
    assert parts(links) == parts(every)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(10, 30)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (11, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(10, 30))}


@pytest.mark.parametrize("at_once", [10_000, 5])
def test_passages_equal_a_plain_search(spark, texts, at_once):
    items = [(1, prose(2, 30)), (2, "one"), (3, "One  TWO!"), (4, None), (5, "..."), (None, prose(3, 13)), (6, prose(2, 14))]
    docs = [*texts, prose(2, 30).upper(), prose(9) + " " + " ".join(prose(2, 30).split()[5:20]), "two one two"]
    want_patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 12, 1)) if w else ():
            want_patterns.setdefault(tuple(w[i:i + 13]), set()).add("" if item is None else str(item))
    found = decontaminate.find_benchmark_passages(
        table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"), patterns_at_once=at_once)
    for r in found.collect():
        w, hit, owners = words(docs[r.doc_id]), set(), set()
        for pattern, names in want_patterns.items():
            for i in range(len(w) - len(pattern) + 1):
                if tuple(w[i:i + len(pattern)]) == pattern:
                    hit.update(range(i, i + len(pattern)))
                    owners |= names
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(owners))
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_benchmark_passages(table(spark, docs), none).where("n_hit > 0").count() == 0


def test_shards_are_even_and_keep_copies_together(spark, texts):
    many = [*texts, *[prose(50)] * 60, *(prose(i, 5) for i in range(100, 240))]
    rows = sharding.balanced_shards(table(spark, many), shards=6).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
        assert r.size == len((many[r.doc_id] or "").encode()) + 8
    sizes = [len(x) for x in by_shard.values()]
    assert sorted(by_shard) == list(range(6)) and max(sizes) - min(sizes) <= 1 and sum(sizes) == len(many)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    hot = {r.shard for r in rows if many[r.doc_id] == prose(50)}
    assert len(hot) <= 3                                           # a quarter of all rows, in shards of a sixth
    assert sharding.balanced_shards(table(spark, [])).count() == 0


@pytest.mark.parametrize(("groups", "cut"), [([800] + [10] * 24, 0), ([30] * 40, 2), ([250, 150, *[7] * 280], 23)])
def test_groups_stay_in_as_few_shards_as_they_need(spark, groups, cut):
    many = [f"group {i}" for i, n in enumerate(groups) for _ in range(n)]
    many += [f"single {i}" for i in range(2400 - len(many))]
    found = {}
    for r in sharding.balanced_shards(table(spark, many), shards=24).collect():
        found.setdefault(many[r.doc_id], set()).add(r.shard)
    needs = {f"group {i}": -(-n // 100) for i, n in enumerate(groups)}
    assert sum(len(found[g]) > n for g, n in needs.items()) <= cut
    assert all(len(found[g]) <= n + 1 for g, n in needs.items())


def test_neighbours_reach_nine_tenths_and_break_ties_by_id(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(3000, 16)).astype(np.float32)
    points[100:140] = points[100]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [None] + [1.0] * 15, "x"), (9004, [float("nan")] * 16, "x")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 9000"), 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    exact = points.astype(float)
    norm, right = np.sqrt((exact**2).sum(1)), 0
    for query, near in found.items():
        score = exact @ exact[query] / norm / norm[query]
        order = [i for i in np.lexsort((np.arange(3000), -score.round(12))) if i != query][:5]
        right += len({i for _, i, _ in near} & set(order))
        assert [k for k, _, _ in sorted(near)] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in sorted(near)], score[[i for _, i, _ in sorted(near)]], atol=1e-12)
    assert right >= 0.9 * 5 * len(found)
    assert [i for _, i, _ in sorted(found[100])] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_vectors_do_not_take_the_place_of_others(spark):
    rows = [(1, [1.0, 0.0]), *[(2, [1.0, 0.1])] * 7, (3, [1.0, 0.2]), (4, [1.0, 0.3]), (5, [0.0, 1.0]), (6, [1.0, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id < 3"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(1, i) for i in (2, 6, 3, 4, 5)] + [(2, i) for i in (6, 3, 1, 4, 5)]


def test_longest_site_rule_decides(spark):
    cases = {"http://A.COM/x": "com/", "http://a.com": None, "https://WWW.Example.com/en/1?q": "www.example.com/en/",
             "http://m.example.com/en/1": "example.com/en/", "http://example.com/EN/": "com/", "x://net/es/": "net/es/",
             "http://xnet/es/": None, "http://a.net/es": None, "http://a.net?/es/": None, "net/es/": None, "": None, None: None,
             "http://e.com:80/": None}
    rules = [*(url_rules.site_rule(s, v) for s, v in jobs.SITES.items()), *url_rules.UNWANTED]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    for r in url_rules.judge_urls(pages, rules).collect():
        assert r.rule == list(cases.values())[r.page_id]
    casino = spark.createDataFrame([(1, "http://m.casino-win.example.org/x")], "page_id bigint, url string")
    assert url_rules.judge_urls(casino, rules).first().verdict == "block"
    assert url_rules.judge_urls(casino.limit(0), rules).count() == 0


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, scratch, kind):
    marked = {"quality": lambda i: " | ".join(prose(i, 40).split()), "toxic": lambda i: prose(i, 40) + " zounderkite you " * 3}
    label = (lambda bad: int(not bad)) if kind == "quality" else int
    texts = [marked[kind](i) if i % 3 == 0 else prose(i, 40) for i in range(600)]
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, label(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1), (99_999, 1)],
                                   f"doc_id bigint, {kind} int")
    training = labelled.training_texts(docs, labels, kind, scratch + "/rows")
    fit, score = ((quality.fit_quality, quality.score_quality) if kind == "quality"
                  else (toxicity.fit_toxicity, toxicity.score_toxicity))
    scores = {r.doc_id: r.score for r in score(docs, fit(training)).collect()}
    assert len(scores) == 600 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == label(i % 3 == 0) for i in range(400, 600))
    assert right >= 190
    blank = fit(training.limit(0))
    whole = score(docs, blank, whole_rows=True)
    assert whole.select("row.*").columns == docs.columns
    assert all(0 <= r.score <= 1 for r in whole.select(F.col("score")).collect())


def test_pipeline_encoding_gives_ids(spark, texts):
    reference = Tokenizer.from_file(BYTES)
    for r in jobs.codec_digests(table(spark, texts), "ids").collect():
        assert list(r.ids) == reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(r.ids)


def test_label_propagation_brings_near_copies_together(spark):
    many = []
    for i in range(150):
        same = ". ".join(prose(5000 + 10 * i + k, 8) for k in range(6))
        many += [f"{same}. {prose(9000 + i, 8)}", f"{same}. {prose(9500 + i, 8)}"]
    many += [prose(20_000 + i, 10) for i in range(300)]

    def cut(rounds):
        shard = {r.doc_id: r.shard for r in sharding.balanced_shards(table(spark, many), shards=12, rounds=rounds).collect()}
        return sum(shard[i] != shard[i + 1] for i in range(0, 300, 2))
    assert cut(0) > 110
    assert cut(sharding.ROUNDS) < 30
