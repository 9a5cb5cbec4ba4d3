"""Page and vector operators, and the corpus pipeline, on small rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadtime.llm import neighbours, url_filter, warc
from leadtime.llm.queries import URL_RULES
from tests.conftest import DATA_ROOT


def test_url_rules_and_parts(spark):
    urls = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://forg/x": ("forg", "/x", None, None),
        "x://h.com?q=://": ("h.com", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for row in url_filter.filter_urls(pages, URL_RULES).collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_models_generalise(spark):
    rows = [(i, f"http://s{i}.{'org' if i % 3 else 'net'}/{'good' if i % 2 else 'spam'}/{i}") for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = url_filter.filter_urls(pages, [("allow", "org", "/good"), ("block", "org", "/spam")]).filter("rule IS NULL")
    assert all(r.verdict == ("allow" if r.page_id % 2 else "block") for r in judged.collect())


def test_url_scores_against_plain_counts(spark):
    rng = np.random.default_rng(5)
    made_up = lambda n: "".join(rng.choice(list("abé/."), n))
    urls = [f"http://{made_up(3)}.{'org' if i % 3 else 'com' if i % 2 else 'net'}/{made_up(i % 9)}" for i in range(90)]
    urls += [urls[1]] * 40 + [None, "", "no address", "http://", "http://x.net/" + "ab" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "org", "/"), ("block", "com", "/")]
    parts = url_filter.with_parts(pages).withColumn("held", url_filter.share_of("host", "path", seed=2) < url_filter.CALIBRATION_SHARE)
    learned = [(r.host + r.path, int(".com/" in r.url)) for r in parts.filter("NOT held").collect() if r.host.endswith((".org", ".com"))]
    seen = Counter()
    for text, side in learned:
        text = b"\0" * 5 + text.encode()
        for at in range(5, len(text)):
            seen.update((side, text[at - back : at], text[at : at + 1]) for back in range(6))
    total = [sum(n for (side, before, _), n in seen.items() if side == own and not before) for own in (0, 1)]
    contexts = Counter()
    for (side, before, _), n in seen.items():
        contexts[side, before] += n

    def score(text: bytes) -> float:
        text, found = b"\0" * 5 + text, []
        for at in range(5, len(text)):
            shared, chances = 1 / 256, [1 / 256, 1 / 256]
            for back in range(6):
                before, own = text[at - back : at], text[at : at + 1]
                weigh = lambda side, n: n * sum(total) / 2 / total[side]
                n, every = [weigh(s, seen[s, before, own]) for s in (0, 1)], [weigh(s, contexts[s, before]) for s in (0, 1)]
                last, shared = shared, (sum(n) + shared) / (sum(every) + 1)
                chances = [(n[s] + chances[s] * shared / last) / (every[s] + 1) for s in (0, 1)]
            found.append(np.log(chances[0] / chances[1]))
        return float(np.mean(found)) if found else 0.0

    rows = url_filter.filter_urls(pages, rules).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for row in rows:
        assert row.score == pytest.approx(score((row.host + row.path).encode()), abs=1e-9)


def test_url_models_keep_many_different_hosts_apart(spark):
    # Invented addresses: each verdict has its own words, between random letters.
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (2000, 6))]
    noise = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (12000, 12))]
    rows = [(i, f"http://{n}.{'net' if i % 6 > 3 else 'org' if i % 2 else 'com'}/{words[2 * rng.integers(1000) + i % 2]}/{n[::-1]}") for i, n in enumerate(noise)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = url_filter.filter_urls(pages, [("allow", "org", "/"), ("block", "com", "/")]).filter("rule IS NULL")
    right = [r.verdict == ("allow" if r.page_id % 2 else "block") for r in judged.collect()]
    assert np.mean(right) > 0.7


def test_warc_round_trip_in_chunks(spark):
    html = {1: "same", 2: "same", 3: None, 4: "line\r\n\r\nWARC/1.1\r\n" * 9, 5: "é" * 40, 6: "same"}
    pages = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in html.items()], "page_id long, url string, html string")
    files = warc.write_archives(warc.mark_revisits(pages), tempfile.mkdtemp(prefix="warc-"))
    rows = warc.read_archives(files, chunk_bytes=7).orderBy("record_id", "chunk_no").collect()
    for i, text in html.items():
        own = [r for r in rows if r.record_id == f"urn:page:{i}"]
        assert [r.chunk_no for r in own] == list(range(len(own))) and own[-1].is_last
        assert own[-1].payload_bytes == len((text or "").encode())
        if i in (1, 2):
            assert (own[0].record_type, own[0].refers_to) == ("revisit", "urn:page:6")
        else:
            assert b"".join(bytes(r.chunk) for r in own).decode() == (text or "")
            assert own[-1].digest_so_far == own[-1].payload_digest


def test_warc_keeps_large_ids_beside_null_columns(spark):
    first = 2**60 + 1
    rows = [(first, None, "a", "x"), (first + 1, "http://é/", "a", "x"), (first + 2, None, None, "x"), (None, None, "b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(1)
    files = warc.write_archives(warc.mark_revisits(pages), tempfile.mkdtemp(prefix="warc-"))
    found = {r.record_id: (r.record_type, r.refers_to, r.target_uri) for r in warc.read_archives(files).collect()}
    assert found == {
        f"urn:page:{first}": ("revisit", f"urn:page:{first + 1}", None),
        f"urn:page:{first + 1}": ("response", None, "http://é/"),
        f"urn:page:{first + 2}": ("response", None, None),
        "urn:page:": ("response", None, None),
    }
    assert warc.write_archives(warc.mark_revisits(pages.limit(0)), tempfile.mkdtemp(prefix="warc-")).count() == 0


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(8).round(3).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8), (980, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.search_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).toPandas()
    assert set(found["query_id"]) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:5]
        own = own.sort_values("rank")
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], [scores[i] for i in own["vec_id"]]) and len(own) == 5
    assert hits >= 0.9 * len(found)
    assert neighbours.search_neighbours(rows.limit(0), F.lit(True), k=5).count() == 0


def test_repeated_vectors_change_no_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, rng.standard_normal(6).tolist()) for i in range(80)], "vec_id long, embedding array<double>")
    search = lambda df: sorted(map(tuple, neighbours.search_neighbours(df, F.col("vec_id") % 20 == 0, k=4).collect()))
    assert search(rows.union(rows)) == search(rows)


def test_pipeline_decodes_its_tokens(spark):
    docs = spark.createDataFrame([(1, "Où est l'été?\n"), (2, "")], "doc_id long, text string")
    rows = corpus_pipeline.tokenised(spark, docs, "").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {1: "Où est l'été?\n", 2: ""}


def test_pipeline_keeps_columns_and_tokenises(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    assert corpus_pipeline.run(spark, folder).filter("token_ids IS NULL").count() == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
