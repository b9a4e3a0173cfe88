"""Ranked search, web archives and centroid clustering against brute force and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from marketlens.llm import centroids, ranked_search, web_archive

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(docs: list[tuple], items: list[tuple], best: int) -> Counter:
    counted = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    total = sum(sum(c.values()) for _, c in counted)
    count = sum(bool(c) for _, c in counted)
    found = Counter()
    for item, text in set(items):
        scores = []
        for i, own in counted:
            n = sum(own.values())
            m = 75 + 25 * n * count // max(total, 1)
            score = 0
            for term in terms(text):
                df = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            scores.append((-score, i))
        found.update((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1) if s)
    return found


@pytest.fixture(scope="module")
def words() -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]


def test_ranked_search_equals_brute_force(spark, words, monkeypatch):
    """Small blocks, so that thresholds from earlier documents skip later ones."""
    monkeypatch.setattr(ranked_search, "SAMPLE_DOCUMENTS", 60)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 9)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.choice([3, 30, 200]))) for i in range(300)]
    docs += [(400 + i, docs[7][1].upper()) for i in range(30)]
    docs += [(500, None), (501, ""), (502, "?! -"), (503, text(40_000)), (None, text(20)), docs[3], docs[3]]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(24)]
    items += [(30, docs[7][1] + " " + docs[7][1]), (31, None), (32, "..."), (33, "zzzzz"), (None, text(3)), items[0], (0, text(5))]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumns({"n": F.lit("x"), "rank": F.lit(0)})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1.5))
    found = ranked_search.search_documents(table, asked, best=20).collect()
    assert Counter(tuple(row) for row in found) == ranked_by_brute_force(docs, items, 20)
    assert ranked_search.search_documents(table.limit(0), asked).count() == 0
    assert ranked_search.search_documents(table, asked.limit(0)).count() == 0


def test_search_skips_documents_by_pair_bounds(words):
    """Two rare terms that never meet: neither reaches what the pair's separate maxima would allow."""
    totals = ranked_search.Totals(100, 1000, np.array([9000, 9000, 10]))
    places, term = np.array([0, 1, 2, 2]), np.array([0, 1, 2, 0])
    block = ranked_search.Block(np.arange(3), [10, 10, 10], places, term, np.ones(4, dtype=np.int64), totals)
    query = ranked_search.Query(np.array([0, 1, 2]), np.array([1, 1, 1]))
    pairs = {pair: block.both(*pair) for pair in query.pairs() if len(pair) == 2}
    first, pair = ranked_search.units(block, pairs, query)
    assert pair.bound == block.largest[0] < block.largest[0] + block.largest[1]
    found, scores = ranked_search.search_block(block, pairs, query, int(pair.bound + 1))
    assert found.tolist() == [2] and scores.tolist() == [block.largest[0] + first.bound]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")


def test_archives_hold_every_page(spark):
    rng = random.Random(3)
    menu = "<nav>" + "".join(f"<a href='/topic/{i}'>Topic {i}</a>" for i in range(60)) + "</nav>"
    page = lambda n: f"<html>{menu}<p>{rng.random()}</p>{'ü' * n}</html>"
    shared, short = page(3), "<p>short</p>"
    rows = [(i, f"http://site.test/{i}?q=a b&ü", page(i), "x") for i in range(80)]
    rows += [(i, None, shared, "x") for i in range(100, 140)] + [(i, "u\r\nWARC-Type: x", short, None) for i in (200, 201)]
    rows += [(300, "u", None, None), (301, "u", "", None), (302, "u", "\r\n\r\n" + page(200_000), None)]
    rows += [(None, "u", shared, None), rows[0], (139, None, shared, "x"), (2**62 + 1, "u", "big id", None)]
    files = web_archive.write_archives(pages(spark, rows).repartition(3), file_bytes=4000)
    found = web_archive.read_archives(files).collect()
    expected = Counter()
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        refers_to = 139 if html == shared and page_id not in (None, 139) else None
        kind = "response" if refers_to is None else "revisit"
        stored = None if refers_to else html or ""
        expected[page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers_to, stored] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in found) == expected
    assert files.count() > 3 and files.agg(F.sum("records")).first()[0] == len(rows)
    assert web_archive.read_archives(web_archive.write_archives(pages(spark, []))).count() == 0


def test_archive_begins_with_its_dictionary():
    """A plain Zstandard reader finds the dictionary in the first frame and one record in each later frame."""
    records = [web_archive.page_record(i, f"http://site.test/{i}", f"<p>{'menu ' * 50}{i}</p>", None, "2024-01-01T00:00:00Z") for i in range(50)]
    dictionary, stream = web_archive.build_dictionary(records), io.BytesIO()
    writer = web_archive.ArchiveWriter(stream, dictionary, "2024-01-01T00:00:00Z")
    for record in records:
        writer.add(record)
    data = stream.getvalue()
    assert int.from_bytes(data[:4], "little") == 0x184D2A5D and data[8 : 8 + len(dictionary)] == dictionary
    assert len(data) == writer.bytes
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).stream_reader(
        data[8 + len(dictionary) :], read_across_frames=True
    )
    assert reader.read().endswith(b"".join(records))
    assert list(web_archive.read_records(io.BytesIO(data)))[1:] == records
    with pytest.raises(ValueError, match="ends inside"):
        list(web_archive.read_records(io.BytesIO(data[:-3])))
    with pytest.raises(ValueError, match="differs"):
        web_archive.parse_record(records[0].replace(b"menu", b"Menu", 1))


def clusters_by_brute_force(rows: list[tuple], clusters: int, rounds: int, dimension: int) -> Counter:
    fits = lambda v: v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if fits(v)]
    key = lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    middle = [v for _, v in sorted(kept, key=key)[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(middle)), key=lambda c: (distance(v, middle[c]), c))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)].append(v)
        for c, own in members.items():
            middle[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, nearest(v), distance(v, middle[nearest(v)])) for i, v in kept]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()
    return Counter((i, c, d, inertia[c], sum(inertia.values()), digest(c)) for i, c, d in found)


@pytest.mark.parametrize("dimension,clusters", [(8, 12), (3, 5), (1, 4)])
def test_clusters_equal_brute_force(spark, dimension, clusters):
    rng = random.Random(dimension)
    # Coarse values give ties; a few large ones give centroids far apart.
    vector = lambda: [rng.choice([rng.randint(-3, 3) / 4, rng.gauss(0, 1), 900.0 * rng.randint(0, 1)]) for _ in range(dimension)]
    rows = [(i, vector()) for i in range(300)] + [(1000 + i, [0.5] * dimension) for i in range(60)]
    rows += [(2000, None), (2001, [0.0] * (dimension + 1)), (2002, []), (2003, [None] * dimension)]
    rows += [(2004 + i, [x] * dimension) for i, x in enumerate((math.nan, math.inf, -math.inf))]
    rows += [rows[0], (5, vector()), (None, vector())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(3)
    chosen = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(table, chosen, clusters=clusters, rounds=4, dimension=dimension).collect()
    assert Counter(tuple(row) for row in found) == clusters_by_brute_force(rows, clusters, 4, dimension)


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, F.col("vec_id"), dimension=2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.inertia) for r in found) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert centroids.cluster_vectors(table, F.col("vec_id"), dimension=3).count() == 0
