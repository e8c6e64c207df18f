"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from coursesight.llm import batches, mixing, nearest, packing, quality, quotations, repeats, simhash, token_files, url_filter, vector_links
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, source string, lang string, row int, size int, doc string, `a.b` int"


def words(seed: int, n: int) -> list[str]:
    """Words made up for the test."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("abcdeé"), 5)) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Made-up documents: null, empty, blank, short, very long, periodic, equal and nearly equal ones."""
    shared, long = words(1, 60), words(2, 9000)
    texts = [None, "", " \n\t", "One", "a b  c\u00a0d\ne.\u3000f", " ".join(long), "x " * 400, " ".join(shared),
             " ".join(words(3, 50) + shared + words(4, 20)), " ".join(words(5, 30) + shared[:34]), " ".join(words(6, 300)),
             " ".join(words(6, 299) + ["other"]), "<|endoftext|> 'tis  1999!\r\n\r\n", "a <|endoftext|> b"]
    rows = [(i, t, [None, "b", "a"][i % 3], "en" if i % 2 else None, i, i, "d", i) for i, t in enumerate(texts)]
    return rows + [rows[10], (None, "One", None, None, None, None, None, None), (None, None, "b", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fullest_matches_trying_all_multisets():
    draw = np.random.default_rng(0)
    for _ in range(50):
        lengths = dict(Counter(draw.integers(1, 40, 8).tolist()))
        sums = {0}
        for length, n in lengths.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(lengths, 64)
        assert all(chosen[x] <= lengths[x] for x in chosen)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= 64)


def test_packing_holds_every_id_once_without_padding(docs, none):
    pieces = packing.pack_documents(docs, 64).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is not None, p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length
        found.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, struct.unpack(f"<{p.length}I", p.ids)))
    for doc_id, text, *_ in odd_rows():
        ids, copies = ids_of(text) + [0], 2 if doc_id == 10 else 1
        parts = Counter(i for start, part in found[doc_id, len(ids)] for i in enumerate(part, start))
        assert parts == Counter({x: copies for x in enumerate(ids)})
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & n - 1 == 0 for n in sequences.values())
    assert packing.pack_documents(none).count() == 0


def test_token_files_read_back_what_was_written(spark, docs, none, tmp_path):
    shards = token_files.write_token_files(docs, f"file://{tmp_path}/t", end_id=2)
    rows = sorted(token_files.read_token_files(shards, f"file://{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd_rows()), key=lambda x: (x is not None, x))
    expected = Counter((r[0], tuple(ids_of(r[1]) + [2])) for r in odd_rows())
    at = 0
    for r in rows:
        expected[r.doc_id, struct.unpack(f"<{r.n_tokens}I", r.ids)] -= 1
        assert r.start == at and r.ids_crc32 == zlib.crc32(r.ids)
        at += r.n_tokens
    assert not any(expected.values())
    empty = token_files.write_token_files(none, f"file://{tmp_path}/n", end_id=2)
    assert token_files.read_token_files(empty, f"file://{tmp_path}/n").count() == 0


def without_repeats(texts: list[str | None], n: int) -> list[tuple[int, int, str]]:
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in split for i in range(len(w) - n + 1))
    out = []
    for w in split:
        cut = {j for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        out.append((len(w), len(cut), " ".join(x for j, x in enumerate(w) if j not in cut)))
    return out


@pytest.mark.parametrize("n", [35, 8, 2])
def test_repeats_match_counting_all_windows(docs, none, n):
    found = repeats.remove_repeats(docs, n).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    expected = [(r[0], *x) for r, x in zip(odd_rows(), without_repeats([r[1] for r in odd_rows()], n))]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert repeats.remove_repeats(none, n).count() == 0


def fingerprint(text: str | None) -> str:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicates_match_comparing_all_fingerprints(docs, none):
    rows = [(r[0], int(fingerprint(r[1]), 16)) for r in odd_rows()]
    group = {p: {p} for _, p in rows}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    first = lambda p: min((i for i, q in rows if i is not None and q in group[p]), default=None)
    found = simhash.near_duplicate_groups(docs).collect()
    assert Counter(map(tuple, found)) == Counter((i, f"{p:016x}", first(p)) for i, p in rows)
    assert simhash.near_duplicate_groups(none).count() == 0


def test_close_fingerprints_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TOGETHER", 3)  # deals out long lists
    draw, prints = np.random.default_rng(5), []
    for base in draw.integers(-2**63, 2**63 - 1, 60).tolist():
        for flips in range(6):
            for _ in range(3):
                x = base & 2**64 - 1
                for bit in draw.choice(64, flips, replace=False):
                    x ^= 1 << int(bit)
                prints.append(x - (x >> 63 << 64))
    prints = sorted(set(prints))

    def components(links):
        name = {p: p for p in prints}
        for a, b in links:
            low, high = sorted((name[a], name[b]))
            if low != high:
                name = {p: low if n == high else n for p, n in name.items()}
        return name

    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & 2**64 - 1).bit_count() <= 4]
    found = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "p long")).collect()
    assert set(map(tuple, map(sorted, found))) <= set(map(tuple, map(sorted, near)))
    assert components(found) == components(near)


def test_mix_reaches_its_targets(docs, none):
    mixed = mixing.mix_sources(docs, shard_words=3000).collect()
    size = lambda text: len(WORD.findall(text or ""))
    rows = [r for r in mixed if r.copy == 0]
    assert Counter((r.row.doc_id, r.size) for r in rows) == Counter((r[0], size(r[1])) for r in odd_rows())
    assert all(r.taken <= 3 * r.size for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.row.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
        assert sum(r.taken for r in own) == sum(r.words for r in mixed if r.row.source == source)
    assert all((r.shard is None) == (r.words == 0) for r in mixed)
    again = mixing.mix_sources(docs.repartition(5), shard_words=3000).collect()
    assert Counter(map(str, again)) == Counter(map(str, mixed))
    assert mixing.mix_sources(none).count() == 0


def test_targets_and_block_deal():
    assert mixing.targets([100, 10, 10], [1, 2, 3], 3) == [60, 30, 30]
    shards = np.array(mixing.split_blocks([40, 0, 7], 6, seed=1))
    assert shards.sum(0).tolist() == [40, 0, 7] and set(shards.sum(1)) <= {7, 8}


def test_rules_and_url_classifier(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/1?x=/fr/", "http://example.com/de/", "http://xexample.com/de/",
            "https://a.org/fr/x#y", "http://b.net", "ftp://É.NET/", "x://a.b://c/d"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = url_filter.judge_urls(spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "id int, url string, host string, row string"), rules)
    rows = {r.row.id: (r.host, r.path, r.rule) for r in found.collect()}
    assert [rows[i] for i in range(10)] == [
        ("", "", None)] * 3 + [("a.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/", "example.com/de/"), ("xexample.com", "/de/", None),
                               ("a.org", "/fr/x", "org/fr/"), ("b.net", "", None), ("É.net", "/", "net/"), ("a.b:", "//c/d", None)]
    # Made-up sites: what their names share decides, on hosts that the labels lack.
    site = lambda i: (f"http://{'cheap-pills' if i % 2 else 'library'}{i}.example/{i}", "block" if i % 2 else "allow")
    labelled = spark.createDataFrame([site(i) for i in range(200)], "url string, verdict string")
    held_out = spark.createDataFrame([site(i) for i in range(200, 300)], "url string, wanted string")
    judged = url_filter.judge_urls(held_out, {}, labelled)
    assert judged.where("verdict = row.wanted").count() >= 98
    assert url_filter.judge_urls(held_out.limit(0), rules).count() == 0


def test_vector_links_and_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "_TOGETHER", 10)  # deals out long lists
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.05, base[:1] + draw.normal(size=(40, 16)) * 0.02, base[:3], base[:3] * 1e200])
    table = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(rows)]
    odd = [(900, None, 1, "x"), (920, [0.0] * 16, 1, "x"), (940, [float("nan")] * 16, 1, "x"), (960, [None] * 16, 1, "x"), (980, [], 0, "x"), (1000, base[0].tolist(), None, "x"),
           (1020, [1.0, 2.0], 0, "x"), (1021, [3.0, 1.0], 0, "x"), (1023, [3.0], 0, "x")]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int, point string")
    scaled = rows / np.abs(rows).max(1, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(linked, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(linked, least, len(rows)).min(1))
    found = {r.vec_id: r[1:] for r in vector_links.link_vectors(vectors).collect()}
    assert {i: found[i][:2] for i in range(len(rows))} == {i: (int(linked[i].sum()), int(least[i])) for i in range(len(rows))}
    assert all(found[r[0]] == (0, r[0], True) for r in odd)

    near = {}
    for r in nearest.nearest_vectors(vectors).orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append(r.vec_id)
    ids, everything = np.append(np.arange(len(rows)), 1000), np.concatenate([rows, base[:1]])
    for q in (0, 20, 1000):
        scores = everything @ everything[ids == q][0]
        order = [i for i in ids[np.lexsort((ids, -scores))] if i != q][:20]
        assert near[q] == order
    assert near[1020] == [1021] and set(near) == {*range(0, len(rows), 20), 1000, 1020}  # other lengths are searched among themselves
    for operator in (vector_links.link_vectors, nearest.nearest_vectors):
        assert operator(vectors.limit(0)).count() == 0


def test_copies_of_queries_are_not_broadcast(spark):
    # Every share of the table meets a copy of the queries, so together they outgrow any one machine.
    draw = np.random.default_rng(8).normal(size=(300, 8))
    found = nearest.nearest_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "vec_id long, embedding array<double>"))
    assert len(found.collect()) == 15 * 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [share" in plan and "Broadcast" not in plan


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(nearest.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_threads_from_quotations(spark):
    # A conversation made up for the test: the last message answers the first.
    rows = [(1, 0, "user", "How do I sort?\nIt is slow."), (1, 1, "assistant", "On Monday, U. wrote:\n> How do I sort?\nUse an index."),
            (1, 2, "user", "> > How do I sort?\n>  use an INDEX.\nThanks."), (1, 3, "user", ">It is slow.\nHow slow?"), (1, 4, "user", "> nobody said this\nNew."),
            (2, 0, "user", "Use an index."), (2, 1, None, None), (None, 5, "user", "a"), (None, 6, "user", "> a\nb"), (2, None, "user", "> Use an index.\nc")]
    threads = quotations.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.turn): (r.thread, r.answers, r.depth, r.text) for r in threads.collect()}
    assert found[1, 1] == (0, 0, 1, "Use an index.") and found[1, 2] == (0, 1, 2, "Thanks.") and found[1, 3] == (0, 0, 1, "How slow?")
    assert found[1, 4] == (4, None, 0, "New.") and found[2, 0][1] is None and found[None, 6] == (5, 5, 1, "b") and found[2, None][1:] == (None, 0, "c")
    assert quotations.thread_messages(threads.select("conv_id", "turn", "role", "text").limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, docs, none):
    folder = f"{data_root()}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train, test = labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0 and toxic = 0")
    judged = quality.judge_quality(documents, train).select("row.doc_id", "quality").withColumnRenamed("quality", "p").join(test, "doc_id").collect()
    good = [r.p >= 0.5 for r in judged if r.quality == 1]
    bad = [r.p < 0.5 for r in judged if r.quality == 0]
    assert np.mean(good) >= 0.95 and np.mean(bad) >= 0.8
    for some in (train, train.limit(0)):
        assert quality.judge_quality(docs, some).count() == len(odd_rows())
        assert quality.judge_quality(none, some).count() == 0


def test_evidence_is_worked_out_once(docs, none):
    good = quality.judge_quality(docs, none.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))).where("quality >= 0.5")
    last_pass = good._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert last_pass.count("ArrowEvalPython") == 1


def test_small_tables_need_no_python_workers(spark):
    rows = [(1, None, 2**40, 0.5), (2, "\u00e9", None, None)]
    for given in (rows, []):
        table = batches.small_table(spark, given, "a int, b string, c long, d double")
        assert [tuple(r) for r in table.collect()] == given
        assert table.dtypes == [("a", "int"), ("b", "string"), ("c", "bigint"), ("d", "double")]
        assert "ExistingRDD" not in table._jdf.queryExecution().executedPlan().toString()


def test_pipeline_on_odd_documents(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (docs, docs.limit(0)):
        left = rows
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            left = stage(spark, left, str(tmp_path)).checkpoint()
            assert left.columns == docs.columns or i == len(corpus_pipeline.STAGES) - 1
        assert (left.count() > 0) == (rows is docs)


def test_groups_keep_one_text_each_whatever_their_ids(spark):
    """Copies with repeated, missing or no ids at all: one stays, so that cutting repeats spares it."""
    import corpus_pipeline

    texts = [" ".join(words(seed, 60)) for seed in range(40, 44)]
    ids = [[1, 1, 2], [1, None, 1], [None, None], [7]]
    rows = [(i, text, "s") for text, group in zip(texts, ids) for i in group]
    left = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).checkpoint()
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats):
        left = stage(spark, left, "").checkpoint()
        assert sorted(row.text for row in left.collect()) == sorted(texts)
