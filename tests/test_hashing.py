"""Hashed term buckets against a plain-Python MurmurHash3 (x86, 32-bit)."""

from __future__ import annotations

import os

from coursesight.functions.text import lower_tokens
from coursesight.plans.keywords import hashed_review_terms
from coursesight.sources.tables import read_table
from tests.conftest import data_root


def murmur3_32(data: bytes, seed: int) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_known_vector():
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351


def test_buckets_match_brute_force(spark, out_dir):
    data_dir = os.path.join(data_root(), "odd")
    got = {(r[0], r[1]): r[2] for r in hashed_review_terms(spark, data_dir, out_dir).collect()}
    reviews = read_table(spark, data_dir, "course_reviews")
    expected: dict = {}
    for r in reviews.select("course_id", lower_tokens("comment").alias("t")).collect():
        for token in r["t"]:
            bucket = murmur3_32(token.encode("utf-8"), 42) % 10_000
            expected[(r["course_id"], bucket)] = expected.get((r["course_id"], bucket), 0) + 1
    assert got == expected


def test_review_terms_are_added_up_by_bucket(spark):
    from coursesight.plans.keywords import hashed_review_terms

    plan = hashed_review_terms(spark, f"{data_root()}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "bucket#" in plan and "token#" not in plan  # words would make the sums' memory grow with the vocabulary
