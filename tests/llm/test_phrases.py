"""Phrases and collocations against a plain count of everything."""

import random
import re
from collections import Counter

from coursesight.llm.phrases import collocations, count_phrases

SCHEMA = "doc_id long, lang string, text string, phrase string"


def every_phrase(rows, longest=4):
    counts = Counter()
    for _, lang, text, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return counts


def best(counts, threshold, top):
    found = []
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= threshold}
    for (lang, words), a in frequent.items():
        within = [b for (other, longer), b in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in within):
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), *parts[k]))
    ranked, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        n = sum(c for (other, words), c in counts.items() if other == lang and len(words) == 1)
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def rows():
    chance = random.Random(5)
    words = ["Data", "data", "lake", "é", "O'Neil", "zu", "\x1c", "a b", "big", "\n"]
    weights = [9, 9, 8, 3, 2, 2, 1, 1, 5, 1]
    docs = [" ".join(chance.choices(words, weights, k=chance.randint(0, 40))) for _ in range(80)]
    docs += ["one two three four five, " * 30, "same same same same same same", "tab\tand  two spaces.Stop", "", None, "big data lake " * 300]
    docs += ["copied text of six words here"] * 6
    return [(i % 7, chance.choice(["en", "de", None, "und"]), text, "clash") for i, text in enumerate(docs)]


def test_counts_are_exact_whatever_joins_in_by_mistake(spark):
    given = rows()
    want = every_phrase(given)
    docs = spark.createDataFrame(given, SCHEMA).repartition(3)
    # With 8 bits nearly every phrase is taken for a frequent one.
    counted = count_phrases(docs, threshold=5, shards=2, bits=8).collect()
    got = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in counted}
    assert len(got) == len(counted) and got.items() <= want.items()
    assert {p for p, n in want.items() if n >= 5 or len(p[1]) == 1} <= got.keys()


def test_collocations_match_plain_count(spark):
    given = rows()
    got = collocations(spark.createDataFrame(given, SCHEMA), threshold=4, top=12, shards=2, bits=1 << 16).collect()
    assert sorted(map(tuple, got)) == sorted(best(every_phrase(given), 4, 12))


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), shards=2).count() == 0


def test_repeated_words_are_looked_up_once_for_many_texts():
    from coursesight.llm import phrases

    class Counted(phrases._Words):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    counter = phrases._Counter(2, True, None, None)
    counter.words = Counted()
    counter.add("en", ["one two " * 500] * 3)
    assert counter.size > 3000 and counter.words.looked_up < 10
