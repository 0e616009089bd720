"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from viewlens.llm.collocations import map_phrases, mine_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, all_phrases in counts.items():
        frequent = {p: n for p, n in all_phrases.items() if n >= min_count}
        held = {
            longer[i : i + size]
            for longer, n in frequent.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * n >= 80 * frequent[longer[i : i + size]]
        }
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and phrase not in held:
                cuts = [(frequent[phrase[:k]], frequent[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    words = ["New", "york", "city", "hall", "the", "é", "É", "ab cd"]

    def text():
        return "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(60))

    rows = [(draw.choice(["en", "fr", None]), text()) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("en", " \t "), ("de", "?!"), rows[0], rows[0], ("fr", "new york city hall " * 500)]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, prefix int")
    for min_count, most in ((5, 2000), (12, 7)):
        found = mine_collocations(spark, docs, min_count=min_count, most=most)
        want = plain_collocations(rows, min_count, most)
        assert want and sorted(map(tuple, found.collect())) == want


def test_no_frequent_phrase_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "one two three"), ("en", None)], "lang string, text string")
    assert mine_collocations(spark, docs).isEmpty()
    assert mine_collocations(spark, docs.limit(0)).isEmpty()


def test_bit_map_never_grows_beyond_its_limit(spark, monkeypatch):
    monkeypatch.setattr("viewlens.llm.collocations.MOST_BITS", 16)
    phrases = spark.range(20_000).selectExpr("'en' AS lang", "concat('w', id) AS phrase")
    assert len(map_phrases(phrases, 1)) == 1 << 13
