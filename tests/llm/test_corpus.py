"""The corpus operators on small made-up rows: odd input, brute-force answers, round trips."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from viewlens.llm import (
    byte_pair,
    decontamination,
    language_id,
    line_dedup,
    line_frequency,
    ngram_join,
    quality_classifier,
    sharding,
    surrogates,
    toxicity,
)
from viewlens.llm.components import connected_components

#: Extra columns whose names operators use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row string, shard int, gone int, words string, document string, line string"
)
RANDOM = random.Random(5)
LETTERS = {"en": "etaoinsh", "fr": "éàuvqcjx"}


def prose(lang="en", words=40, seed=None):
    """Invented words over the letters of one language."""
    draw = random.Random(seed) if seed is not None else RANDOM
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 7))) for _ in range(words))


def held(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def frame(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang), with the clashing columns filled."""
    full = []
    for doc_id, text, *lang in rows:
        full.append((doc_id, text, lang[0] if lang else "en", "host", len(text or ""), "x", 9, 9, "x", "x", "x"))
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = "\n".join(prose(words=30, seed=k) for k in range(300))
    same = prose(seed=1)
    return [(1, None), (2, ""), (3, " \n\n "), (4, "!?"), (5, long_text), (6, same), (6, same), (7, same), (8, "one two"), (None, "no id at all")]


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


# --- quality rules ---------------------------------------------------------------------------


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_match_plain_counts(spark, odd_rows):
    texts = ["a b c d e a b c d e f", "x\x1cy z q # $\n\na\na", "a a a a a a a", "é|ß <b>\r\n\t"]
    rows = [(i, t) for i, t in odd_rows if len(t or "") < 1000] + [(100 + i, t) for i, t in enumerate(texts)]
    found = line_frequency.apply_quality_rules(spark, frame(spark, rows))
    expected = sorted(((i, *plain_rules(t)) for i, t in rows), key=str)
    assert rows_of(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected


def test_lines_common_on_a_host_deplete_documents(spark):
    menu = "home about contact imprint login register basket search help terms privacy jobs"
    rows = [(i, f"{menu}\n{prose(words=40, seed=i)}") for i in range(30)] + [(99, f"{menu}\nshort rest")]
    found = {r.doc_id: r for r in line_frequency.apply_quality_rules(spark, frame(spark, rows)).collect()}
    assert all(found[i].kept and found[i].chrome_words == 12 for i in range(30))
    assert not found[99].kept and not found[99].base_failed


def test_shared_lines_are_chrome_on_small_and_large_hosts(spark):
    small = [(i, f"home about\n{prose(seed=i)}") for i in range(6)]
    assert rows_of(line_frequency.apply_quality_rules(spark, frame(spark, small)), "chrome_words") == [(2,)] * 6
    large = [(i, f"{'all rights reserved' if i < 21 else i}\n{i} x") for i in range(1200)]
    found = line_frequency.apply_quality_rules(spark, frame(spark, large))
    assert rows_of(found.filter("chrome_words > 0"), "doc_id") == sorted(((i,) for i in range(21)), key=str)


def test_words_joined_by_no_break_spaces_count_once(spark):
    menu = "Accueil\u00a0Aide\u00a0Contact\u00a0Plan\u00a0Presse"
    rows = [(k, f"{menu}\n{prose(words=12, seed=500 + k)}") for k in range(30)]
    found = line_frequency.apply_quality_rules(spark, frame(spark, rows), min_left=0.9)
    assert rows_of(found, "n_words", "chrome_words", "kept") == [(13, 1, True)] * 30


def test_chrome_lines_leave_the_text(spark):
    rows = [(i, f"Home  About\n\n{prose(seed=i)}\nhome about") for i in range(6)] + [(9, None)]
    found = line_frequency.apply_quality_rules(spark, frame(spark, rows))
    assert rows_of(found, "doc_id", "text") == [(i, f"\n{prose(seed=i)}") for i in range(6)] + [(9, None)]


# --- classifiers -----------------------------------------------------------------------------


def test_quality_classifier_separates_held_out_documents(spark, odd_rows):
    rows = [(i, prose(seed=i) if i % 2 else "$$$ ### " * 30 + prose(words=5, seed=i)) for i in range(20, 220)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(5, None), (None, 1)], "doc_id long, quality int")
    found = quality_classifier.score_quality(spark, frame(spark, rows + odd_rows), labels).collect()
    assert len(found) == len(rows + odd_rows) and all(0 <= r.score <= 1 for r in found)
    judged = [r for r in found if r.doc_id and r.doc_id >= 20 and r.held_out]
    assert judged and all(r.predicted == r.doc_id % 2 and held(r.doc_id) for r in judged)


def test_quality_classifier_without_labels_is_undecided(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rows_of(quality_classifier.score_quality(spark, frame(spark, [(1, "a")]), labels), "score") == [(0.5,)]


def test_languages_of_held_out_documents(spark, odd_rows):
    rows = [(i, prose(["en", "fr"][i % 2], seed=i), ["en", "fr"][i % 2]) for i in range(20, 220)]
    docs = frame(spark, rows + odd_rows)
    found = language_id.identify_languages(spark, docs, language_id.fit_languages(spark, docs))
    found = found.select("row.doc_id", "row.lang", "lang_pred", "score").collect()
    assert all(r.lang == r.lang_pred for r in found if r.doc_id and r.doc_id >= 20 and held(r.doc_id))
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3, 4)} == {"und"} and len(found) == 210


def test_nothing_to_learn_means_unknown_language(spark):
    docs = frame(spark, [(1, "abc", None)])
    assert language_id.fit_languages(spark, docs) is None
    assert rows_of(language_id.identify_languages(spark, docs, None), "lang_pred", "score") == [("und", 0.0)]


def test_toxic_sentences_are_located(spark, odd_rows):
    """The insult is a made-up word; labels only exist for whole documents."""
    rows = []
    for i in range(20, 320):
        sentences = [prose(words=6, seed=100 * i + k) for k in range(5)]
        if i % 2:
            sentences[i % 5] += " zorgle"
        rows.append((i, ". ".join(sentences)))
    docs = frame(spark, rows + odd_rows)
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.find_toxic_sentences(docs, toxicity.learn_toxicity(docs, labels)).collect()
    texts = dict(rows)
    for r in found:
        if r.doc_id and r.doc_id >= 20 and held(r.doc_id):
            assert (r.score >= 0.5) == bool(r.doc_id % 2)
            assert ["zorgle" in s.text for s in r.sentences] == [True] * (r.doc_id % 2)
            assert all(texts[r.doc_id][s.start : s.stop].lower() == s.text.lower() for s in r.sentences)
    assert len(found) == len(rows + odd_rows)


# --- sharding --------------------------------------------------------------------------------


def test_shards_number_all_rows_and_grow_into_the_new_one(spark, odd_rows):
    docs = frame(spark, [(i, f"text {i}") for i in range(2000)] + odd_rows)
    found = sharding.number_within_shards(spark, sharding.assign_shards(docs, [1.0, 1.0, 2.0], 1.0)).collect()
    for shard, rows in itertools.groupby(sorted(found, key=lambda r: r.shard), lambda r: r.shard):
        rows = list(rows)
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(len(rows) / 2010 - [0.25, 0.25, 0.5][shard]) < 0.05
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {3}
    assert {(r.size, r.text_crc32) for r in found if r.text_crc32 == 0} == {(1, 0)}


# --- byte-pair encoding ----------------------------------------------------------------------


def test_tokens_equal_the_tokenizers_library_and_decode_back(spark, odd_rows):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec = tokenizers.Tokenizer.from_file(file), byte_pair.BytePairCodec(byte_pair.read_vocabulary(file))
    parts = ["a", "the", "'s", " ", "  ", "\n", "\t", " ", "　", "é", "中文", "😀", "1", "²", "!!", "<|endoftext|>", "\x00", "\r\n", "ab" * 40]
    texts = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 14))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    docs = frame(spark, odd_rows)
    tokens = byte_pair.encode_documents(docs, file)
    assert tokens.filter("restored").count() == len(odd_rows)
    assert rows_of(byte_pair.decode_documents(tokens, file), "doc_id", "text") == sorted(((i, t or "") for i, t in odd_rows), key=str)


def test_long_texts_count_the_same_ngrams_in_parts(monkeypatch):
    text = prose(words=300, seed=5)
    whole = language_id.ngram_counts(text)
    assert whole.sum() == 3 * len(text) - 3
    for part in (1, 2, 7, len(text) - 1, len(text)):
        monkeypatch.setattr(language_id, "PART", part)
        assert (language_id.ngram_counts(text) == whole).all()


# --- repeated lines --------------------------------------------------------------------------


def word_distance(a, b):
    best = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(best[j] + 1, new[-1] + 1, best[j - 1] + (x != y)))
        best = new
    return best[-1]


def test_removed_lines_match_brute_force(spark, odd_rows):
    base = [prose(words=n, seed=n) for n in (4, 8, 11, 12, 14)]
    lines = []
    for line in base * 8:
        words = line.split()
        at, edit = RANDOM.randrange(len(words)), RANDOM.randrange(5)
        if edit < 3:
            words[at : at + (edit != 1)] = [] if edit == 0 else ["new" + str(RANDOM.randrange(3))]
        lines.append(" ".join(words).upper() if edit == 3 else " ".join(words) + "!")
    RANDOM.shuffle(lines)
    rows = [(i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(10)]
    seen, expected = [], {}
    for i, text in rows:
        for n, line in enumerate(text.split("\n")):
            words = re.findall(r"\w+", line.lower())
            if words in seen or len(words) >= 5 and any(
                len(w) >= 5 and word_distance(words, w) <= max(1, max(len(words), len(w)) // 20) for w in seen
            ):
                expected.setdefault(i, set()).add(n)
            seen.append(words)
    found = line_dedup.remove_repeated_lines(spark, frame(spark, rows)).select("row.doc_id", "text").collect()
    for r in found:
        gone = expected.get(r.doc_id, set())
        assert r.text == "\n".join(x for n, x in enumerate(dict(rows)[r.doc_id].split("\n")) if n not in gone)
    again = line_dedup.remove_repeated_lines(spark, frame(spark, odd_rows)).select("row.doc_id", "text", "n_removed").collect()
    assert {r.doc_id: r.n_removed for r in again} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 1, 8: 0, None: 0}


def test_short_lines_repeat_too_and_leave_no_fragments(spark):
    body = prose(words=30, seed=77)
    rows = [(1, f"{body}\nAll rights reserved\n---"), (2, f"{body}\n---\nall rights reserved."), (3, "All rights reserved\n\nnew words"), (4, "---")]
    found = corpus_pipeline.drop_repeated_lines(spark, frame(spark, rows), "")
    assert rows_of(found, "doc_id", "text") == [(1, rows[0][1]), (3, "\nnew words"), (4, "---")]


def test_texts_of_very_many_lines_lose_only_the_repeated_ones(spark):
    """Every second line repeats; marking them one by one in such a text would take minutes."""
    text = "\n".join(f"line {k}\nall rights reserved" for k in range(50_000))
    found = line_dedup.remove_repeated_lines(spark, frame(spark, [(1, text)])).select("text", "n_removed").first()
    assert found.n_removed == 49_999 and found.text == "\n".join(["line 0", "all rights reserved", *(f"line {k}" for k in range(1, 50_000))])
    rows = [(1, text), *((k, f"{k}\nall rights reserved") for k in range(2, 9))]
    left = {r.doc_id: r.text for r in line_frequency.apply_quality_rules(spark, frame(spark, rows)).collect()}
    assert left[1] == "\n".join(f"line {k}" for k in range(50_000)) and left[2] == "2"


def test_near_copies_of_every_length_match_brute_force(spark):
    """Edits at the bound and one beyond it, spread evenly so that the runs between them are shortest."""
    lines = []
    for n in (5, 6, 7, 9, 10, 19, 20, 38, 39, 40, 41, 59, 60, 61, 80, 106, 200, 399):
        words = prose(words=n, seed=1000 + n).split()
        lines.append(" ".join(words))
        for edits in (max(1, n // 20), n // 20 + 1, n // 20 + 2):
            for kind in ("replace", "delete", "insert"):
                changed = list(words)
                for at in sorted({(k + 1) * n // (edits + 1) for k in range(edits)}, reverse=True):
                    changed[at : at + (kind != "insert")] = [] if kind == "delete" else [f"{kind}{edits}x{at}"]
                lines.append(" ".join(changed))
    random.Random(3).shuffle(lines)
    split = [x.split() for x in lines]
    expected = {
        i for i, a in enumerate(split)
        if a in split[:i] or len(a) >= 5 and any(len(b) >= 5 and abs(len(a) - len(b)) < 30 and word_distance(a, b) <= max(1, max(len(a), len(b)) // 20) for b in split[:i])
    }
    found = line_dedup.remove_repeated_lines(spark, frame(spark, list(enumerate(lines)))).select("row.doc_id", "n_removed").collect()
    assert {r.doc_id for r in found if r.n_removed} == expected


def test_near_copies_are_found_in_small_and_large_groups_with_a_common_passage(spark):
    """Invented lines that share half their words: the near copy of a late one meets no early line first."""
    expected, rows = set(), []
    for group, size in enumerate((9, line_dedup.SMALL + 14)):
        passage = prose(words=24, seed=500 + group)
        lines = [f"{passage} {prose(words=24, seed=600 + 100 * group + k)}" for k in range(size)]
        copies = [" ".join(["changed", *lines[k].split()[1:]]) for k in (size - 1, size - 2)]
        expected |= {1000 * group + size, 1000 * group + size + 1}
        rows += [(1000 * group + k, line) for k, line in enumerate(lines + copies)]
    found = line_dedup.remove_repeated_lines(spark, frame(spark, rows)).select("row.doc_id", "n_removed").collect()
    assert {r.doc_id for r in found if r.n_removed} == expected


def test_only_likely_near_copies_are_compared_word_by_word(spark, monkeypatch):
    """Invented lines that quote one passage are no near copies, and few of their pairs may be kept."""
    kept = {}

    def counted(spark, df, purpose, stored=line_dedup.stored):
        result = stored(spark, df, purpose)
        kept[purpose] = kept.get(purpose, 0) + result.count()
        return result

    monkeypatch.setattr(line_dedup, "stored", counted)
    passage = prose(words=24, seed=700)
    rows = [(k, f"{passage} {prose(words=24, seed=800 + k)}") for k in range(12)]
    found = line_dedup.remove_repeated_lines(spark, frame(spark, rows)).select("n_removed").collect()
    assert not any(r.n_removed for r in found) and kept["near-lines"] == 12 and kept["line-pairs"] == 0


# --- near duplicates -------------------------------------------------------------------------


def test_lines_are_broadcast_once_to_compare_pairs(spark, monkeypatch):
    plans = []

    def planned(spark, df, purpose, stored=line_dedup.stored):
        if purpose == "line-pairs":
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(spark, df, purpose)

    monkeypatch.setattr(line_dedup, "stored", planned)
    lines = [(i, 6, 0, "abcdef"[:5] + "xyz"[i]) for i in range(3)]
    words = line_dedup.stored(spark, spark.createDataFrame(lines, "line long, n int, bits long, codes string"), "words")
    pairs = line_dedup.stored(spark, spark.createDataFrame([(1, 0), (2, 0), (2, 1)], "line long, earlier long"), "pairs")
    assert sorted(r.line for r in line_dedup.within_bound(spark, pairs, words).collect()) == [1, 2]
    assert "ReusedExchange" in plans[0]


def test_only_lines_that_come_again_are_gathered(spark, monkeypatch):
    gathered = []

    def counted(spark, df, purpose, stored=line_dedup.stored):
        found = stored(spark, df, purpose)
        if purpose == "lines-held-often":
            gathered.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "stored", counted)
    rows = [(1, "one\ntwo\nthree"), (2, "four\nTwo!"), (3, "two\nfive")]
    found = line_dedup.remove_repeated_lines(spark, frame(spark, rows)).select("row.doc_id", "text").collect()
    assert {tuple(r) for r in found} == {(1, "one\ntwo\nthree"), (2, "four"), (3, "five")}
    assert gathered == [1]


def test_near_duplicate_classes_match_brute_force(spark, odd_rows):
    rows = list(odd_rows)
    for k in range(6):
        words = prose(words=120, seed=k).split()
        for copy in range(5):
            changed = list(words)
            for at in RANDOM.sample(range(120), copy):
                changed[at] = "changed"
            rows.append((100 + 10 * k + copy, " ".join(changed)))
    sets = ngram_join.ngram_sets([t or "" for _, t in rows])
    alike = [[i != j and len(a) > 0 and len(b) > 0 and len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = ngram_join.least_reachable(np.array(alike), np.array([-1 if i is None else i for i, _ in rows]))
    expected = sorted(((i, None if c == -1 else int(c), sum(a)) for (i, _), c, a in zip(rows, label, alike)), key=str)
    docs = frame(spark, rows)
    assert rows_of(ngram_join.join_near_duplicates(spark, docs), "doc_id", "class_id", "n_links") == expected
    kept = ngram_join.keep_one_of_each_class(spark, docs)
    assert kept.columns == docs.columns
    assert rows_of(kept, "doc_id") == sorted({(c,) for _, c, _ in expected}, key=str)


def test_documents_without_or_with_reused_ids_are_no_duplicates(spark):
    texts = [prose(seed=900 + k) for k in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, "!"), (5, "?"), (6, texts[3])]
    kept = ngram_join.keep_one_of_each_class(spark, frame(spark, rows))
    assert rows_of(kept, "doc_id", "text") == sorted(rows[:-1], key=str)


def test_groups_beyond_a_block_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    words = prose(words=200, seed=3).split()
    docs = frame(spark, [(i, " ".join([*words, f"end{i}"])) for i in range(11)])
    assert rows_of(ngram_join.join_near_duplicates(spark, docs), "class_id", "n_links") == [(0, 10)] * 11


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (1.0, 0.9)):
        bands, rows = ngram_join.choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= 64


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    expected = [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]
    assert rows_of(connected_components(spark, edges), "node", "label") == sorted(expected, key=str)


# --- benchmark items -------------------------------------------------------------------------


def test_contained_items_match_brute_force(spark, odd_rows):
    items = [(k, prose(words=n, seed=50 + k)) for k, n in enumerate((4, 5, 9, 20, 33, 70))] + [(9, None), (10, "")]
    rows = list(odd_rows)
    for i in range(60):
        words = items[i % 6][1].split()
        if i % 3:
            words[RANDOM.randrange(len(words))] = "other"
        rows.append((100 + i, f"{prose(words=RANDOM.randint(0, 300), seed=i)} {' '.join(words).upper()}, {prose(words=9, seed=-i)}"))

    def shingles(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    # The item of four words is one shingle as a whole.
    sets = {k: (n, shingles(t, n)) for k, t in items for n in [4 if k == 0 else 5]}
    expected = {(i, k) for i, t in rows for k, (n, s) in sets.items() if s and len(s & shingles(t, n)) / len(s) >= 0.8}
    docs, bench = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    assert set(rows_of(decontamination.find_contaminated(spark, docs, bench), "doc_id", "item_id")) == expected
    clean = decontamination.remove_contaminated(spark, docs, bench)
    assert clean.columns == docs.columns
    assert rows_of(clean, "doc_id") == sorted(((i,) for i, _ in rows if i not in {d for d, _ in expected}), key=str)


def test_short_items_are_found_as_a_whole(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "yes"), (3, "Name the four moons"), (4, "one two three four five six")], "item_id long, text string")
    rows = [(1, f"{prose()} who wrote 'Hamlet'"), (2, "who wrote"), (3, "yes"), (4, "name the four moons"), (5, "name the five moons"), (6, None), (7, "two three four five six")]
    found = decontamination.find_contaminated(spark, frame(spark, rows), items)
    assert rows_of(found, "doc_id", "item_id") == [(1, 1), (4, 3)]


# --- surrogates ------------------------------------------------------------------------------


def test_surrogates_keep_identity_kind_and_format(spark, odd_rows):
    """All persons, addresses and numbers are invented."""
    rows = [
        (20, "Ask Mr. Jon Doe or Mrs. Ann Doe, +1 (017) 555-7713, jo.d9@mail.example.com!"),
        (21, "Mr. Doe (JO.D9@mail.example.com) paid 4111 1111 1111 1111 from 10.1.2.3"),
        (22, "госпожа Анна Петрова, password=b7db7aa4a5fcc78305. Version 3.4, 12 items"),
    ]
    found = surrogates.replace_private_data(spark, frame(spark, rows + odd_rows), "a key").select("row.doc_id", "text", "n_entities")
    text = {r.doc_id: r.text for r in found.collect()}
    assert all(text[i] == t for i, t in odd_rows)
    a = re.fullmatch(r"Ask Mr\. (\w+rd) (\w+) or Mrs\. (\w+na) (\w+), \+1 \(\d{3}\) \d{3}-\d{4}, ([a-z]{2}\.[a-z]\d@\S+)!", text[20])
    b = re.fullmatch(r"Mr\. (\w+) \((\S+)\) paid \d{4} \d{4} \d{4} \d{4} from (\d+\.){3}\d+", text[21])
    assert a[2] == a[4] == b[1] and a[5] == b[2].lower() and "Doe" not in text[20] + text[21]
    assert re.fullmatch(r"госпожа [А-я]+на [А-я]+, password=[0-9a-f]{18}\. Version 3\.4, 12 items", text[22])
    assert "b7db7aa4a5fcc78305" not in text[22]


def test_names_and_national_numbers_of_every_form_are_found_whole(spark):
    """All persons and numbers are invented."""
    names = [
        "Mrs Anna Maria Schmidt", "Mr. Jean-Luc Picard", "Mr. McDonald", "Mr. O'Brien", "Herr Ludwig van der Berg", "Frau von Stein",
        "Mr. J. R. Smith", "Madame d'Arcy", "Señora María José García-López", "госпожа Анна Мария Петрова",
    ]
    phones = ["(555) 555-0134", "555-555-0134", "030 5550 1234", "0171/5550123", "01 55 50 12 34", "01715550123", "(030) 555 01 23"]
    others = ["on 01.02.2024 12:30", "no 12345678", "from 2019-2024", "ratio 0.123456789", "Mr. and"]
    rows = [(i, f"ask {x}, then") for i, x in enumerate(names + phones + others)]
    found = surrogates.replace_private_data(spark, frame(spark, rows), "a key").select("row.doc_id", "text", "n_entities").collect()
    text = {r.doc_id: r.text for r in found}
    for i, name in enumerate(names):
        parts = re.findall(r"\w{3,}", name)[name[:3] != "Mr.":]
        assert text[i].endswith(", then") and not any(re.search(rf"\b{p}\b", text[i]) for p in parts), text[i]
    for i, phone in enumerate(phones, len(names)):
        assert re.sub(r"\d", "0", text[i]) == re.sub(r"\d", "0", f"ask {phone}, then") and text[i] != rows[i][1], text[i]
    assert all(text[i] == t for i, t in rows[len(names + phones):])
    assert all(r.n_entities == (r.doc_id < len(names + phones)) for r in found)


def test_bare_names_and_regrouped_numbers_keep_their_stand_ins(spark):
    """All persons and numbers are invented."""
    rows = [
        (1, "Mrs Anna Schmidt called. Later Anna Schmidt paid, and SCHMIDT's bill was a schmidt-free one. Annabel left"),
        (2, "Frau Ida van der Berg. Berg or van der Berg"),
        (3, "4111 1111 1111 1111, 4111-1111-1111-1111 and 4111111111111111"),
        (4, "+49 171 5550123, +49-171-555-0123; 0171 5550123, 0171/555 01 23"),
        (5, "Anna Schmidt is not named with a form of address here"),
        (6, "Mr. J. R. Moss, J. or Moss"),
    ]
    found = surrogates.replace_private_data(spark, frame(spark, rows), "a key").select("row.doc_id", "text", "n_entities").collect()
    text, entities = {r.doc_id: r.text for r in found}, {r.doc_id: r.n_entities for r in found}
    a = re.fullmatch(r"Mrs (\w+na) (\w+) called\. Later (\w+) (\w+) paid, and (\w+)'s bill was a schmidt-free one\. Annabel left", text[1])
    assert a[1] == a[3] and a[2] == a[4] == a[5] and "Anna " not in text[1] and entities[1] == 4
    b = re.fullmatch(r"Frau \w+na (\w+)\. (\w+) or (\w+)", text[2])
    assert b[1] == b[2] == b[3] != "Berg"
    cards = {re.sub(r"\D", "", card) for card in re.split(", | and ", text[3])}
    assert len(cards) == 1 and cards != {"4111111111111111"} and re.fullmatch(r"(\d{4} ){3}\d{4}, (\d{4}-){3}\d{4} and \d{16}", text[3])
    abroad, home = ({re.sub(r"\D", "", n) for n in part.split(", ")} for part in text[4].split("; "))
    assert len(abroad) == len(home) == 1 and abroad != {"491715550123"} and home != {"01715550123"}
    assert min(abroad).startswith("49") and text[5] == rows[4][1]
    assert "Moss" not in text[6] and ", J. or " in text[6]


def test_the_key_comes_from_the_session(spark):
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "a key")
    try:
        assert surrogates.secret_key(spark) == "a key"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_clashing_surrogates_draw_again(spark, monkeypatch):
    """With one syllable per script, all first draws of invented family names are the same."""
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ("ba",) * 15 + ("de",), "cyrillic": ("ба",) * 16})
    rows = [(i, f"Mr. {name}") for i, name in enumerate(("Adams", "Brown", "Clark", "Davis", "Evans", "Frank", "Green"))]
    found = surrogates.replace_private_data(spark, frame(spark, rows), "a key").select("text").collect()
    assert len({r.text for r in found}) == len(rows)


# --- pipeline --------------------------------------------------------------------------------


def test_pipeline_runs_and_takes_empty_tables(spark, tmp_path):
    rows = [(i, prose(["en", "fr"][i % 2], 60, seed=i), ["en", "fr"][i % 2]) for i in range(60)]
    rows += [(60, rows[0][1], "en"), (61, None, None), (62, "123", "en")]
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    item = spark.createDataFrame([(1, rows[5][1])], "item_id long, text string")
    for folder in ("full", "none"):
        item.write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert rows_of(found, "doc_id") == sorted(((i,) for i in range(60) if i != 5), key=str)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_every_operator_takes_empty_tables(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    file = byte_pair.vocabulary_file()
    results = [
        line_frequency.apply_quality_rules(spark, docs),
        quality_classifier.score_quality(spark, docs, labels),
        toxicity.find_toxic_sentences(docs, toxicity.learn_toxicity(docs, labels)),
        sharding.number_within_shards(spark, sharding.assign_shards(docs)),
        surrogates.replace_private_data(spark, docs, "a key"),
        byte_pair.token_digests(docs, file),
        ngram_join.join_near_duplicates(spark, docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_documents_without_any_language_label(spark):
    docs = frame(spark, [(k, prose(seed=k), None) for k in range(20)])
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 20
