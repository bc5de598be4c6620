"""Each corpus operator against a plain statement of its result, odd rows included."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from conftest import words
from pyspark.sql import functions as F

from tickstream.llm import (
    decontaminate,
    language,
    line_chunks,
    mixing,
    near_duplicates,
    passages,
    quality,
    quotes,
    sharding,
    toxicity,
)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_counts(docs, odd_rows):
    got = {r.doc_id: r for r in quality.text_counts(docs).collect()}
    for doc_id, text, *_ in odd_rows:
        own, places, covered = spaced(text), defaultdict(list), set()
        for i in range(len(own) - 7):
            places[tuple((text or "").split()[i : i + 8])].append(i)
        for found in places.values():
            covered |= {i + j for i in found for j in range(8) if len(found) > 1}
        row = got[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(own), len(covered))
        assert row.word_chars == sum(map(len, own))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.3), (2, 50, 0.1), (3, 1000, 0.01), (40, 900, 0.05)]
    for k, n, p in cases:
        expected = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert math.isclose(got, expected, rel_tol=1e-9)


def test_quality_cutoffs_reject_junk_and_keep_good(spark, docs, no_docs):
    # Made up for the test: good texts are plain, junk has a symbol on every word.
    rows = [(i, " ".join(w + "#" * (i % 5 == 0) for w in words(i, 30)), "en") for i in range(3000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(3000)], "doc_id long, quality int")
    judged = quality.judge_documents(made, labels)
    assert judged.where("kept = (doc_id % 5 = 0)").isEmpty()
    assert quality.judge_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.judge_documents(no_docs, labels).isEmpty()


def test_near_duplicates_match_brute_force(docs, odd_rows, no_docs):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for doc_id, text, *_ in odd_rows:
            own, k = spaced(text), min(size, len(spaced(text)))
            sets[doc_id] = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own else set()
        group = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
        assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == sorted(
            (i or -1, len(s), group[i]) for i, s in sets.items() if i is not None
        )
        assert len(got) == len(odd_rows)
    assert near_duplicates.near_duplicate_groups(no_docs).isEmpty()


def test_linked_groups_of_many_random_sets():
    r = np.random.default_rng(5)
    base = r.integers(0, 1 << 60, 100, dtype=np.uint64)
    sets = [np.unique(np.append(base[r.random(100) > 0.05], r.integers(0, 1 << 60, i % 9, dtype=np.uint64))) for i in range(80)]
    group = np.arange(len(sets))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                common = len(np.intersect1d(one, two))
                if 100 * common >= 90 * (len(one) + len(two) - common):
                    group[a] = group[b] = min(group[a], group[b])
    assert near_duplicates.linked_groups(sets, 90).tolist() == group.tolist()


def test_benchmark_passages(spark, docs, odd_rows, no_docs):
    items = [(1, " ".join(words(1, 120)[30:45])), (2, "ONE"), (3, None), (None, "one"), (4, "--"), (10, "One two")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    runs = defaultdict(set)
    for item, text in items:
        own = decontaminate.normal_words(text or "") if item else []
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            runs[tuple(own[i : i + min(10, len(own))])].add(str(item))
    for most in (10_000, 60):
        got = decontaminate.benchmark_passages(docs.where("doc_id is not null"), bench, most)
        got = {r.doc_id: r for r in got.withColumn("n_hit", decontaminate.words_in_spans()).collect()}
        for doc_id, text, *_ in odd_rows[:-1]:
            own, hit, found = decontaminate.normal_words(text or ""), set(), set()
            for run, ids in runs.items():
                for i in range(len(own) - len(run) + 1):
                    if tuple(own[i : i + len(run)]) == run:
                        hit |= set(range(i, i + len(run)))
                        found |= ids
            assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id].items) == (len(own), len(hit), sorted(found))
    assert decontaminate.contamination_report(decontaminate.cut_passages(docs, bench), bench).where("contaminated").isEmpty()
    assert decontaminate.cut_passages(docs, bench).columns == docs.columns
    assert decontaminate.drop_contaminated(no_docs, bench).isEmpty()
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_mix_moves_shortages_to_siblings_first(spark, docs, no_docs):
    leaves = spark.createDataFrame(
        [("a", "x", 10, 1.0), ("a", "y", 1000, 1.0), ("b", "z", 1000, 1.0), ("b", None, 1000, 1.0)],
        "top string, leaf string, tokens long, weight double",
    )
    got = mixing.leaf_budgets(leaves, ["top", "leaf"], F.lit(400), 1.0).collect()
    assert {(r.top, r.leaf): round(r.share) for r in got} == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 100, ("b", None): 100}
    mixed = mixing.mix_sources(docs, mixing.corpus_tree(docs), fraction=1.0, epochs=2.0)
    assert mixed.count() == docs.count()
    assert mixed.where("copies not between 0 and 3").isEmpty()
    assert mixed.where("doc_id is null and copies = 0").isEmpty()
    twice = mixing.mix_sources(docs.union(docs), mixing.corpus_tree(docs))
    assert twice.count() == 2 * docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).isEmpty()


def test_a_new_shard_only_takes_records(docs, spark, no_docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = sharding.shard_report(many.union(docs.select("doc_id", "text")), 4)
    assert placed.where("grown_shard <> shard and grown_shard <> 4").isEmpty()
    for row in placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("d")).collect():
        assert row.n == row.last + 1 == row.d and row.n > 800
    uneven = sharding.assign_shards(many, [1.0, 3.0, 0.0]).groupBy("shard").count().collect()
    assert {r.shard: round(r["count"] / 1000) for r in uneven} == {0: 1, 1: 3}
    assert sharding.shard_report(no_docs).isEmpty()


def test_repeated_chunks_go_after_the_first(spark, docs, no_docs):
    notice = "\n".join(" ".join(words(i, 4)) for i in range(40))
    rows = [(i, f"{' '.join(words(100 + i, 9))}\n{notice}\nlast {i}") for i in range(5)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(made).collect()}
    assert got[0].text == rows[0][1]
    for i in range(1, 5):
        assert got[i].n_lines_removed >= 20
        assert got[i].text.startswith(rows[i][1].split("\n")[0]) and got[i].text.endswith(f"last {i}")
        assert len(got[i].text.split("\n")) + got[i].n_lines_removed == 42
    same = line_chunks.drop_repeated_chunks(docs)
    assert same.count() == docs.count()
    assert line_chunks.drop_repeated_chunks(no_docs).isEmpty()


def test_short_blocks_go_whole_wherever_they_stand(spark):
    # Made-up documents: each block of two to seven lines stands between different lines of two.
    rows = []
    for i in range(60):
        block = "\n".join(" ".join(words(5000 + 10 * i + j, 4)) for j in range(2 + i % 6))
        rows += [(2 * i + j, f"top {i} {j}\n{block}\nend {i} {j}") for j in range(2)]
    got = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(60):
        assert got[2 * i].text == rows[2 * i][1]
        assert (got[2 * i + 1].text, got[2 * i + 1].n_lines_removed) == (f"top {i} 1\nend {i} 1", 2 + i % 6)


def test_repeated_headings_stay(spark):
    # Made-up documents: one heading is common to all, a notice with a blank line inside to the last two.
    notice = "all rights\n\nreserved here"
    texts = ["a b\n\nIntroduction\n\nc d", "e f\n\nIntroduction\n\ng h", f"i\n{notice}\nj", f"k\n{notice}\n\nIntroduction"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_chunks.drop_repeated_chunks(made).collect()}
    assert got == {**{i: (t, 0) for i, t in enumerate(texts)}, 3: ("k\n\nIntroduction", 3)}


def test_quotes_rebuild_conversations(spark):
    # Made-up messages: two threads, an answer with nested quotes, odd rows.
    rows = [
        (1, 1, "shall we meet"), (2, 2, "> Shall  we meet\nyes at noon"), (3, 3, ">> shall we meet\n> yes at noon\n\nfine"),
        (4, 4, "other topic"), (5, 5, "> other topic\nindeed"), (6, 6, None), (7, 7, "> never said"), (8, None, "no time"), (9, 9, ""),
    ]
    got = quotes.conversations_without_quotes(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    got = {r.message_id: (r.conversation_id, r.parent_id, r.body) for r in got.collect()}
    assert got == {
        1: (1, None, "shall we meet"), 2: (1, 1, "yes at noon"), 3: (1, 2, "fine"), 4: (4, None, "other topic"), 5: (4, 4, "indeed"),
        6: (6, None, None), 7: (7, None, ""), 8: (8, None, "no time"), 9: (9, None, ""),
    }


def test_whole_quotes_find_the_parent(spark):
    # Made-up messages: a signature that is sent again, a missing parent, and equal short answers.
    sign = "ann\nsales\nphone 1"
    rows = [
        (1, 1, f"the blue one is sold\n{sign}"), (2, 2, f"new prices\n{sign}"),
        (3, 3, "\n".join(f"> {x}" for x in ["the blue one is sold", *sign.split("\n")]) + "\na pity"),
        (4, 4, "> never stored\n>> new prices\n>> ann\n>> sales\n>> phone 1\nindeed"),
        (5, 5, "> a pity\nthanks"), (6, 6, "> indeed\nthanks"), (7, 7, "> thanks\n>> a pity\nwelcome"),
        (8, 8, "> the blue one is sold\n> phone 1\nreally"),
    ]
    links = quotes.reply_links(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert {r.message_id: r.parent_id for r in links.collect()} == {3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 1}


def test_phrases_match_greedy_parsing(docs, no_docs):
    samples = {"x": [" ".join(words(5, 200, "abcde"))], "y": [" ".join(words(6, 200, "defgh"))]}
    parser = language.Parser(samples)
    texts = [" ".join(words(7, 30, "abcde")), "", "ab", " ".join(words(8, 50, "defgh"))]
    for text, counts in zip(texts, parser.phrases(pa.array(texts))):
        for name, count in zip(parser.languages, counts):
            known, phrases, start = samples[name][0], 0, 0
            while start < len(text):
                end = start + 1
                while end < len(text) and text[start : end + 1] in known:
                    end += 1
                phrases, start = phrases + 1, end
            assert abs(phrases - count) <= len(text) // language.STRETCH + 1
    got = language.identify_language(docs, docs)
    assert got.count() == docs.count()
    assert {r.lang_pred for r in got.where("doc_id in (4, 5, 6)").collect()} == {"und"}
    assert language.identify_language(docs, no_docs).where("lang_pred <> 'und'").isEmpty()


def test_a_language_of_long_texts_is_learned(spark):
    # Made-up languages: the second one has only texts that are longer than the whole sample.
    rows = [(i, " ".join(words(i, 100, "abcde")), "x") for i in range(20)]
    rows += [(100 + i, " ".join(words(100 + i, 9000, "vwxyzäß")), "y") for i in range(3)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.identify_language(made, made).where("lang_pred = 'y'").count() == 3
    assert all(sum(len(t.encode()) for t in texts) <= language.SAMPLE_BYTES for texts in language.language_samples(made).values())


def test_toxicity_finds_the_nearest_examples(spark, docs, no_docs):
    # Made up for the test: one invented word marks the toxic texts.
    rows = [(i, " ".join([*words(i, 40), *["zzgrumpf"] * (i % 4 == 0)])) for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(made, labels)
    assert scored.where("(score >= 0.5) <> (doc_id % 4 = 0)").isEmpty()
    index = toxicity.example_index(made, labels)
    vectors = np.random.default_rng(3).random((40, len(index.known)), dtype=np.float32)
    every = np.sort(vectors @ np.hstack(index.blocks), axis=1)[:, ::-1][:, : toxicity.NEIGHBOURS]
    assert np.allclose(index.nearest(vectors)[0], every, atol=1e-5)
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score not between 0 and 1").isEmpty()
    assert toxicity.score_toxicity(no_docs, labels).isEmpty()


def test_common_lines_chain_no_candidates(spark):
    # Made up for the test: each text has three of thirty common lines, and every tenth a near copy.
    lines = [words(700 + i, 25) for i in range(30)]
    texts = [sum((lines[i * k % 30] for k in (1, 7, 11)), words(50_000 + i, 150)) for i in range(600)]
    rows = [*enumerate(texts), *((600 + i, [*texts[i][:100], "new", *texts[i][101:]]) for i in range(0, 600, 10))]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    blocks = near_duplicates.candidate_blocks(made, near_duplicates.first_of_set(made, 5), 5, 80)
    assert max(r["count"] for r in blocks.groupBy("candidate").count().collect()) < 60
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(made).collect()}
    assert got == {i: i - 600 if i >= 600 else i for i, _ in rows}


def test_repeated_passages_are_found(docs, no_docs):
    got = {(r.doc_id, r.source_id): (r.first_word, r.last_word) for r in passages.repeated_passages(docs).collect()}
    assert got[1, 0] == (0, 119)
    assert got[3, 0] == (90, 149)
    assert {doc for doc, _ in got} == {1, 2, 3}
    assert passages.repeated_passages(no_docs).isEmpty()


def test_a_partial_earlier_copy_hides_no_repeated_passage(spark):
    # Made up for the test: the first text of each three holds only a part of what the others share.
    rows = []
    for i in range(60):
        shared = words(1000 + i, 50)
        texts = [words(2000 + i, 40) + shared[:38], words(3000 + i, 40) + shared, shared + words(4000 + i, 40)]
        rows += [(3 * i + j, " ".join(t)) for j, t in enumerate(texts)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in got} >= {(3 * i + 2, 3 * i + 1) for i in range(60)}


def test_changed_passages_are_found(spark):
    # Made up for the test: two texts share 50 words but for two of them; of every second pair an
    # earlier text holds 42 of the words.
    rows, n = [], 300
    for i in range(n):
        shared = words(9000 + i, 50)
        changed = [*shared[:20], "new", *shared[21:23], "newer", *shared[24:]]
        texts = [words(20000 + i, 40) + shared[:42] * (i % 2), words(30000 + i, 40) + shared, changed + words(40000 + i, 40)]
        rows += [(3 * i + j, " ".join(t)) for j, t in enumerate(texts)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.source_id) for r in got}
    for part in (0, 1):
        assert sum((3 * i + 2, 3 * i + 1) in pairs for i in range(part, n, 2)) >= 0.9 * n / 2


def test_changed_passages_are_found_between_partial_copies(spark):
    # Made up for the test: two texts share 50 words but for two of them, and texts that hold only the
    # first or the last 32 of these words stand before and between them.
    rows, n = [], 60
    for i in range(n):
        shared = words(110_000 + i, 50)
        changed = [*shared[:20], "new", *shared[21:23], "newer", *shared[24:]]
        fill = [words(120_000 + 20 * i + k, 30) for k in range(14)]
        parts = [fill[k] + (shared[18:] if k % 2 else shared[:32]) + fill[k + 1] for k in range(0, 11)]
        rows += [*parts[:5], fill[12] + shared, *parts[5:], changed + fill[13]]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    pairs = {(r.doc_id, r.source_id) for r in passages.repeated_passages(made).collect()}
    assert sum((13 * i + 12, 13 * i + 5) in pairs for i in range(n)) >= 0.95 * n


def test_every_window_is_compared_with_all_before_it():
    # Made up for the test: windows are cut from a few texts, some words changed, and compared one by one.
    r, width, share = np.random.default_rng(4), 8, 0.75
    texts = r.integers(1, 2**32, (4, 40), dtype=np.uint64)
    cut = [(k, a) for k, a in zip(r.integers(0, 4, 60), r.integers(0, 25, 60))]
    windows = [np.where(r.random(15) < 0.15, r.integers(1, 2**32, 15, dtype=np.uint64), texts[k, a : a + 15]) for k, a in cut]
    links = passages.window_links(np.concatenate(windows), np.arange(61) * 15, width, share)
    group, kept = list(range(60)), set(zip(*links.tolist()))
    for a, b in kept:
        group = [group[b] if g == group[a] else g for g in group]
    for i, window in enumerate(windows):
        for start in range(15 - width + 1):
            holds = [j for j in range(i) if np.isin(window[start : start + width], windows[j]).sum() >= share * width]
            assert not holds or (i, holds[0]) in kept
            assert all(group[j] == group[i] for j in holds)


def test_unchanged_passages_match_brute_force(spark):
    # Made up for the test: texts are dealt from a few stretches, so many of them share 50 words or more.
    r = np.random.default_rng(5)
    stretches = [words(600 + i, int(r.integers(10, 80))) for i in range(40)]
    texts = [[w for k in r.integers(0, 40, r.integers(0, 25)) for w in stretches[k]] for _ in range(120)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = defaultdict(list)
    for row in passages.repeated_passages(spark.createDataFrame([*rows, rows[7]], "doc_id long, text string")).collect():
        assert row.source_id < row.doc_id
        found[row.doc_id].append((row.first_word, row.last_word))
    seen = set()
    for i, text in enumerate(texts):
        own = [tuple(text[a : a + 50]) for a in range(len(text) - 49)]
        for a, stretch in enumerate(own):
            assert stretch not in seen or any(low <= a and a + 49 <= high for low, high in found[i])
        seen |= set(own)


def test_compact_windows_hold_every_stretch():
    # Two rows with repeated values: each stretch's signature stands in a window that holds the stretch.
    r, width = np.random.default_rng(8), 6
    shingles, at = r.integers(0, 30, 80, dtype=np.uint64) << np.uint64(32), np.array([0, 30, 33, 80])
    row, signature, first, last = passages.compact_windows(shingles, at, width)
    for i in range(3):
        own = shingles[at[i] : at[i + 1]]
        for start in range(len(own) - width + 1):
            alone = passages.compact_windows(own[start : start + width], np.array([0, width]), width)[1]
            for s in alone:
                k = np.flatnonzero((row == i) & (signature == s))
                assert len(k) == 1 and first[k[0]] <= start and start + width - 1 <= last[k[0]]
    assert set(row) == {0, 2}
