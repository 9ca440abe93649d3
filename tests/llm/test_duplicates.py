"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash

from claimwise.llm import line_quality, passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    group = {x: x for x in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {x: top(x) for x in prints}


def test_near_duplicates_equal_brute_force(docs, rows):
    prints = [_fingerprint(x[1]) for x in rows]
    groups = _groups(set(prints))
    smallest = {}
    for x, p in zip(rows, prints):
        if x[0] is not None:
            smallest[groups[p]] = min(smallest.get(groups[p], x[0]), x[0])
    want = Counter((x[0], p, smallest[groups[p]]) for x, p in zip(rows, prints))
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((x.doc_id, x.fingerprint % (1 << 64), x.component_id) for x in got) == want
    kept = [x.doc_id for x in simhash.keep_one_per_group(docs).collect()]
    assert Counter(kept) == Counter([*set(smallest.values()), None])


def test_fingerprints_two_bits_apart_meet_at_an_anchor():
    rng = np.random.default_rng(1)
    for _ in range(200):
        one = int(rng.integers(0, 1 << 64, dtype=np.uint64))
        a, b = rng.choice(64, 2, replace=False)
        other = one ^ 1 << int(a) ^ 1 << int(b)
        found, owner = simhash.anchors(np.array([one, other], np.uint64))
        assert set(found[owner == 0]) & set(found[owner == 1])


def test_close_fingerprints_form_groups(spark):
    rng = np.random.default_rng(2)
    prints = set()
    for start in rng.integers(0, 1 << 62, 40).tolist():
        for _ in range(12):
            prints.add(start)
            start ^= 1 << int(rng.integers(63)) ^ 1 << int(rng.integers(63))
    got = simhash.fingerprint_groups(spark.createDataFrame([(x,) for x in prints], "p long"), "p").collect()
    assert {x.p: x.group for x in got} == _groups(prints)


def _without_repeats(rows):
    first = {}
    for x in rows:
        words = WORD.findall(x[1] or "")
        for i in range(len(words) - 12) if x[0] is not None else ():
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, x[0]), x[0])
    for x in rows:
        words = WORD.findall(x[1] or "")
        gone = {
            j for i in range(len(words) - 12) if x[0] is not None and first[tuple(words[i : i + 13])] < x[0]
            for j in range(i, i + 13)
        }
        yield x[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_passages_equal_brute_force(docs, rows):
    got = passages.remove_repeated_passages(docs).collect()
    assert Counter((x.doc_id, x.n_words, x.n_removed, " ".join(WORD.findall(x.kept_text or ""))) for x in got) == Counter(
        _without_repeats(rows)
    )
    kept = passages.without_repeated_passages(docs)
    assert kept.columns == docs.columns  # n_words is a column of the documents here
    assert kept.count() == sum(n == 0 or gone < n for _, n, gone, _ in _without_repeats(rows))


def test_common_lines_go_and_copies_stay(spark):
    # made up: a notice that unrelated documents of one host share, and copies of one document
    notice = "please accept all cookies to read on"
    rows = [(k, f"{notice}\n" + " ".join(f"w{k}x{j}" for j in range(30)), "h") for k in range(20)]
    rows += [(100 + k, "\n".join(" ".join(f"line{i}word{j}" for j in range(8)) for i in range(5)), "h") for k in range(40)]
    rows += [(200 + k, f"{notice}\nonly {k} of these words are its own", "h") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {x.doc_id: x.text for x in line_quality.apply_quality_rules(docs).collect()}
    assert set(kept) == {x[0] for x in rows if x[0] < 200}
    assert not any(notice in text for text in kept.values())
    assert kept[100] == rows[20][1]


def test_lines_of_many_documents_go_beside_other_shared_lines_and_copies(spark):
    # made up: pages that share a menu, a notice and a footer, and many copies of one text with the notice
    shared = [" ".join(f"{part}{j}" for j in range(7)) for part in ("menu", "notice", "footer", "imprint")]

    def own(k, n):
        return [" ".join(f"own{k}x{i}y{j}" for j in range(6)) for i in range(n)]

    rows = [(k, "\n".join([*shared, *own(k, 3)]), "h") for k in range(30)]
    rows += [(100 + k, "\n".join([*shared, *own(k + 100, 1)]), "h") for k in range(5)]  # little of their own
    rows += [(200 + k, "\n".join([shared[1], *own(200, 5)]), "h") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {x.doc_id: x.text for x in line_quality.apply_quality_rules(docs).collect()}
    want = {k: "\n".join(own(k, 3)) for k in range(30)} | {200 + k: "\n".join(own(200, 5)) for k in range(80)}
    assert kept == want


def test_quality_measures_equal_brute_force(docs, rows):
    def measures(text):
        words, text = WORD.findall(text or ""), text or ""
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        repeated = {j for i, x in enumerate(runs) if count[x] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))

    got = line_quality.judge_documents(docs).collect()
    assert Counter(
        (x.doc_id, x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) for x in got
    ) == Counter((x[0], *measures(x[1])) for x in rows)


def test_empty_tables(empty):
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert passages.remove_repeated_passages(empty).count() == 0
    assert line_quality.apply_quality_rules(empty).count() == 0


def test_one_row_stays_of_rows_with_one_id_and_fingerprint(spark):
    rows = [(1, "one two three four"), (1, "One two three  four"), (1, "one two three four"), (2, None), (2, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(x.doc_id for x in kept.collect()) == [1, 2]


def test_quality_verdicts_equal_brute_force(spark, rows):
    """Shared lines count per distinct text of a host; nearly equal pages are several."""
    rng = random.Random(9)
    menu = [" ".join(rng.choices(["home", "news", "shop", "about"], k=12)) + f" {k}" for k in range(50)]
    pages = [(1000 + k, "\n".join([*menu, f"own words of page number {k}"]), None, "h1", "-") for k in range(12)]
    copies = [(2000 + k, "only this one text is copied many times over, which is no reason to reject it", None, "h2", "-") for k in range(40)]
    table = [*rows, *pages, *copies]
    holders = defaultdict(set)

    def keys(text):
        return {" ".join(x.lower().split()) for x in (text or "").split("\n") if x.strip(line_quality.SPACES)}

    for _, text, _, host, _ in table:
        for key in keys(text):
            holders[host, key].add(text)
    want = Counter()
    for doc_id, text, _, host, _ in table:
        words = (text or "").encode().split()
        left = sum(len(x.encode().split()) for x in (text or "").split("\n") if len(holders.get((host, " ".join(x.lower().split())), ())) <= 10)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        good = len(words) >= 10 and 100 * len(twice) <= 20 * len(words)
        want[doc_id, good and left >= 10 and left >= 0.3 * len(words)] += 1
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_words string")
    got = line_quality.judge_documents(docs)
    assert Counter((x.doc_id, x.kept) for x in got.collect()) == want
    assert not any(want[x[0], True] for x in pages) and all(want[x[0], True] for x in copies)


def test_passages_of_a_table_with_a_column_named_found(docs):
    named = docs.withColumn("found", docs.doc_id)
    kept = passages.without_repeated_passages(named)
    assert kept.columns == named.columns and kept.count() == passages.without_repeated_passages(docs).count()


def test_found_keys_come_back_in_a_row_for_each_group_of_documents():
    rng = np.random.default_rng(5)
    ids, keys = rng.integers(-50, 400, 5000), rng.integers(0, 1 << 40, 5000)
    buckets = [passages._to_groups(ids[k::7], keys[k::7], 3) for k in range(7)]
    assert all(len(rows) == 3 for rows in buckets)  # not one for each of hundreds of documents
    got = {}
    for _, rows in pd.concat(buckets).groupby("group"):
        got |= {i: sorted(found) for i, found in passages._of_documents(rows).itertuples(index=False)}
    assert got == {i: sorted(keys[ids == i]) for i in set(ids)}
    assert passages._to_groups(ids[:0], keys[:0], 3).empty
