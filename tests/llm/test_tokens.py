"""Token counts, packing and mixing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from claimwise.llm import mixing, packing, tokens


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_are_the_tokenizers(spark, docs, rows):
    odd = [" a  <|endoftext|>  b\n\n c", "\x85 x   y \x1c z", "don't  'll\t\t'S", "日本語 テキスト　です"]
    more = docs.unionByName(spark.createDataFrame([(-k, x, None, None, "-") for k, x in enumerate(odd, 1)], docs.schema))
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    texts = {x[0]: x[1] or "" for x in rows} | {-k: x for k, x in enumerate(odd, 1)}
    for x in tokens.count_tokens(more, _file("byte_bpe_50k.json")).collect():
        n = len(tokenizer.encode(texts[x.doc_id], add_special_tokens=False).ids)
        assert (x.n_tokens, x.n_bytes, x.over_limit) == (n, len(texts[x.doc_id].encode()), n > 1024)


def test_packed_pieces_hold_every_id_once(docs, rows):
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    got = packing.pack_documents(docs, _file("word_bpe_49k.json"), length=64, group_documents=40).collect()
    want = Counter()
    for x in rows:
        ids = np.array([*tokenizer.encode(x[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want.update((x[0], s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes()), len(ids)) for s in range(0, len(ids), 64))
    assert Counter((x.doc_id, x.start, x.length, x.ids_crc32, x.doc_tokens) for x in got) == want
    sequences = defaultdict(list)
    for x in got:
        sequences[x.sequence_id].append((x.offset, x.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) * 64 < 1.15 * sum(x.length for x in got)


def test_word_ids_are_the_tokenizers():
    path, rng = _file("word_bpe_49k.json"), random.Random(7)
    tokenizer, ids = Tokenizer.from_file(path), packing.WordIds(path, limit=500)
    letters = "aAbİIıßẞéÉç.,!*'\"–0129ÅǅΣςनक़中한ﬁ²½\u0301\u0307 s\x85"
    texts = ["BELGESİ.", "İ", "IŞIĞI!", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(4000))]
    for text in texts:
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join(map(ids.__getitem__, text.encode().split())) == want


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 100, 500).tolist()
    free, want = [], {}
    for k in sorted(range(500), key=lambda k: -lengths[k]):
        bin = next((i for i, room in enumerate(free) if room >= lengths[k]), len(free))
        free[bin:] = free[bin:] or [100]
        want[k] = (bin, 100 - free[bin])
        free[bin] -= lengths[k]
    assert packing.first_fit_decreasing(lengths, 100) == [want[k] for k in range(500)]


def test_targets_share_the_excess():
    assert mixing.share_targets([100, 100, 100], [1, 1, 1], 3) == [100, 100, 100]
    assert mixing.share_targets([10, 100, 190], [3, 1, 1], 3) == [30, 135, 135]
    assert mixing.share_targets([0, 0], [1, 2], 3) == [0, 0]


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 10, 0, 333])
    parts = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert parts.shape == (7, 4) and (parts.sum(axis=0) == quotas).all()
    assert np.ptp(parts.sum(axis=1)) <= 7


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (5 + k % 50), f"s{k % 7 if k % 3 else 0}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.plan_mix(docs).collect()
    taken, target = Counter(), {}
    for x in planned:
        assert 0 <= x.times <= 3 and len(x.shards or []) == x.times
        taken[x.source] += x["size"] * x.times
        target[x.source] = x.target
    assert all(abs(taken[s] / target[s] - 1) < 0.01 for s in target)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(x.doc_id for x in mixed.collect()) == Counter({x.doc_id: x.times for x in planned if x.times})


def test_long_documents_do_not_stop_a_source_short_of_its_target(spark):
    for sizes, target in (([10] * 30 + [300] + [10] * 70, 500), ([10] * 100 + [300], 1150), ([700] + [10] * 30, 650)):
        sizes = np.array(sizes)
        assert abs(sizes[mixing.fill_target(sizes, target)].sum() - target) <= 50
    rows = [(k, "w " * 20, f"s{k % 2}") for k in range(2000)]
    rows += [(5000 + k, "w " * 6000, f"s{k % 2}") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        taken, target, places = Counter(), {}, Counter()
        for x in mixing.plan_mix(docs, seed=seed, shards=4).collect():
            taken[x.source] += x["size"] * x.times
            target[x.source] = x.target
            places.update(x.shards or [])
        assert all(abs(taken[s] / target[s] - 1) < 0.005 for s in target)
        assert set(places) == set(range(4))


def test_the_mix_does_not_choose_by_length():
    """Over many orders of the same blocks, long and short ones are taken about as often."""
    rng, often = np.random.default_rng(2), np.zeros(300)
    sizes = rng.integers(5, 400, 300)
    for _ in range(400):
        order = rng.permutation(300)
        taken = mixing.fill_target(sizes[order], 0.4 * sizes.sum())
        assert abs(sizes[order][taken].sum() / sizes.sum() - 0.4) < 0.001
        often[order] += taken
    long = sizes > np.median(sizes)
    assert abs(often[long].mean() - often[~long].mean()) < 0.03 * 400


def test_shards_grow_with_the_mix(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "w " * 100, f"s{k % 3}") for k in range(900)], "doc_id long, text string, source string")
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    places = Counter(s for x in mixing.plan_mix(docs).collect() for s in x.shards or [])
    assert set(places) == set(range(18)) and max(places.values()) < 2 * min(places.values())


def test_odd_and_empty_tables(docs, empty, rows):
    assert mixing.plan_mix(docs).count() == len(rows)
    assert mixing.mix_sources(empty).count() == 0
    assert tokens.count_tokens(empty, _file("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, _file("word_bpe_49k.json")).count() == 0


def test_plain_words_are_kept_once():
    ids = packing.WordIds(_file("word_bpe_49k.json"))
    assert ids[b"Word,"] == ids[b"word"] + ids[b","]
    assert b"word" in ids and "word" not in ids.parts
