"""Corpus operators against direct evaluations on small made-up rows with odd cases."""

import os
import random
import re
import struct
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from alertcast.llm import (
    contamination,
    licenses,
    line_rules,
    near_duplicates,
    quality_model,
    repeats,
    sharding,
    token_counts,
    toxicity,
)
from alertcast.llm.bpe_codec import BytePairTokenizer
from alertcast.llm.components import connected_components
from alertcast.llm.staging import split_by_keys

SCHEMA = "doc_id long, text string, source string, content string, words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Invented words: copies, near copies, shared passages, nulls, blanks and one long text."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(900)] + ["Ähre", "naïve", "x y"]
    draw = lambda n: [pick.choice(words) for _ in range(n)]
    base, passage = draw(120), draw(45)
    texts = [None, "", " \n\t", "one two", "One two", "a a a a a a a a a a"]
    texts += [" ".join(base)] * 4
    for k in range(12):
        changed = list(base)
        for at in pick.sample(range(120), k % 4):
            changed[at] = "new" + str(k)
        texts.append(" ".join(changed))
    texts += [" ".join(draw(30) + passage + draw(30)) for _ in range(5)]
    texts += [" ".join(draw(70)) for _ in range(10)] + [" ".join(draw(4000)), " ".join(draw(40) * 3)]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(k, text, "host" if k % 3 else None, "x", 1) for k, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 40), (40, 40)], "a long, b long")
    found = {row.node: row.root for row in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 21)} | {50: 40}


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())


def test_the_driver_gets_one_table_of_shingle_frequencies(spark):
    rows = spark.createDataFrame([(f"a{k} b c d e f",) for k in range(32)], "text string").repartition(8)
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "12m")
    try:
        found = near_duplicates.shingle_frequencies(rows, 5)
    finally:
        conf.set("spark.driver.maxResultSize", before)
    assert found.nbytes == 8 << near_duplicates.ORDER_BITS and found.max() == 32 and found.sum() >= 64


def test_near_duplicates_of_a_very_frequent_sentence(spark, monkeypatch):
    """Made-up texts: the sentence is frequent enough to be split, and only two texts consist of it."""
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 10)
    sentence = "all of our offers are subject to change"
    texts = [(k, sentence + "".join(f" t{k}w{j}" for j in range(60))) for k in range(16)]
    docs = spark.createDataFrame([*texts, (100, sentence), (101, sentence + " today")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: k for k in range(16)} | {100: 100, 101: 100}


def test_differencing_keeps_groups_and_balances(docs, rows):
    assert sharding.difference([], 3) == []
    shards = sharding.difference([8, 7, 6, 5, 4], 2)
    sums = Counter()
    for size, shard in zip([8, 7, 6, 5, 4], shards, strict=True):
        sums[shard] += size
    assert sorted(sums.values()) == [14, 16]
    found = sharding.balanced_shards(docs, 4).collect()
    text = {k: t or "" for k, t, *_ in rows}
    assert len(found) == len(rows)
    assert len({(text[r.doc_id], r.shard) for r in found}) == len(set(text.values()))
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeats_are_cut_in_small_batches():
    texts = pa.array([f"a b  c{k}" for k in range(1200)])
    starts = pa.array([[1] if k == 700 else None for k in range(1200)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([texts], ["text"]), starts], ["row", "starts"])
    made = list(repeats._cut(2)(iter([batch])))
    assert max(part.num_rows for part in made) <= 500
    kept = pa.Table.from_batches(made)["kept_text"].to_pylist()
    assert kept == ["a" if k == 700 else f"a b c{k}" for k in range(1200)]


def test_repeats_equal_direct_window_counts(docs, rows):
    split = {k: WORD.findall(text or "") for k, text, *_ in rows}
    times = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    expected = {}
    for k, w in split.items():
        cut = {i + j for i in range(len(w) - 34) if times[tuple(w[i : i + 35])] > 1 for j in range(35)}
        expected[k] = (len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut))
    found = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in found.values()) > 45 * 5


def test_texts_without_shared_passages_are_not_shuffled(spark):
    passage = " ".join(f"p{k}" for k in range(40))
    texts = [(k, " ".join(f"w{k}x{j}" for j in range(50)) + (f" {passage}" if k in (7, 21) else "")) for k in range(60)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeats.without_repeats(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.row.doc_id: r.n_removed for r in found} == {k: 40 if k in (7, 21) else 0 for k in range(60)}
    # A shuffle would deal them by hash; rows that stay where they were read keep their order.
    assert [r.row.doc_id for r in found if not r.n_removed] == [k for k in range(60) if k not in (7, 21)]


def test_rows_are_split_by_keys_without_losing_any(spark):
    rows = spark.createDataFrame([(k,) for k in [None, 0, -1, 7, 1 << 40, -(1 << 62), 32767, 32768, 32768]], "key long")
    keys = spark.createDataFrame([(-1,), (32768,), (-(1 << 62),)], "key long")
    near, rest = ([r.key for r in part.collect()] for part in split_by_keys(rows, keys, "key"))
    # 0 and 2**40 share their bit with -2**62.
    assert Counter(near) == Counter([-1, 32768, 32768, -(1 << 62), 0, 1 << 40])
    assert Counter(rest) == Counter([None, 7, 32767])


def test_contamination_finds_phrases_and_leaves_others(spark, docs, rows):
    words = WORD.findall(rows[-2][1])
    items = spark.createDataFrame(
        [(1, " ".join(words[100:115])), (2, "one TWO"), (3, None), (4, "..."), (None, "a a"), (5, " ".join(words[200:209] + ["gone"])),
         (6, " ".join(words[300:304] + ["one"] + words[305:310]))],
        "item_id long, text string",
    )
    found = {r.doc_id: (r.n_hit, r.items) for r in contamination.contamination_report(docs, items).collect() if r.n_hit}
    assert found == {3: (2, ["2"]), 4: (2, ["2"]), rows[-2][0]: (15, ["1"])}
    near = contamination.benchmark_matches(docs, items, share=0.9).where("item_id >= 5").collect()
    assert {(r.doc_id, r.item_id, r.start, r.exact) for r in near} == {(rows[-2][0], 5, 200, False), (rows[-2][0], 6, 300, False)}
    report = {r.doc_id: (r.n_near_hit, r.near_items) for r in contamination.contamination_report(docs, items).collect()}
    assert report[rows[-2][0]] == (35, ["1", "5", "6"])
    assert contamination.uncontaminated(docs, items).count() == len(rows) - 3


def test_line_rules_remove_boilerplate_and_keep_copies(spark):
    body = lambda k: "\n".join(" ".join(f"u{k}x{i}y{j}" for j in range(15)) for i in range(5))
    footer = "Subscribe  to our newsletter today"
    texts = [body(k) + "\n" + footer.upper() for k in range(8)] + [body(99)] * 8 + [None, "", footer]
    docs = spark.createDataFrame([(k, t, "h", "x", 1) for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in line_rules.quality_verdicts(docs, max_documents=5).collect()}
    assert [found[k].n_boilerplate_words for k in (0, 8, 16)] == [5, 0, 0]
    assert [k for k, r in found.items() if not r.kept] == [16, 17, 18]
    kept = line_rules.kept_documents(docs, max_documents=5)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {k: body(k if k < 8 else 99) for k in range(16)}


@pytest.mark.parametrize("own_words", [1, 4, 8, 12, 20])
def test_pages_of_menu_lines_are_rejected(spark, own_words):
    """Made-up pages of one host: the same menu of 100 words and a few words of their own."""
    menu = "\n".join(" ".join(f"entry{k}part{j}" for j in range(10)) for k in range(10))
    pages = [menu + "\n" + " ".join(f"p{k}w{j}" for j in range(own_words)) for k in range(150)]
    docs = spark.createDataFrame([(k, t, "menus", "x", 1) for k, t in enumerate(pages)], SCHEMA)
    found = line_rules.quality_verdicts(docs).collect()
    assert {(r.n_boilerplate_words, r.kept, r.base_failed) for r in found} == {(100, False, False)}


def test_line_rule_measures_equal_direct_counts(docs, rows):
    texts = {k: text or "" for k, text, *_ in rows}
    for r in line_rules.quality_verdicts(docs).collect():
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        lines = [line for line in text.split("\n") if WORD.search(line)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(triples)
        repeated = {i + j for i, x in enumerate(triples) if times[x] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_shards_balance_bytes(docs, rows):
    import zlib

    raw = {k: (text or "").encode() for k, text, *_ in rows}
    total = Counter()
    for r in sharding.balanced_shards(docs, 4).collect():
        assert (r.size, r.text_crc32) == (len(raw[r.doc_id]) + 1, zlib.crc32(raw[r.doc_id]))
        total[r.shard] += r.size
    # The long text is more than a quarter of all bytes, so the others share the rest.
    rest = sorted(total.values())[:3]
    assert max(total.values()) == max(map(len, raw.values())) + 1 or max(total.values()) - min(total.values()) < 500
    assert max(rest) - min(rest) < 700


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


ODD_TEXTS = ["aaaaaaa", "It's  12 o'clock\n\n", "<|endoftext|> x", "ΑΣ İß ́e", "tab\tand\x1cmore ", "中文😀!!", " ", "", None]


def test_codec_and_counts_equal_the_library(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    data = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library, ours = Tokenizer.from_file(path), BytePairTokenizer(spark, path)
    in_one_pass = ours.encode_and_decode(data)
    assert sorted(in_one_pass.collect()) == sorted(ours.decode(ours.encode(data)).select(*in_one_pass.columns).collect())
    for row in in_one_pass.collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts.token_counts(data, path).collect():
        assert row.n_tokens == len(library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids)


def test_license_rules_need_their_order(spark):
    both = licenses.SENTENCES["mit-notice"] + "\n" + licenses.SENTENCES["as-is"]
    texts = ["x. Released under the MIT License.", both, "\n".join(reversed(both.split("\n"))), None, "licensed under cc by-nc 4.0."]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.license_scan(data).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: ["CC-BY-NC-4.0"]}


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
LESSER = "Tool is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
NOTICES = [
    (APACHE, "Apache-2.0"), (BSD, "BSD-2-Clause"), (BSD + "\n" + NAMES, "BSD-3-Clause"), (LESSER, "LGPL-2.1-or-later"),
    (LESSER.replace("Lesser ", "").replace("2.1", "2"), "GPL-2.0-or-later"), (LESSER.replace("Lesser", "Affero").replace("2.1", "3"), "AGPL-3.0-or-later"),
    (licenses.SENTENCES["mit-notice"] + "\n\n" + licenses.SENTENCES["as-is"], "MIT"), (licenses.SENTENCES["isc"], "ISC"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not", "MPL-2.0"),
]


@pytest.mark.parametrize("width", [30, 72, 80, 1000])
@pytest.mark.parametrize("sign", ["", "# ", " * "])
def test_wrapped_license_notices(width, sign):
    rules = licenses.LicenseRules(licenses.SENTENCES, licenses.RULES)
    for notice, licence in NOTICES:
        lines = [part for line in notice.split("\n") for part in textwrap.wrap(line, width, break_long_words=False) or [""]]
        assert rules.scan("Some tool.\n" + "\n".join(sign + line for line in lines)) == ([licence], [1])


def test_isotonic_blocks_are_means_in_order():
    assert quality_model.pool_adjacent(np.array([1, 1, 2]), np.array([1, 0, 2])).tolist() == [0.5, 0.5, 1]


def test_classifiers_separate_held_out_texts(spark):
    """Made-up texts: low quality ones are strewn with symbols, toxic ones hold one of two marked words."""
    pick = random.Random(5)
    texts, low, toxic = [], [], []
    for k in range(600):
        words = [f"v{pick.randrange(400)}" for _ in range(60)]
        low.append(k % 3 == 0)
        toxic.append(k % 4 == 0)
        if toxic[-1]:
            words[pick.randrange(60)] = pick.choice(["vile", "nasty"])
        texts.append(" ".join(w + "##" if low[-1] else w for w in words) if k else None)
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for scores, truth in ((quality_model.quality_scores, low), (toxicity.toxicity_scores, toxic)):
        if scores is toxicity.toxicity_scores:
            data = data.where("doc_id % 3 <> 0")
        labels = spark.createDataFrame([(k, int(truth[k])) for k in range(1, 600) if k % 5] + [(1, None)], "doc_id long, label int")
        found = {r.doc_id: r.score for r in scores(data, labels).collect()}
        assert len(found) == data.count() and all(0 <= score <= 1 for score in found.values())
        held = [k for k in found if k % 5 == 0 and k]
        right = np.mean([(found[k] >= (0.5 if scores is quality_model.quality_scores else 0.3)) == truth[k] for k in held])
        assert right > 0.95


def test_toxicity_learns_from_every_label(spark, monkeypatch):
    """Made-up texts, far more than one copy of the classifier trains on: three quarters are learnt from."""
    data = spark.createDataFrame([(k, f"v{k} w{k % 7}") for k in range(1200)], "doc_id long, text string")
    learnt, log_odds = [], toxicity.log_odds
    monkeypatch.setattr(toxicity, "log_odds", lambda seen, texts: learnt.append(texts.sum()) or log_odds(seen, texts))
    labels = data.selectExpr("doc_id", "int(doc_id % 4 = 0) AS label")
    assert toxicity.toxicity_scores(data, labels, 300).count() == 1200
    assert 800 < learnt[0] < 1000


def test_empty_tables(spark, empty, tokenizers_dir):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    for result in (
        near_duplicates.near_duplicate_groups(empty), sharding.balanced_shards(empty), repeats.without_repeats(empty),
        line_rules.quality_verdicts(empty), contamination.contamination_report(empty, items), licenses.license_scan(empty),
        quality_model.quality_scores(empty, labels), toxicity.toxicity_scores(empty, labels),
        BytePairTokenizer(spark, path).encode(empty), token_counts.token_counts(empty, path),
    ):
        assert result.count() == 0
