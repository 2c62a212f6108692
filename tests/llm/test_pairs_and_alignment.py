"""Hard negatives, MinHash groups and token alignment against direct evaluations on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from alertcast.llm import hard_negatives, minhash_groups, token_alignment
from alertcast.llm.bpe_files import byte_letters

VECTORS = "vec_id long, label int, embedding array<float>, id string, score int"


def made_up_vectors():
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(3, 70))
    rows = [(k, k % 3, (centres[k % 3] * 0.4 + pick.normal(size=70)).tolist(), "x", 1) for k in range(400)]
    rows += [(900, 1, rows[1][2], "x", 1), (901, 1, rows[1][2], "x", 1), rows[5], (902, 2, rows[0][2][:9], "x", 1), (903, 0, [], "x", 1)]
    odd = [(910, None, [1.0]), (911, 1, None), (912, 1, [None, 1.0]), (913, 1, [float("nan")]), (914, 1, [float("inf")]), (915, 1, [3e38])]
    return rows, [(*row, "x", 1) for row in odd]


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 64)
    usable, odd = made_up_vectors()
    vectors = {}
    for k, label, values, *_ in usable:
        vectors[k] = (label, np.pad(np.floor(256 * np.array(values, np.float32).astype(float)), (0, 70 - len(values))).astype(int))
    expected = set()
    for anchor in [k for k in vectors if k % 10 == 0]:
        label, values = vectors[anchor]
        scored = sorted((-int(v @ values), k, other) for k, (other, v) in vectors.items() if k != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            expected |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(near, 1)}
    rows = spark.createDataFrame(usable + odd, VECTORS).repartition(3)
    found = [tuple(row) for row in hard_negatives.hard_negatives(rows, every=10).collect()]
    assert len(found) == len(expected) > 1000 and set(found) == expected


def test_score_intervals_hold_the_product(spark):
    usable, _ = made_up_vectors()
    batches = hard_negatives._encode(128, 256)
    table = spark.createDataFrame(usable, VECTORS).select("vec_id", "label", "embedding").toArrow()
    coded = hard_negatives.CodedVectors.read(next(batches(iter(table.combine_chunks().to_batches()))))
    estimate, error = hard_negatives.score_intervals(coded, coded)
    exact = coded.vectors @ coded.vectors.T
    assert (np.abs(exact - estimate) <= error).all()
    assert np.median(error) < 0.15 * np.median(coded.length) ** 2


def made_up_texts():
    """Invented words: copies, near copies of two texts, short texts, nulls and blanks."""
    pick = random.Random(6)
    draw = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one two", "One  two", "a a a a a a a a"]
    for base in (draw(150), draw(400)):
        for k in range(25):
            changed = list(base)
            for at in pick.sample(range(len(base)), k % 6):
                changed[at] = f"new{k}"
            texts.append(" ".join(changed))
    return texts + [" ".join(draw(60)) for _ in range(20)]


def test_minhash_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_groups.near_duplicate_groups(rows).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}
    assert 22 < len(set(root.values())) < len(texts) - 20


def test_signatures_within_the_distance_share_a_key():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 1 << 16, (50, minhash_groups.SYMBOLS)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[pick.permutation(minhash_groups.SYMBOLS)[: minhash_groups.MAX_DISTANCE]] += 1

    def keys(signatures):
        import pyarrow as pa

        batch = pa.RecordBatch.from_arrays(
            [pa.array(range(50), pa.int64()), pa.array(signatures.view(np.int16).tolist(), pa.list_(pa.int16()))], ["class_id", "signature"]
        )
        made = next(minhash_groups._list_keys(iter([batch])))
        found = defaultdict(set)
        for key, doc in zip(made.column(0).to_pylist(), made.column(1).to_pylist(), strict=True):
            found[doc].add(key)
        return found

    first, second = keys(one), keys(other)
    assert all(first[k] & second[k] for k in range(50))
    assert not first[0] & first[1]


@pytest.fixture(scope="module")
def tokenizer_paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


TEXTS = [
    "It's  12 o'clock\n\n", "<|endoftext|> <s> <0x41>", "ΑΣ İß ́e", "tab\tand\x1cmore ", "中文😀!!", " ", "", None, "a▁b", "aaaaaaa" * 300,
    "the cat and the dog", "the cat and the dog", "unbelievably tokenized words", "zero\0byte", "\n",
]


def test_alignment_equals_a_walk_over_both_token_lists(spark, tokenizer_paths):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(tokenizer_paths[0]), sentencepiece.SentencePieceProcessor(model_file=tokenizer_paths[1])
    a_model.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    owners, linked, counts = {}, {}, Counter()
    for k, text in enumerate(TEXTS):
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a = b = a_bytes = b_bytes = []
        by_byte = [[n for n, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes)]
        links = sorted(set(zip(*by_byte, strict=True)))
        groups, i, j = [], 0, 0
        for at in range(len(by_byte[0])):
            x, y = by_byte[0][at], by_byte[1][at]
            if at + 1 == len(by_byte[0]) or (by_byte[0][at + 1] != x and by_byte[1][at + 1] != y):
                groups.append(",".join(map(str, a[i : x + 1])) + "|" + ",".join(map(str, b[j : y + 1])))
                i, j = x + 1, y + 1
        linked[k] = [(a[x], b[y]) for x, y in links]
        counts.update(linked[k])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        owners[k] = (len(a), len(b), len(groups), len(links), digest)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    for row in token_alignment.alignment_report(rows, *tokenizer_paths).collect():
        own = linked[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == owners[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own))
    assert owners[8] == (0, 0, 0, 0, "") and owners[0][0]


def test_empty_tables(spark, tokenizer_paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_groups.near_duplicate_groups(docs).count() == 0
    assert token_alignment.alignment_report(docs, *tokenizer_paths).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0


def test_much_changed_copies_are_not_compared_with_each_other(spark, monkeypatch):
    """Invented words: 80 copies of one text, each changed too much to be linked to any other."""
    pick = random.Random(8)
    base = [f"w{pick.randrange(3000)}" for _ in range(300)]
    texts = []
    for k in range(80):
        changed = list(base)
        for at in range(k % 50, 300, 50):
            changed[at] = f"new{k}"
        texts.append(" ".join(changed))
    compared = []

    def count_pairs(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    verified = minhash_groups.verified_links
    monkeypatch.setattr(minhash_groups, "verified_links", count_pairs)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in minhash_groups.near_duplicate_groups(rows).collect())
    assert compared[-1] == 0, "pairs left after the comparisons with pivots"


def test_changes_shared_by_two_copies_do_not_make_all_copies_compared(spark, monkeypatch):
    """Invented words: 40 much changed copies of one text, each with a close copy of its own."""
    pick = random.Random(9)
    base = [f"w{pick.randrange(3000)}" for _ in range(300)]
    texts = []
    for k in range(40):
        changed = list(base)
        for at in range(k, 300, 50):
            changed[at] = f"new{k}"
        texts += [" ".join(changed), " ".join([*changed, f"more{k}"])]
    compared, verified = [], minhash_groups.verified_links
    monkeypatch.setattr(minhash_groups, "verified_links", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash_groups.near_duplicate_groups(rows).collect()}
    assert found == {k: k - k % 2 for k in range(len(texts))}
    assert compared[-1] < len(texts), "pairs left after the comparisons with pivots"
