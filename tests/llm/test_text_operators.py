"""Operators on texts against plain versions of themselves, over small rows with odd ones among them."""

import os
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from vigil.llm.byte_bpe import SPLIT, ByteBpe, decode_tokens, encode_texts
from vigil.llm.decontaminate import find_benchmark_text, word_text
from vigil.llm.licence_texts import LICENCES, known_licences
from vigil.llm.licences import recognise_licences
from vigil.llm.near_duplicates import near_duplicates, shingles, sketches
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.token_counts import count_tokens
from vigil.llm.toxicity import fit_toxicity, held_out, score_toxicity

SCHEMA = "doc_id bigint, text string, n_words int"  # n_words: a column of the caller's own, of a name that operators use too


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_texts(rng):
    # Made up: white space of all kinds, a special string, long runs without blanks, characters beyond ASCII.
    mixed = ["".join(rng.choice("ab 's\n\t 　é漢12,!\r") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    return [None, "", " ", "a" * 3000, "the " * 500, "x<|endoftext|>  y", "漢字" * 800, *mixed]


def frame(spark, texts):
    return spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], SCHEMA)


def test_encoding_equals_the_library_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    texts = odd_texts(random.Random(1))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ByteBpe(lines.read()).ranks, special_tokens={})
    encoded = encode_texts(frame(spark, texts), file)
    for row in encoded.collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
    assert {row.doc_id: row.text for row in decode_tokens(encoded, file).collect()} == {i: text or "" for i, text in enumerate(texts)}


def test_token_counts_equal_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    texts = odd_texts(random.Random(2))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    for row in count_tokens(frame(spark, texts), file).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_search_equals_a_search_word_by_word(spark, block_bytes):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (30, 13, 14, 5, 1, 40)] + ["", None, "the the the the the the the the the the the the the the"]
    docs = [None, "", "?!", "the " * 60]
    for _ in range(60):
        words = rng.choice([text for text in items if text]).split()
        start = rng.randrange(len(words))
        docs.append(sentence(rng, rng.randint(0, 30)) + " - " + ", ".join(words[start:start + rng.randint(1, 30)]).upper() + " " + sentence(rng, 9))
    want = {}
    for number, text in enumerate(docs):
        own, hit, names = word_text((text or "").encode()).split(), set(), set()
        for item, item_text in enumerate(items):
            its = word_text((item_text or "").encode()).split()
            for window in {tuple(its[i:i + 13]) for i in range(max(1, len(its) - 12))} if its else ():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names.add(str(item))
        want[number] = (len(own), len(hit), sorted(names))
    found = find_benchmark_text(frame(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"), block_bytes=block_bytes)
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in found.collect()} == want


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "ONE", "one two", sentence(rng, 40)]
    for size in (60, 90, 120):
        base = sentence(rng, size).split()
        for _ in range(70):  # made-up near copies, on both sides of the threshold
            copy = list(base)
            for _ in range(rng.randint(0, size // 8)):
                copy[rng.randrange(size)] = sentence(rng, 1)
            texts += [" ".join(copy)] * rng.choice([1, 1, 1, 5])
    sets = [shingles((text or "").encode(), 2) for text in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = near_duplicates(frame(spark, texts), shingle_words=2)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()} == {
        i: (len(own), component[i]) for i, own in enumerate(sets)}


def test_sketches_agree_like_the_sets():
    import numpy as np

    rng = np.random.default_rng(5)
    for common, own in ((80, 10), (30, 35), (3, 1), (1, 0)):
        values = rng.integers(0, 2**63, common + 2 * own, dtype=np.uint64)
        a, b = sketches([values[:common + own], np.concatenate([values[:common], values[common + own:]])], 4096)
        assert abs((a == b).mean() - common / (common + 2 * own)) < 0.05


def test_repeated_passages_go_and_one_copy_stays(spark):
    rng = random.Random(6)
    passages = [sentence(rng, 55) for _ in range(30)]
    line = sentence(rng, 12)  # too short to be a passage
    texts = [None, "", line] + [f"{sentence(rng, rng.randint(5, 60))} {line} {sentence(rng, 9)} {p} {sentence(rng, 30)}" for p in passages for _ in range(3)]
    rows = {row.doc_id: row for row in remove_repeated_passages(frame(spark, texts)).collect()}
    assert len(rows) == len(texts) and [rows[i].text for i in range(3)] == texts[:3]
    whole = "\n".join(rows[i].text for i in range(3, len(texts)))
    assert all(whole.count(p) == 1 for p in passages)
    for i, text in enumerate(texts[3:], 3):
        assert line in rows[i].text and rows[i].removed_bytes == len(text) - len(rows[i].text)
        assert (rows[i].removed_bytes > 0) == (i % 3 > 0)


def test_passages_of_51_words_go_whole(spark):
    texts, want = [], []
    for seed in range(2000):
        rng = random.Random(seed)
        passage = sentence(rng, 51)
        for copy in range(2):
            before, after = f"{sentence(rng, rng.randint(0, 40))} from{seed}-{copy}".strip(), f"to{seed}-{copy} {sentence(rng, rng.randint(0, 40))}"
            texts.append(f"{before} {passage} {after}")
            want.append(f"{before} {after}" if copy else texts[-1])
    texts += [texts[0], passage]  # an entire document again, and a passage alone
    want += ["", ""]
    found = {row.doc_id: row.text for row in remove_repeated_passages(frame(spark, texts)).collect()}
    assert [i for i, text in enumerate(want) if found[i] != text] == []


def test_licences_are_known_in_other_dress(spark):
    mit = LICENCES["MIT"]
    texts = [mit, "Copyright (c) 2020 Some One\n\n" + mit.upper(), mit.replace("sublicense", "sub-licence").replace("\n", " \r\n"),
             mit + " And more.", None, "", "...", "Copyright 2021 only"]
    found = {row.doc_id: (row.licence, row.digest is None) for row in recognise_licences(frame(spark, texts), known_licences(spark)).collect()}
    assert found == {0: ("MIT", False), 1: ("MIT", False), 2: ("MIT", False), 3: (None, False), **{i: (None, True) for i in range(4, 8)}}


def test_licences_are_known_at_any_line_width(spark):
    texts, want = [], []
    for name, text in LICENCES.items():
        for notice in ("", "Copyright (c) 2020 Some One\n", "Copyright 2019-2021, Some One and\nOthers. All rights reserved.\n", "© 2020 Some One\n(c) 2021 Other\n"):
            for width in (*range(30, 100, 3 if len(text) < 5000 else 30), 10**6):
                texts.append(textwrap.fill(notice + text, width, break_long_words=False))
                texts.append(notice + textwrap.fill(text, width, break_long_words=False))
                want += [name, name]
    found = {row.doc_id: row.licence for row in recognise_licences(frame(spark, texts), known_licences(spark)).collect()}
    assert [(name, texts[i][:300]) for i, name in enumerate(want) if found[i] != name][:5] == []


def test_licences_are_known_under_any_number_of_notices(spark):
    # Holders are made up for the test.
    mit = LICENCES["MIT"]
    notices = [f"Copyright (c) {1990 + i % 30} Holder Number {i}, a company with rather a long name" for i in range(400)]
    texts = ["\n".join([*notices[:n], *([""] if n % 2 else []), mit]) for n in (15, 100, 400)] + ["\n\n".join([*notices, mit])]
    found = recognise_licences(frame(spark, texts), known_licences(spark)).collect()
    assert [row.licence for row in found] == ["MIT"] * 4


def test_documents_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, own, other = words(80), words(80), words(80)
    rows = [(1, shared), (2, shared), (2, own), (2, other), (2, other)]
    assert len({len(text) for _, text in rows}) == 1
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = sorted((row.doc_id, row.text) for row in found)
    assert (1, shared) in left and (2, own) in left and (2, other) in left
    assert sum(row.removed_bytes > 0.9 * len(shared) for row in found if row.text not in (own, other)) == 1


def test_common_licences_are_known_under_usual_headings(spark):
    headings = {"MIT": ["", "The MIT License (MIT)", "Expat License"], "ISC": ["", "The ISC License"], "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
                "BSD-3-Clause": ["", "The 3-Clause BSD License", "New BSD License"], "BSD-2-Clause": ["", "BSD 2-Clause License"], "Zlib": ["zlib License"]}
    texts = [(name, f"{heading}\n\nCopyright (c) 2020, Some One\n\n{LICENCES[name].removeprefix(name + ' License')}") for name, own in headings.items() for heading in own]
    texts += [(name, LICENCES[name]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSL-1.0", "Unlicense", "CC0-1.0")]
    texts.append(("BSD-3-Clause", LICENCES["BSD-3-Clause"].replace("copyright holder nor", "Some One, Inc. nor")))
    texts.append(("Apache-2.0", LICENCES["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some One")))
    found = {row.doc_id: row.licence for row in recognise_licences(frame(spark, [text for _, text in texts]), known_licences(spark)).collect()}
    assert [(name, found[i]) for i, (name, _) in enumerate(texts) if found[i] != name] == []


def test_toxicity_is_learned_from_other_documents(spark):
    rng = random.Random(7)
    docs, labels = [(-1, None), (-2, "")], [(-1, None), (-2, 0)]
    for i in range(900):  # made-up insults: two words, and one stem with changing ends
        toxic, text = i % 6 == 0, sentence(rng, 30).split()
        if toxic:
            text[rng.randrange(30)] = rng.choice(["zounds", "knave", "wretch" + sentence(rng, 1)])
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    rows = scores.join(labels, "doc_id").where(held_out(F.col("doc_id"))).dropna().collect()
    assert sum((row.score >= 0.5) == row.toxic for row in rows) >= 0.97 * len(rows)
    assert scores.where("doc_id < 0 AND score < 0.5").count() == 2


def test_empty_tables(spark):
    docs, folder = frame(spark, []), os.environ["TOKENIZER_DIR"]
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for found in (near_duplicates(docs), remove_repeated_passages(docs), find_benchmark_text(docs, items),
                  encode_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")), count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json")),
                  recognise_licences(docs, known_licences(spark)), score_toxicity(docs, fit_toxicity(docs, labels))):
        assert found.count() == 0
