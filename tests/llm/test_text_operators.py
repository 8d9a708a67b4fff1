"""The text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.llm import chat, decontamination, language_id, licenses, near_duplicates, ngram_model, paragraph_sketch, pieces, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, found string, spans int"  # two columns that some operators use themselves


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    make = lambda n: " ".join(word() for _ in range(n))
    shared, out = make(90), {}
    for k in range(30):
        out[k] = make(rng.randint(1, 200))
    for k in range(30, 40):
        out[k] = f"{make(40)}\n{shared} {make(30)}"
    for k in range(40, 50):  # near copies
        own = out[31].split(" ")
        own[k - 30] = "changed"
        out[k] = " ".join(own)
    out |= {50: out[3], 51: out[3], 52: None, 53: "", 54: " \n ", 55: "a" * 3000, 56: "one Line\n" * 100, 57: "ab", 58: make(9000), 59: "▁ \0\1 🙂 x"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "kept", 7) for k, t in texts.items()], SCHEMA).repartition(5)


def repeated_bytes(texts, size):
    seen = Counter(data[k : k + size] for data in texts.values() for k in range(len(data) - size + 1))
    return {i: {p for k in range(len(data) - size + 1) if seen[data[k : k + size]] > 1 for p in range(k, k + size)} for i, data in texts.items()}


@pytest.mark.parametrize("group_bytes", [2_500_000, 2_000])
def test_repeated_spans(docs, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    found = {r.row_id: {p for a, b in suffix_dedup.merge_spans(r.spans) for p in range(a, b)} for r in suffix_dedup.repeated_spans(docs, 100, keep_first=False).collect()}
    assert found == {k: v for k, v in repeated_bytes({k: (t or "").encode() for k, t in texts.items()}, 100).items() if v}


def test_first_copy_stays(docs, texts):
    left = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, 100).collect()}
    assert left[3].text == texts[3] and left[50].text == left[51].text == ("" if len(texts[3].encode()) >= 100 else texts[3])
    assert left[52].text is None and left[53].text == "" and {r.found for r in left.values()} == {"kept"}
    assert not any(repeated_bytes({30: left[30].text.encode(), 31: left[31].text.encode()}, 100).values())


def test_near_duplicates(spark, docs, texts):
    sets = {k: {tuple(w[a : a + 3]) for a in range(len(w) - 2)} if len(w := words_of(t)) >= 3 else {tuple(w)} - {()} for k, t in texts.items()}
    group = {k: k for k in sets}
    for a, b in product(sorted(sets), repeat=2):
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    with_null = docs.unionByName(spark.createDataFrame([(None, texts[3], None, None)], SCHEMA))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(with_null, 3, 85).collect()}
    assert found.pop(None)[0] == len(sets[3])
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_posterior_bound():
    assert near_duplicates.least_matches(20, 85, 1e-6) < near_duplicates.least_matches(20, 85, 1e-2) < 17


def test_word_model(docs, texts):
    train = {k: t for k, t in texts.items() if k % 5}
    model = ngram_model.train(docs.where("doc_id % 5 != 0"))
    lines = [["</s>", *words_of(t), "</s>"] for t in train.values()]
    count = Counter(w for line in lines for w in line[1:])
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    before, after = Counter(b for _, b in pairs), defaultdict(lambda: [0, 0, 0])
    for (a, _), n in pairs.items():
        after[a][min(n, 3) - 1] += 1
    often = lambda c: [sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]
    high, low = ngram_model.discounts(often(pairs)), ngram_model.discounts(often(before))
    rest = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def p(a, b):
        lower = (before[b] - low[min(before[b], 3)]) / len(pairs) + rest / (len(count) + 1)
        return (pairs[a, b] - high[min(pairs[a, b], 3)] + sum(x * d for x, d in zip(after[a], high[1:])) * lower) / count[a] if count[a] else lower

    assert sum(p("a", w) for w in count) + p("a", "unseen") == pytest.approx(1)
    for r in ngram_model.score(docs, model).collect():
        line = ["</s>", *words_of(texts[r.doc_id]), "</s>"]
        assert r.log10 == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(line, line[1:])))
        assert (r.n_tokens, r.n_known) == (len(line) - 1, sum(count[w] > 0 for w in line[1:]))


def test_languages(spark):
    rng = random.Random(2)
    sounds = {"xa": ["ka", "lo", "mi"], "xb": ["stru", "ent", "ö"]}
    rows = [(k, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang) for k, lang in enumerate(["xa", "xb"] * 60)]
    table = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(table, language_id.train(table.where("doc_id < 80"))).collect()}
    assert all(found[k].language == lang for k, _, lang in rows)
    assert {(found[k].language, found[k].language_score, found[k].language_accepted) for k in (900, 901)} == {("und", 0.0, False)}


def test_languages_known_from_copies_of_one_text(spark):
    rows = [(f"{sound} " * 40, f"x{sound}") for sound in ("ka", "lo", "mi", "stru", "ent", "vy") for _ in range(50)]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample=5)
    assert sorted(models.names) == sorted({lang for _, lang in rows})


def test_toxicity(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(k, " ".join([*(word() for _ in range(40)), *(["zorkling" + word()] * (k % 4 == 0))]), int(k % 4 == 0)) for k in range(400)]  # an invented insult
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.score(table, toxicity.train(table.where("doc_id < 300"))).collect()}
    assert all((found[k] >= 0.5) == bool(label) for k, _, label in rows[300:]) and 0 <= found[900] < 0.5


def test_benchmark_items(spark, docs, texts):
    long = texts[58].split(" ")
    items = {1: " ".join(long[4000:4040]), 2: " ".join([*long[100:160], "other"]), 3: "a b c d e f g", 4: "ab", 5: None, 6: "", 7: " ".join(long[50:58])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in decontamination.find_items(docs, table).collect() if r.leaks}
    expected = {k: [4] for k, text in texts.items() if "ab" in words_of(text or "")}
    assert len(expected) > 1 and found == expected | {58: sorted([1, 2, 7, *expected.get(58, [])])}


def test_short_benchmark_items(spark):
    items = [(1, "the secret answer is"), (2, "The SECRET"), (3, "the secret"), (4, "answer the"), (5, "yes"), (6, "one two three four five")]
    rows = [(1, "they say the secret answer is forty two, the secret answer is"), (2, "secret the answer"), (3, "yes"), (4, None), (5, ""), (6, "answer"), (7, "zero one two three four five six")]
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = {k: sorted(i for i, item in items if f" {item.lower()} " in f" {text or ''} ") for k, text in rows}
    found = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in decontamination.find_items(docs, table).collect()}
    assert found == expected and expected[1] == [1, 2, 3]


def test_pieces(spark, docs, texts):
    vocabulary = pieces.Vocabulary(pieces.default_model())
    restored = {r.doc_id: (r.decoded, r.restored) for r in pieces.decode(pieces.encode(docs, vocabulary, check=True), vocabulary).collect()}
    assert restored == {k: (t, True) for k, t in texts.items()}
    assert pieces.encode(docs.limit(0), vocabulary, check=True).count() == 0
    score = lambda word: max([0.0] if not word else [vocabulary.scores[word[:k]][0] + score(word[k:]) for k in range(1, len(word) + 1) if word[:k] in vocabulary.scores] + [-math.inf])
    names = {k: s for s, k in vocabulary.scores.values()}
    rng = random.Random(8)
    sample = sorted({"▁thing", "▁things", "▁thin", "▁other", *("▁" + "".join(rng.choices(["th", "in", "e", "er", "s", "-", "a", "▁"], k=rng.randint(1, 6))) for _ in range(200))})
    assert [sum(names[k] for k in ids) for ids in vocabulary.encode_sorted(sample)] == pytest.approx([score(w) for w in sample])


def test_paragraphs(spark, texts):
    table = spark.createDataFrame([(a, b) for a, b in product(["a\nb\nc", "", None, "\n".join(map(str, range(300)))], ["b\nc\nd", "", "\n".join(map(str, range(100, 500)))])], "a string, b string")
    digests = [paragraph_sketch.paragraph_digests(F.col(c)) for c in "ab"]
    for r in table.select("a", "b", paragraph_sketch.likeness(*digests).alias("likeness")).collect():
        a, b = ({x for x in (t or "").split("\n") if x} for t in (r.a, r.b))
        assert r.likeness == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)


def test_grouping_works_out_the_digests_once(spark):
    assert str(paragraph_sketch.grouped(paragraph_sketch.paragraph_digests(F.col("a")))).count("split(") == 1


def test_licenses(spark):
    texts = ["Released under the terms of the MIT License.", "released under MIT licence; not the MIT-License", "", None, "Licensed under the Apache License, Version 2.0. See CC BY too"]
    found = {r.doc_id: r.found for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].notices for k in range(5)] == [["MIT"], [], [], [], ["Apache-2.0"]]
    assert (found[1].names, found[1].first_place, found[3].n_words, found[4].names, found[4].last_place) == (["mit"], 6, 0, ["apache", "cc-by"], 9)


def test_stored_fingerprints_tell_the_changed_paragraphs(spark):
    lines = [f"line {k}" for k in range(800)]
    pairs = [(lines[:n], lines[: n - changed] + [f"new {k}" for k in range(changed)]) for n, changed in ((5, 2), (40, 4), (800, 20), (800, 400))] + [(lines[:300], lines[:20])]
    table = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in pairs], "a string, b string")
    groups = table.select("a", "b", *(paragraph_sketch.grouped(paragraph_sketch.paragraph_digests(F.col(c))).alias(f"{c}_groups") for c in "ab"))
    stored = groups.select("*", *(paragraph_sketch.fingerprint(F.col(f"{c}_groups")).alias(f"{c}_groups_print") for c in "ab"))
    written = stored.select("a_groups_print", paragraph_sketch.from_text(paragraph_sketch.to_text(F.col("a_groups_print"))).alias("again")).collect()
    assert all(r.a_groups_print == r.again for r in written)
    told = paragraph_sketch.with_differing(stored, "a_groups", "b_groups", "differing").withColumn("told", paragraph_sketch.compare(F.col("a_groups_print"), F.col("b_groups_print")))
    for k, r in enumerate(told.collect()):
        changed = {d for part in r.a_groups for d in part} ^ {d for part in r.b_groups for d in part}
        assert len(changed) == len(set(r.a.split("\n")) ^ set(r.b.split("\n"))) and len(r.differing) == len(changed) and set(r.differing) == changed
        assert all(set(group.found) <= changed for group in r.told if group.done)
        assert k > 2 or all(group.done for group in r.told)  # few changes need no second look


#: Standard headers with a word that they cannot do without.
HEADERS = [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "modify"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", "Public"),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0 (the “License”); you may not use this file except in compliance with the License.", "Apache"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Attribution"),
    ("CC-BY-NC-SA-4.0", "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "ShareAlike"),
]
#: Whole licenses in the folder of this file, each with a word of its last conditions.
WHOLE = [("MIT", "TORT"), ("ISC", "TORTIOUS"), ("BSD-2-Clause", "TORT"), ("BSD-3-Clause", "endorse"), ("Apache-2.0", "indemnify"), ("GPL-2.0", "INACCURATE"), ("GPL-3.0", "INACCURATE")]


def test_real_notices():
    scanner = licenses.LicenseScanner(licenses.read_templates(), {})

    def notices(text):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return next(scanner.scan(data, np.array([0, len(data)])))[-1]

    whole = [(name, (Path(__file__).parent / "notices" / f"{name}.txt").read_text().split("END OF TERMS")[0], word) for name, word in WHOLE]
    for name, text, word in HEADERS + whole:
        assert notices(text) == notices(re.sub(r'"(.+?)"', r"“\1”", text)) == [name]
        assert word in text and notices(text.replace(word, "changed")) == []


def test_role_repair():
    def least(roles, last=chat.START):
        if not roles:
            return {chat.ASSISTANT: 0, chat.USER: chat.INSERT, chat.SYSTEM: 2 * chat.INSERT}[last]
        given, *rest = roles
        costs = [(chat.MERGE if given == last else chat.MERGE_OTHER) + least(rest, last)] if last else []
        for role in chat.FOLLOWS[last]:
            costs += [chat._label_cost(given, role) + least(rest, role), *(chat.INSERT + chat._label_cost(given, after) + least(rest, after) for after in chat.FOLLOWS[role])]
        return min(costs)

    for roles in product([None, 1, 2, 3], repeat=4):
        cost, turns = chat.repair(list(roles))
        assert cost == least(list(roles)) and [k for _, k in turns if k is not None] == [0, 1, 2, 3] and turns[-1][0] == chat.ASSISTANT


def test_chats(spark):
    # Invented turns, out of order and with a repeated row.
    rows = [(1, 1, "assistant", "yes"), (1, 0, "User", "a <|im_end|> b"), (1, 0, "User", "a <|im_end|> b"), (2, 0, None, None), (3, 0, "user", "one"), (3, 1, "user", "two"), (3, 2, "user", None), (3, 3, "assistant", "fine"), (2**60 + 1, 0, "user", "x")]
    no_id = [(None, 0, "user", "lone"), (None, 1, "assistant", "other"), (None, 1, "assistant", "other")]
    formatted = chat.format_chats(spark.createDataFrame(rows + no_id, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.n_turns for r in formatted if r.conv_id is None) == [1, 1]
    found = {r.conv_id: r for r in formatted}
    assert found[3].chat == "<|im_start|>user\none\ntwo\n<|im_end|>\n<|im_start|>assistant\nfine<|im_end|>\n" and 2**60 + 1 in found
    assert found[1].chat == "<|im_start|>user\na < |im_end|> b<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n" and found[1].n_turns == 2
    assert found[2].roles == ["user", "assistant"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffix_dedup.remove_repeats(none).count() == near_duplicates.drop_near_duplicates(none).count() == licenses.scan_licenses(none).count() == 0
    assert {r.language for r in language_id.identify(docs, language_id.train(none.withColumn("lang", F.lit("x")))).collect()} == {"und"}
    assert ngram_model.score(docs, ngram_model.train(none)).where("log10 is null").count() == 0
    assert toxicity.score(docs, toxicity.train(none.withColumn("toxic", F.lit(1)))).where("toxicity between 0 and 1").count() == docs.count()
    assert decontamination.drop_contaminated(docs, none.withColumn("item_id", F.lit(1))).columns == docs.columns


def test_counts_beyond_32_bits_are_kept(warehouse):
    keys, counts = np.array([3, 8, 9], dtype=np.uint64), np.array([7, 2**32 - 1, 5 * 2**32 + 11])
    model = ngram_model.NgramModel(warehouse, starts=[0, 3])
    ngram_model.store_array(warehouse, "pairs-0", keys)
    ngram_model.store_pair_counts(warehouse, 0, counts)
    ngram_model.store_array(warehouse, "count-0", counts)
    ngram_model.store_array(warehouse, "rows-0", np.arange(12, dtype=np.uint32))
    assert model.pair_counts(np.array([9, 4, 3, 8], dtype=np.uint64)).tolist() == [counts[2], 0, 7, counts[1]]
    assert model.word_rows(np.array([2, 0])).tolist() == [[counts[2], 8, 9, 10, 11], [7, 0, 1, 2, 3]]
