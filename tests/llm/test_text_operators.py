"""The text operators against brute force, exact round trips and held-out labels, with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import (
    bpe, contamination, language, licenses, line_dedup, pii, quality, simhash, substring_dedup, suffixes, text, toxicity,
)
from tests.conftest import tables_dir

SCHEMA = "doc_id bigint, text string, source string, lang string, n_words string"
WORDS = "the cat sat on a mat while rain fell over quiet hills and old boats drifted past green fields".split()


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a long one, copies, a near copy, a repeated row, and a column named like a result."""
    long, base = made_up(1, 5000), made_up(2, 200)
    texts = [None, "", "   \n ", "x", base, base, base + " end", long, "\x00 <|endoftext|>a  b c\n\n", "é" * 300, "É ß 1²"]
    rows = [(i, t, f"s{i % 3}" if i else None, "en" if i % 2 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_long_texts_are_handled_a_few_at_a_time():
    batch = pa.array(["a" * 5, None, "b" * 4, "c" * 20, "", "d"])
    assert [p.to_pylist() for p in text._groups(batch, 3, size=10)] == [["a" * 5, None, "b" * 4], ["c" * 20], ["", "d"]]
    assert [len(p) for p in text._groups(pa.array([[1], [2], [3]]), 2)] == [2, 1]


def test_fingerprints_and_classes(spark, odd, empty):
    rows = odd.select("doc_id", "text").collect()

    def expected(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r["doc_id"]: expected(r["text"]) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = min(component[a], component[b])
    found = simhash.near_duplicate_classes(odd).collect()
    assert len(found) == len(rows)
    assert {(r["id"], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in found} == {
        (i, p, component[i]) for i, p in prints.items()}
    assert simhash.near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("tile_rows", [50_000, 40])
def test_links_connect_all_fingerprints_within_the_radius(spark, tile_rows):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for c in centres for _ in range(20)})
    table = spark.createDataFrame([(i, v - 2 ** 64 if v >= 2 ** 63 else v) for i, v in enumerate(values)], "id bigint, fingerprint bigint")
    label = list(range(len(values)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for r in simhash.near_links(table, 2, tile_rows).collect():
        label[root(r["src"])] = root(r["dst"])
    found = {(a, b) for a in range(len(values)) for b in range(a) if root(a) == root(b)}
    label = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2:
                label[root(a)] = root(b)
    assert found == {(a, b) for a in range(len(values)) for b in range(a) if root(a) == root(b)}


def test_suffix_arrays_and_common_prefixes():
    draw = random.Random(1)
    for _ in range(200):
        text = np.array([draw.randint(1, draw.choice([1, 2, 4])) for _ in range(draw.randint(1, 50))] + [0], np.uint16)
        order = suffixes.suffix_array(text, 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = suffixes.common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:].tolist(), text[b:].tolist()]))


def test_repeated_substrings(spark, odd, empty):
    passage = made_up(9, 60)
    extra = spark.createDataFrame([(20 + i, f"{made_up(30 + i, 40)} {passage} {made_up(60 + i, 30)}", "s", "en", "") for i in range(5)], SCHEMA)
    rows = odd.union(extra)
    seen, expected = set(), {}
    for r in sorted(rows.distinct().collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        expected[r["doc_id"]] = bytes(b for i, b in enumerate(data) if i not in gone)
    for broadcast in (0, 1 << 20):
        found = substring_dedup.remove_repeats(rows, max_broadcast=broadcast).collect()
        assert len(found) == rows.count()
        assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeats_do_not_depend_on_shards_and_batches(spark):
    passage, draw = made_up(80, 80), random.Random(81)
    texts = [f"{made_up(100 + i, 30)} {passage[draw.randrange(200):]} {made_up(200 + i % 9, 25)}" for i in range(60)]
    # Larger ids come first, and every tenth row twice.
    rows = [(i, t) for i, t in reversed(list(enumerate(texts))) for _ in range(1 + (i % 10 == 0))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)

    def covered(**sizes):
        return {(r["id"], b) for r in substring_dedup.repeated_ranges(docs, **sizes).collect() for b in range(r["start"], r["stop"])}

    seen, expected = set(), set()
    for i, t in enumerate(texts):
        for a in range(len(t) - 99):
            if t[a:a + 100] in seen:
                expected.update((i, b) for b in range(a, a + 100))
            seen.add(t[a:a + 100])
    assert expected and covered() == covered(shard_bytes=5000, batch_bytes=3000) == expected


def test_a_task_sends_a_shared_passage_once(spark):
    passage = made_up(82, 100)
    docs = [{"id": i, "text_hash": i, "text": f"{made_up(300 + i, 10)} {passage}".encode()} for i in range(200)]
    batches = pa.Table.from_pylist(docs).to_batches(max_chunksize=10)
    sent = [p for b in substring_dedup._deal(100, 1, 3000)(iter(batches)) for p in b.to_pylist() if p["strings"]]
    strings = b"".join(zstandard.decompress(p["strings"]) for p in sent)
    assert strings.count(passage[300:360].encode()) < 10


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    encoder = bpe.build_encoder(odd, path)
    encoded = odd.select("text", encoder.encode(F.col("text")).alias("ids"))
    for r in encoded.withColumn("decoded", encoder.decode(F.col("ids"))).collect():
        assert r["ids"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    assert empty.select(bpe.build_encoder(empty, path).encode(F.col("text"))).count() == 0


def test_pipeline_decodes_what_it_encodes(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    texts = odd.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    found = corpus_pipeline.encode(spark, odd, "").join(texts, "doc_id").withColumn("expected", F.sha2("text", 256)).collect()
    assert len(found) == odd.count()
    for r in found:
        assert r["ids"] == tokenizer.encode(r["text"], add_special_tokens=False).ids and r["n_tokens"] == len(r["ids"])
        assert r["decoded_sha256"] == r["expected"]


def test_lexicon_finds_its_words_only(tmp_path):
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "a"])}
    (tmp_path / "l").write_bytes(bpe.compile_lexicon(words))
    asked = [*words, b"", b"t", b"tapsx", b"b"]
    assert bpe.Lexicon(str(tmp_path / "l")).find(asked) == [words.get(w) for w in asked]


def test_words_merged_together_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary.parse(file.read())
    draw = random.Random(3)
    words = ["", "a", *("a" * n for n in (63, 64, 65, 3000))]
    words += ["".join(draw.choices("etaoinshrdlué中", k=draw.randrange(1, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path)
    assert vocabulary.merge([w.encode() for w in words]) == [
        e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert vocabulary.merge([]) == []


def test_pieces_between_gaps_divide_no_word():
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choices(["a", "é", "7", ".", "'s", " ", " ", "\n", "\t", "\x1c", "\x85", "\u3000"], k=draw.randrange(12)))
        assert [w for piece in bpe.pieces(text) for w in bpe.WORDS.findall(piece)] == bpe.WORDS.findall(text)


def test_quality_counts(spark, odd, empty):
    more = spark.createDataFrame([(50, "a b c a b c a b\na b\n\na b #|", "s1", None, "")], SCHEMA)
    measured = quality.judge_documents(odd.union(more)).select("row.doc_id", F.col("row.n_words").alias("clash"), "*").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.union(more).collect()}
    assert len(measured) == odd.count() + 1
    assert {r["clash"] for r in measured} == {"kept", ""}
    for r in measured:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in texts[r["doc_id"]].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        letters = "".join(words)
        assert (r["word_chars"], r["n_symbols"]) == (len(letters), sum(c in "#*$%&|<>" for c in letters))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge_documents(empty).count() == 0


def test_a_small_host_is_not_condemned_by_chance(spark):
    rows = [("good", False)] * 95 + [("good", True)] * 5 + [("bad", True)] * 90 + [("bad", False)] * 10 + [("tiny", True)]
    found = {r["host"]: r["rejected"] for r in quality.host_verdicts(spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert found["bad"] and not found["good"] and not found["tiny"]


def test_documents_of_a_much_worse_host_must_pass_every_rule(spark):
    good, lines = made_up(1, 80), "\n".join(["the same line again", *[made_up(i, 20) for i in range(4)]] + ["the same line again"] * 4)
    texts = {"a": [good] * 38 + [lines] * 2, "b": [good] * 39 + [lines], "c": [good] * 38 + [lines] * 2, "worse": [good] * 10 + [lines] * 30,
             "small": [lines], None: [good] * 5}
    rows = [(i, text, host, None, "") for i, (host, text) in enumerate((h, t) for h, ts in texts.items() for t in ts)]
    found = quality.judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert found.filter("base_failed").isEmpty()
    dropped = found.filter("not kept").groupBy("row.source").count().collect()
    assert [tuple(r) for r in dropped] == [("worse", 30)]


def test_lines_on_many_sites_stay_in_the_first_document(spark, empty):
    notice = "This notice stands on every page of every site"
    docs = spark.createDataFrame([(i, f"own line {i} of this document\n{notice}\n", f"site{i}", None, "") for i in range(12)]
                                 + [(20, None, "site1", None, ""), (21, "one site has this line\none site has this line", "site1", None, "")], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs, min_sites=10).collect()}
    assert found[0] == f"own line 0 of this document\n{notice}\n" and found[20] is None
    assert all(found[i] == f"own line {i} of this document\n" for i in range(1, 12))
    assert found[21] == "one site has this line\none site has this line"
    assert line_dedup.remove_shared_lines(docs, min_sites=13).filter(F.col("text").contains(notice)).count() == 12
    assert line_dedup.remove_shared_lines(empty).columns == empty.columns


def test_short_lines_on_many_sites_are_removed(spark):
    docs = spark.createDataFrame([(i, f"Menu\n\nown line {i}\n}}\n{'-' * 30}", f"site{i}", None, "") for i in range(12)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert found[0] == f"Menu\n\nown line 0\n}}\n{'-' * 30}"
    assert all(found[i] == f"\nown line {i}\n}}" for i in range(1, 12))


def test_long_passages_on_two_sites_stay_in_the_first_document(spark):
    passage, shorter, own = made_up(3, 50), made_up(4, 49), made_up(5, 60)
    docs = spark.createDataFrame([(i, f"{passage}\n{shorter}\nend {i}", f"site{i % 2}", None, "") for i in range(4)]
                                 + [(i, own, "site1", None, "") for i in (10, 11)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert found[0] == f"{passage}\n{shorter}\nend 0" and found[10] == found[11] == own
    assert all(found[i] == f"{shorter}\nend {i}" for i in range(1, 4))


def test_pipeline_removes_near_copies_whole_and_then_passages(spark):
    passage, lines = made_up(6, 60), [made_up(s, 60) for s in range(20, 40)]
    texts = ["\n".join(lines), "\n".join([*lines, "short end"]), f"{passage}\n{made_up(7, 90)}", f"{made_up(8, 90)}\n{passage}"]
    docs = spark.createDataFrame([(i, t, f"site{i}", None, "") for i, t in enumerate(texts)], SCHEMA)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_copies):
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {0: texts[0], 2: texts[2], 3: made_up(8, 90)}


def test_one_row_of_every_near_duplicate_class_stays(spark):
    copied, unique, nameless = made_up(50, 80), made_up(51, 80), made_up(52, 80)
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (None, nameless), (None, nameless), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "site", None, "") for i, t in rows], SCHEMA)
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter([(1, copied), (2, unique), (None, nameless), (3, None)])


def test_contamination(spark, odd, empty):
    item, short = made_up(70, 30), "only four words here"
    tests = spark.createDataFrame([(1, item), (2, short), (3, None), (4, item), (5, "")], "item_id bigint, text string")
    docs = odd.union(spark.createDataFrame([(30, f"Before {item.upper()} after", None, None, ""), (31, "ONLY four, words here!", None, None, ""),
                                            (32, " ".join(item.split()[:12]), None, None, "")], SCHEMA))
    found = {r["row"]["doc_id"]: r for r in contamination.with_hits(docs, tests).collect()}
    assert (found[30]["n_hit"], sorted(found[30]["items"])) == (30, ["1", "4"])
    assert (found[31]["n_hit"], found[31]["items"]) == (4, ["2"])
    assert {i for i, r in found.items() if r["n_hit"]} == {30, 31}
    assert contamination.with_hits(empty, tests).count() == 0
    assert contamination.with_hits(docs, tests.limit(0)).filter("n_hit > 0").count() == 0


def test_contamination_equals_a_direct_search(spark):
    draw = random.Random(72)
    text = lambda n: " ".join(draw.choice("abcd") for _ in range(n))
    tests = [(i, text(n)) for i, n in enumerate([1, 2, 3, 5, 13, 14, 15, 20, 20])]
    texts = [text(draw.randrange(60)) for _ in range(60)] + [f"{text(5)} {t} {text(5)}" for _, t in tests]
    docs = [(i if i % 7 else None, t) for i, t in enumerate(texts)]
    found = contamination.with_hits(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                    spark.createDataFrame(tests, "item_id bigint, text string")).collect()

    def expected(words):
        hit, items = set(), set()
        for i, test in tests:
            test = test.split()
            for a in range(max(1, len(test) - 12)):
                part = test[a:a + 13]
                for start in range(len(words) - len(part) + 1):
                    if words[start:start + len(part)] == part:
                        hit.update(range(start, start + len(part)))
                        items.add(str(i))
        return len(words), len(hit), sorted(items)

    assert len(found) == len(docs)
    for r in found:
        assert (r["n_words"], r["n_hit"], sorted(r["items"])) == expected((r["row"]["text"] or "").split())


def test_a_copied_item_with_its_unusual_word_replaced_is_near(spark):
    words = made_up(71, 13).split()
    tests = spark.createDataFrame([(1, " ".join([*words[:6], "unheard", *words[7:]]))], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"Before {' '.join(words)} after"), (2, "nothing of it")], "doc_id bigint, text string")
    found = {r["row"]["doc_id"]: r for r in contamination.with_hits(docs, tests).collect()}
    assert found[1]["near_places"] == 1 and found[1]["n_hit"] == found[2]["near_places"] == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark, odd):
    # The numbers and addresses are made up for the test.
    texts = ["4111 1111 1111 1111 and 4111111111111111", "call +1 (974) 555-3436.", "1.2.3.4 not 1.2.3.4.5", "123-45-6789",
             "2024-02-29, 2024-02-30", "a.b@mail.example.com", None, "", "nothing 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r["text"] for r in pii.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    first, second = found[0].split(" and ")
    assert first.replace(" ", "") == second != "4111111111111111"
    digits = [int(d) for d in second[::-1]]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+1 \(974\) \d{3}-\d{4}\.", found[1]) and found[1] != texts[1]
    assert found[2].endswith(" not 1.2.3.4.5") and re.fullmatch(r"\d{3}-\d\d-\d{4}", found[3]) and found[4].endswith(", 2024-02-30")
    assert found[5].endswith("@mail.example.com") and found[6:] == texts[6:]
    pairs = spark.range(35).select(pii.permute((F.col("id") / 7).cast("bigint"), F.col("id") % 7, F.lit(5), F.lit(7), F.lit("k"), "t").alias("p"))
    assert pairs.distinct().count() == 35


def test_only_valid_numbers_and_dates_get_pseudonyms(spark):
    # The numbers and addresses are made up for the test.
    stay = ["ISBN 9783161484100", "at 1700000000000 ms", "4111 1111 1111 1112", "30.02.1980", "v1.12.1980.4"]
    change = {"31.12.1980": r"\d\d\.\d\d\.\d{4}", "12/31/1980": r"\d\d/\d\d/\d{4}", "555-123-4567": r"555-\d{3}-\d{4}"}
    docs = spark.createDataFrame(list(enumerate([*stay, *change])), "doc_id bigint, text string")
    hidden = pii.pseudonymize(docs, "a secret key")
    found = [r["text"] for r in hidden.orderBy("doc_id").collect()]
    assert found[:len(stay)] == stay
    assert all(re.fullmatch(form, new) and new != old for new, (old, form) in zip(found[len(stay):], change.items()))
    assert "a secret key" not in hidden._jdf.queryExecution().toString()


@pytest.mark.parametrize("text", ["a" * 1_000_000, " " * 1_000_000, "x@" + "a." * 500_000, "x@" + "ab." * 300_000, "a-" * 500_000],
                         ids=["letters", "spaces", "domain", "long domain", "hyphens"])
def test_patterns_take_linear_time(spark, text):
    """Texts made up to slow a backtracking matcher down or to exhaust its stack."""
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert len(pii.pseudonymize(docs, "key").first()["text"]) > 900_000
    words = toxicity.Lexicon(frozenset(["bad"]), frozenset())
    assert len(docs.select(toxicity.features(docs["text"], words)).first()[0]) == len(toxicity.FEATURES)


def test_licenses(spark):
    text = "A b. Under the MIT-License; apache license version 2 CC BY-NC 4.0 by nc\nAll rights reserved"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "mit license")], "doc_id bigint, text string")
    index = licenses.build_index({})
    found = [r["f"] for r in docs.select(licenses.scan_licenses(F.col("text"), index).alias("f")).collect()]
    assert [(p["label"], p["start"]) for p in found[0]["places"]] == [
        ("mit", 2), ("apache-2", 6), ("cc-by-nc", 10), ("all-rights-reserved", 17)]
    assert found[1]["places"] == found[2]["places"] == [] and found[1]["n_words"] == 0


NOTICES = {
    "gpl-3": "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
             "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
    "mpl-2": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
    "bsd-3": "// SPDX-License-Identifier: BSD-3-Clause",
    "gpl-2": "SPDX-License-Identifier: GPL-2.0-only",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "": "The license of this program is free, and permission to use software is granted by the general public.",
}


def test_standard_headers_and_identifiers(spark):
    docs = spark.createDataFrame([(i, f"{made_up(i, 30)}\n{notice}\n{made_up(i + 50, 30)}") for i, notice in enumerate(NOTICES.values())],
                                 "doc_id bigint, text string")
    found = docs.orderBy("doc_id").select(licenses.scan_licenses(F.col("text"), licenses.build_index({})).alias("f")).collect()
    assert [",".join({p["label"] for p in r["f"]["places"]}) for r in found] == list(NOTICES)


def test_license_statements_equal_brute_force(spark, tmp_path, odd):
    draw = random.Random(12)
    parts = ["under the MIT license", "Apache License, Version 2", "CC-BY-NC", "under", "the", "mit", "cc", "by", "nc", "license", "version 2", "é"]
    texts = [" ".join(draw.choices(parts, k=draw.choice([3, 30, 3000]))) for _ in range(60)] + ["cc by nc " * 100_000]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.document_licenses(spark, str(tmp_path)).collect()
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), by_id[r["doc_id"]] or ""))
        places = [(i, label) for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert tuple(r)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                 ",".join(sorted({label for _, label in places})))
    assert licenses.document_licenses(spark, str(tmp_path)).columns[-2:] == ["labels", "score"]


def test_held_out_languages(spark, odd, empty):
    found = language.document_languages(spark, tables_dir()).filter("held_out").join(
        spark.read.parquet(f"{tables_dir()}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    model = language.fit_languages(odd)
    best = [r["p"]["best"] for r in odd.orderBy("doc_id").select(language.predict_language(F.col("text"), model).alias("p")).collect()]
    assert best[:3] == ["und"] * 3 and best[3] == "en"
    assert language.fit_languages(empty).dictionaries == {}


def test_held_out_toxicity(spark, empty):
    found = toxicity.document_toxicity(spark, tables_dir()).filter("held_out").join(
        spark.read.parquet(f"{tables_dir()}/labels.parquet"), "doc_id").collect()
    flagged = [r["toxic"] for r in found if r["predicted"]]
    assert sum(flagged) / len(flagged) > 0.9 and sum(flagged) / sum(r["toxic"] for r in found) > 0.6
    nothing = toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(empty, nothing).count() == 0


def test_pipeline_keeps_the_columns_until_the_last_stage(spark):
    docs = spark.read.parquet(f"{tables_dir()}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_dir())
        assert kept.columns == docs.columns, name
        assert 0.8 * n < kept.count() <= n
    assert corpus_pipeline.STAGES[-1][0] == "bpe_encoding"
