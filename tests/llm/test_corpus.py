"""Corpus operators on small tables made up for the tests, odd rows included.

All credentials, addresses and numbers in these texts are invented.
"""

from __future__ import annotations

import os
import re
import zlib
from math import comb
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import (
    decontamination,
    licenses,
    lines,
    mixing,
    private_data,
    quality,
    secrets,
    sharding,
    simhash,
    texts,
    token_files,
)
from loglens.session import new_output_folder

#: A clashing column name beside the usual ones.
SCHEMA = "doc_id long, text string, lang string, source string, size string"
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds watch from a tall green tree nearby"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, PROSE, "en", "a", "x"),
        (2, PROSE, "en", "a", "x"),
        (2, PROSE, "en", "a", "x"),
        (3, None, None, None, None),
        (4, "", "en", "b", None),
        (None, "password = hunter22 and more", "en", "b", None),
        (5, "word " * 30_000, "en", "b", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def each(df):
    return [tuple(r) for r in df.collect()]


def test_operators_take_odd_and_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(7, PROSE), (None, "seven small birds"), (9, None)], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    for docs, n in ((odd, 7), (empty, 0)):
        assert secrets.secret_spans(docs).count() == n
        assert private_data.private_spans(docs).count() == n
        assert licenses.license_spans(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert decontamination.benchmark_hits(docs, items).count() == n
        assert mixing.mixed_pieces(docs, F.lit(1)).count() == n
        assert lines.repeated_lines(docs).count() == (6 if n else 0)
        assert quality.good_documents(docs, labels).columns == docs.columns
        path = new_output_folder(spark, "test-shards")
        sharding.write_shards(docs, path, 3)
        assert sharding.read_shards(spark, path, docs.schema).count() == n


def test_quality_measures_and_binomial_tail(spark, odd):
    found = {r.doc_id: r.m for r in quality.with_measures(odd, into="m").collect()}
    assert found[5].n_words == 30_000 and found[5].n_repeat_words == 30_000
    assert found[3].n_words == found[4].n_words == 0
    cases = [(0, 10, 0.1), (2, 100, 0.05), (3, 400, 0.02), (40, 1000, 0.05)]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for k, n, p in cases:
        got = df.where((F.col("k") == k) & (F.col("n") == n)).select(quality.binomial_tail(F.col("k"), F.col("n"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_certified_rules_spare_good_documents(spark):
    good = [(i, f"{PROSE} {i}", "en", 1) for i in range(4000)]
    bad = [(i, "buy ### now $$$ at %%% our &&& shop " + f"### {i} $$$ today", "en", 0) for i in range(4000, 4400)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in quality.good_documents(rows.drop("quality"), rows.select("doc_id", "quality")).collect()}
    assert kept == set(range(4000))


def test_few_good_labels_certify_a_rule(spark):
    rows = []
    for k, lang in enumerate(["en", "de", "fr", None]):
        rows += [(1000 * k + i, f"{PROSE} {i}", lang, 1) for i in range(217 if k else 216)]
        rows += [(1000 * k + 500 + i, f"buy ### now $$$ at %%% our &&& shop ### {i} $$$ today", lang, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = quality.good_documents(df.drop("quality"), df.select("doc_id", "quality")).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in kept} == {"en": 236, "de": 217, "fr": 217, None: 217}


def test_secrets_by_form_and_by_entropy():
    text = 'token: "abc123" id 550e8400-e29b-41d4-a716-446655440000 key Zk3vQ9xT7mB2pL8wR5yN1cJ6 antidisestablishmentarianism'
    kinds = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.secrets_in(text)]
    assert kinds == [("assign", 'token: "abc123'), ("entropy", "Zk3vQ9xT7mB2pL8wR5yN1cJ6")]
    assert secrets.secrets_in("password=short token=x ſecret=abcdefgh") == []


def test_random_keys_beside_allowed_strings_and_of_one_case():
    # Keys made up for the test.
    mixed, lower, upper = "Zk3vQ9xT7mB2pL8wR5yN1cJ6", "q7x2m9vk4tz8w1hj6rc3ybn5pd0sgf8l", "MZ4XQ7TR2KVB5YHN3WJC6PLDG2SAEU7F"
    uuid = "550e8400-e29b-41d4-a716-446655440000"
    for text, key in [(f"/example/hooks/{mixed}", mixed), (f"{uuid}/sig={mixed}", mixed), (f"key-{lower}", lower), (f"seed {upper}", upper)]:
        ((start, kind, end),) = secrets.secrets_in(text)
        assert secrets.KINDS[kind] == "entropy" and key in text[start:end] and "example" not in text[start:end] and uuid not in text[start:end]
    for text in [uuid, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709", "internationalization2024"]:
        assert secrets.secrets_in(text) == []


def test_contexts_reveal_unknown_identifiers(spark):
    known = [(i, f"You can reach our office at +1 (555) 010-{1000 + i} today") for i in range(9)]
    rows = [*known, (20, "You can reach our office at 0104-77120 today"), (21, "The year of the 2024-11120 edition")]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans[20] == [("learned", "0104-77120")] and spans[21] == []
    assert spans[0] == [("phone", "+1 (555) 010-1000")]


def test_short_and_varied_contexts_reveal_identifiers(spark):
    names = ["Anna", "Ben", "Cleo", "Dan", "Eve"]
    known = [(i, f"{name} phone number +1 (555) 010-{1000 + i} today") for i, name in enumerate(names)]
    rows = [*known, (20, "Finn phone number 0104-77120 today"), (21, "Phone number 0104-77121"), (22, "Edition number 2024-11120")]
    rows += [(30 + i, f"The edition number {word} is out") for i, word in enumerate(["one", "two", "three", "four", "five", "six", "seven", "eight"])]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert spans[20] == [("learned", "0104-77120")] and spans[21] == [("learned", "0104-77121")] and spans[22] == []


def test_numbers_nearby_leave_the_context_whole(spark):
    known = [(i, f"please call desk {10 + i}: +1 (555) 010-{1000 + i} today") for i in range(9)]
    rows = [*known, (20, "please call desk 42: 0104-77120")]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [s.value for s in r.spans] for r in found.collect()}
    assert spans[20] == ["0104-77120"]


def test_fixed_patterns_match_their_plain_form(spark):
    texts = ["a@b@c.com x@y.z_w@v.u", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111", "+44 20 7946 0958."]
    plain = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in private_data.private_spans(df).collect()}
    assert spans[0] == [(*m.span(), "email") for m in re.finditer(plain, texts[0])]
    assert spans[1] == [(0, 7, "ip"), (8, 15, "ip")]
    assert spans[2] == [(0, 19, "card")] and spans[3] == [(0, 16, "phone")]


def test_texts_without_the_hint_of_a_kind_hold_no_match():
    found = {"email": "a.b+c@d-e.org", "ip": "999.1.1.1", private_data.LEARNED: "-x-4"}  # made up for the test
    for kind, hint in private_data.HINTS.items():
        pattern = private_data.PATTERNS.get(kind, private_data.TOKEN)
        assert re.search(hint, found[kind]) and re.search(pattern.replace(r"\G|", ""), found[kind])
        assert not re.search(pattern.replace(r"\G|", ""), re.sub(hint, " ", found[kind]))


def test_places_of_contexts_are_counted_in_compiled_code(spark):
    rows = ["", None, "?!", "Call", "call ME, at 17 é", "Call me at 99 É call", "call me"]
    words = [re.findall("[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda c: c[0].lower(), re.sub("[1-9]", "0", t or ""))) for t in rows]
    every = [tuple(w[i : i + n]) for w in words for i in range(len(w)) for n in private_data.CONTEXTS if i + n <= len(w)]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    wanted = spark.createDataFrame([(list(c),) for c in set(every)], "words array<string>")
    hashed = F.coalesce(*[F.when(F.size("words") == n, private_data.context_hash(F.col("words"), F.lit(0), n)) for n in private_data.CONTEXTS])
    contexts = wanted.select("words", hashed.alias("context"))
    places = private_data.context_places(docs, "text", contexts.select("context"))
    counted = {tuple(r["words"]): r["places"] for r in contexts.join(places, "context").collect()}
    assert counted == {c: every.count(c) for c in set(every)}
    # Spark interprets functions of array elements for each element.
    assert "lambda" not in places._jdf.queryExecution().optimizedPlan().toString()


def test_words_hold_digits_letters_and_all_beyond_ascii(spark):
    characters = [chr(i) for i in (*range(0x250), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF)]
    kept = [c for c in characters if c > "\x7f" or c in "0123456789abcdefghijklmnopqrstuvwxyz"]
    assert [c for c in characters if re.fullmatch(texts.PLAIN_WORD, c)] == kept
    line = spark.createDataFrame([("|".join(characters),)], "text string")
    assert line.select(texts.words_of(F.col("text"), texts.PLAIN_WORD)).first()[0] == kept


def test_license_notices_and_phrases(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "the MIT License, the mit license"), (3, "a driving license")]
    found = {r.doc_id: r for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.label for s in found[1].spans] == ["cc-by-nc"] and found[1].phrases == []
    assert [p.at for p in found[2].phrases] == [1, 4]
    assert found[3].spans == [] and found[3].phrases == []


def test_license_notices_of_all_variants_and_versions(spark):
    texts = {
        "Text: Licensed under CC BY-SA 3.0.": "cc-by-sa",
        "Licensed under CC BY 3.0": "cc-by",
        "Licensed under CC BY-NC-SA 2.5": "cc-by-nc-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License": "cc-by-nd",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans] for r in licenses.license_spans(df).collect()}
    assert found == {i: [label] for i, label in enumerate(texts.values())}


def test_repeated_lines_allow_one_changed_word(spark):
    text = ["one two three four five six", "one two THREE four five six", "one two other four five six", "two one three four five six"]
    rows = [(1, text[0]), (2, "\n".join(text[1:3])), (3, text[3] + "\nshort line\none two three four six")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in lines.repeated_lines(df).collect()} == {1: [], 2: [0, 1], 3: [2]}
    assert lines.without_repeated_lines(df).where("doc_id = 3").first().text == text[3] + "\nshort line"


def test_short_lines_repeat_when_equal(spark):
    rows = [(1, "Read more\n\n全著作権所有。無断転載を禁じます\na\tb"), (2, "read more \n\n全著作権所有。無断転載を禁じます\na\tb\nRead less")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_lines, r.repeated) for r in found.collect()} == {1: (3, []), 2: (4, [0, 2, 3])}


def test_near_copies_form_groups_without_losing_links():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2**12, 600).astype(np.uint64) * np.uint64(0x1001001001))
    parent = {int(p): int(p) for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in simhash.links_within(prints, 4):
        assert (a ^ b).bit_count() <= 4
        parent[root(a)] = root(b)
    for a in map(int, prints):
        for b in map(int, prints):
            shared = sum((a ^ b) >> (8 * i) & 255 == 0 for i in range(8))
            assert (a ^ b).bit_count() > 4 or shared < 4 or root(a) == root(b)


def test_one_copy_stays(spark):
    rows = [(3, PROSE), (1, PROSE.upper()), (None, PROSE), (2, "something else entirely, with words of its own")]
    kept = simhash.without_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_benchmark_passages_are_found_and_cut(spark, monkeypatch):
    items = spark.createDataFrame([(7, PROSE), (8, "tiny item")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before. {PROSE.title()}! After"), (2, "a tiny, item"), (3, "clean")], "doc_id long, text string")
    for characters in (decontamination.BROADCAST_CHARACTERS, 60):  # broadcast and joined
        monkeypatch.setattr(decontamination, "BROADCAST_CHARACTERS", characters)
        found = {r.doc_id: r.hits for r in decontamination.benchmark_hits(docs, items).collect()}
        assert (found[1].n_hit, found[1].items) == (len(PROSE.split()), [7]) and found[2].items == [8] and found[3].n_hit == 0
    cut = decontamination.decontaminated(docs, items, remove="spans")
    assert sorted(each(cut)) == [(1, "Before. ! After"), (2, "a "), (3, "clean")]
    assert [r.doc_id for r in decontamination.decontaminated(docs, items).collect()] == [3]


def test_packed_ids_and_encoder():
    ids = np.random.default_rng(1).integers(0, 50257, 1000).astype("<u4")
    for width in (16, 17, 23):
        packed = token_files.pack(ids, width)
        assert (token_files.unpack(packed, width, 0, 1000) == ids).all() and (token_files.unpack(packed, width, 333, 340) == ids[333:340]).all()
    from tokenizers import Tokenizer

    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    texts = ["a  b\n\n c", "", None, " x\t\x1c y　", "don't\n \nstop", "end <|endoftext|> more", "日本 語\x00!", "a\nb c\u2003d\xa0 e", "x\x1c y\n", "e.g., U.S. a.b,c ... it's."]
    plain = [e.ids for e in Tokenizer.from_str(content).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(ids) for ids in token_files.Encoder(content).encode(pa.array(texts))] == plain


def test_token_files_round_trip(spark, odd):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_output_folder(spark, "test-tokens")
    token_files.write_token_files(odd, content, path, end_id=2)
    rows = token_files.read_token_counts(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4, 5]
    assert rows[4].n_tokens == 1 and rows[4].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_stored_texts_take_less_than_half_their_size(spark):
    draw = np.random.default_rng(0)
    words = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), n)) for n in draw.integers(3, 10, 2000)]
    docs = [(i, " ".join(draw.choice(words, 500))) for i in range(300)]
    kept = texts.stored(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), "test-texts")
    files = sum(os.path.getsize(unquote(urlparse(f).path)) for f in kept.inputFiles())
    assert kept.count() == 300 and 2 * files < sum(len(text) for _, text in docs)


def test_shards_are_gapless_and_grow_by_one(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("text "), 9).alias("text"))
    path = new_output_folder(spark, "test-shards")
    sharding.write_shards(docs, path, 4, bucket_bytes=2000)
    rows = sharding.read_shards(spark, path, docs.schema).select("shard", "slot", "record.doc_id").withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    for shard in range(4):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and own != sorted(own, key=lambda r: r[1])
    assert all(r.grown in (r.shard, 4) for r in rows)


def test_mix_reaches_its_targets(spark):
    index = np.arange(1000)
    assert sorted(mixing.permuted(index, np.full(1000, 1000), np.full(1000, 9))) == list(index)
    rows = [(i, "w " * (50 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = F.when(F.col("number") == 0, 10).otherwise(1)
    found = mixing.mixed_pieces(docs, weight).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")
    )
    for r in found.collect():
        assert abs(r.taken - r.target) <= 2 * mixing.BLOCK_WORDS and r.over <= 0
    words = mixing.mixed_documents(docs, weight).select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert words == mixing.mixed_pieces(docs, weight).agg(F.sum("taken")).first()[0]
