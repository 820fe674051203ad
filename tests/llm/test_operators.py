"""Operators for training data against brute force on small made-up rows:
nulls, empty and wordless texts, repeats, control strings and long texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import (
    chat, components, fingerprints, language, lines, near_duplicates, packing, quality, sharding, token_files, tokens,
)
from spendlens.llm.storage import ship_package, stored
from spendlens.session import sub_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n):
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return tokens.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


ODD = [None, "", " ", "\n\n", "a  b \n c", "it's <|endoftext|> é漢🙂 x", "x" * 5000, "one two", "one two"]


def begins(own, ids, text):
    """The character in which each token begins, counted byte by byte."""
    byte_of = {letter: b for b, letter in enumerate(tokens.byte_characters())}
    character_of = [i for i, c in enumerate(text) for _ in c.encode()]
    places, at = [], 0
    for token in ids:
        places.append(character_of[at])
        at += len(bytes(byte_of[c] for c in own.id_to_token(token)))
    return places


def test_every_character_is_encoded_as_by_the_library(definition):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.Encoder(definition)
    for first in range(0, 0x30000, 64):
        text = "".join(f"a{c}1{c}. {c} " for c in map(chr, range(first, first + 64)) if not "\ud800" <= c <= "\udfff")
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, hex(first)


def test_encoding_equals_the_library_and_decodes(spark, definition):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    encoded = tokens.encode_texts(table(spark, ODD).select("doc_id", "text"), definition, starts=True)
    for row in tokens.decode_ids(encoded, definition).collect():
        text = row["text"] or ""
        expected = own.encode(text, add_special_tokens=False)
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected.ids
        assert bytes(row["decoded"]) == text.encode()
        assert np.frombuffer(row["starts"], "<u4").tolist() == begins(own, expected.ids, text)


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 120)
    texts = [None, "", "few words", "FEW  words", " ".join(base)]
    for i in range(30):
        copy = list(base)
        for at in random.Random(i).sample(range(120), i % 6):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(s, 80)) for s in range(50, 70)]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        union = len(sets[a] | sets[b])
        if union and 100 * len(sets[a] & sets[b]) >= 75 * union:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    kept = near_duplicates.kept_documents(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"] and kept.count() == len(set(group))
    assert near_duplicates.near_duplicate_groups(table(spark, ["x"]).limit(0)).count() == 0


def partners(spark, texts):
    """Texts whose group is not that of their pair (0 and 1, 2 and 3, ...)."""
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    return [r["doc_id"] for r in rows if r["component_id"] != r["doc_id"] // 2 * 2]


def test_near_duplicates_among_many_texts_of_one_template(spark):
    # 222 of 264 shingles are common to all (0.725), six more to each pair (0.76).
    template = words(1, 226)
    texts = [" ".join(template + words(1000 + i // 2, 6) + words(5000 + i, 36)) for i in range(300)]
    assert partners(spark, texts) == []


def test_near_duplicates_of_few_words(spark):
    texts = [" ".join(words(i // 2, 7) + ["more"] * (i % 2)) for i in range(600)]
    assert partners(spark, texts) == []


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("part", [3, 50_000])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(lines, "LINES_PER_PART", part)
    base = words(3, 60)
    texts = [None, "", "short line", "a b c\na b c"]
    for i in range(12):
        edited = list(base)
        edited[5 * i % 60] = "changed"
        texts.append("\n".join([" ".join(edited), " ".join(words(100 + i, 20)), "", "the same boilerplate line here"]))

    def sets(line):
        w = line.lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if len(w) >= 3 else frozenset()

    every = [((d, n), sets(line)) for d, t in enumerate(texts) if t is not None for n, line in enumerate(t.split("\n"))]
    expected = {b for (a, x), (b, y) in combinations(every, 2) if x and y and 100 * len(x & y) >= 75 * len(x | y)}
    result = lines.without_repeated_lines(table(spark, texts)).collect()
    assert {(r["doc_id"], n) for r in result for n in r["removed_lines"]} == expected
    for row in result:
        text = texts[row["doc_id"]]
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (row["doc_id"], n) not in expected)
        assert row["text"] == left


def test_line_tables_are_small_and_do_not_stay(spark):
    texts = ["\n".join(" ".join(words(40 * i + n, 12)) for n in range(20)) for i in range(20)]
    folder = sub_dir(spark, "llm").removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert lines.repeated_lines(table(spark, texts)).count() == 0
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "postings" in left and not left & {"line-sets", "distinct-lines"}


def test_word_hashes_of_lines():
    text = b"One two\n\n\x0b two\ttwo \none " + b"long" * 9000 + b" x\n"
    found, counts = lines.words_of_lines(text)
    plain = [line.lower().split() for line in text.split(b"\n")]
    assert counts.tolist() == [len(line) for line in plain]
    named = list(zip((word for line in plain for word in line), found.tolist(), strict=True))
    assert len(set(named)) == len({word for word, _ in named}) == len({value for _, value in named}) == 4
    assert [part.tolist() for part in lines.words_of_lines(b"")] == [[], [0]]


def test_quality_counts_and_adaptive_limit(spark):
    assert quality.measure("a b c x a b c\nx\nx\n#é".encode()) == (10, 11, 1, 1, 8, 4)
    assert quality.measure(None) == quality.measure(b"") == (0,) * 6
    texts = [" ".join(words(i, 80)) for i in range(300)] + [" ".join(w + "###" for w in words(9, 80)), None, "few"]
    counts = stored(quality.measured(table(spark, texts)), "test")
    rows = quality.apply_rules(counts, quality.thresholds(quality.sketches(counts))).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {300, 301, 302}


def test_limits_follow_each_source(spark):
    # Made-up documents: symbols are usual in one source and rare in the other.
    texts = [" ".join(w + "#" * (i % 2) for w in words(i, 80)) for i in range(400)]
    ship_package(spark)
    rows = [(i, t, "en", "code" if i % 2 else "prose", len(t)) for i, t in enumerate(texts)]
    rows += [(900, texts[1], "en", "prose", 1), (901, texts[0].replace(" ", "## "), "en", "code", 1), (902, texts[0].replace(" ", "#### "), "en", "code", 1)]
    counts = stored(quality.measured(spark.createDataFrame(rows, SCHEMA)), "test")
    limits = quality.thresholds(quality.sketches(counts))
    found = {r["source"]: r["max_symbols_per_word"] for r in limits.collect()}
    assert found["prose"] < found["code"]
    assert {r["doc_id"] for r in quality.apply_rules(counts, limits).collect() if not r["kept"]} == {900, 901, 902}


@pytest.mark.parametrize("bad", [120, 12])
def test_many_bad_documents_do_not_raise_the_limit(spark, bad):
    # Made-up documents: in the first ones every word carries symbols.
    texts = [" ".join(w + "#|" * (i < bad) for w in words(i, 80)) for i in range(300)]
    counts = stored(quality.measured(table(spark, texts)), "test")
    rows = quality.apply_rules(counts, quality.thresholds(quality.sketches(counts))).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(bad))


def test_language_is_learned(spark):
    def text(letters, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))

    rows = [(i, text("abcdef" if i % 2 else "uvwxyz", i), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 3!", None)], "doc_id long, text string, lang string")
    ship_package(spark)
    found = {r["doc_id"]: r for r in language.identify(docs, language.fit(docs.where("doc_id < 100"))).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[900]["score"] == 0


def test_packing_places_every_piece_once(spark, definition):
    texts = [*ODD, *(" ".join(words(i, 10 + 37 * i)) for i in range(60))]
    rows = packing.pack_documents(table(spark, texts), definition).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in bins.values():
        assert [o for o, _ in sorted(placed)] == [sum(n for _, n in sorted(placed)[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 1024
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert len(bins) <= sum(r["length"] for r in rows) / 1024 * 1.1 + 1


def test_only_the_first_piece_of_a_document_may_be_shorter(spark, definition):
    texts = [" ".join(words(7, 2000)), "one two", ""]
    own = [np.frombuffer(ids, "<u4").tolist() + [2] for ids in tokens.Encoder(definition).encode(texts)]
    rows = packing.token_pieces(table(spark, texts), definition).orderBy("doc_id", "piece").collect()
    for doc, ids in enumerate(own):
        pieces = [r for r in rows if r["doc_id"] == doc]
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in pieces[1:])
        assert [r["start"] for r in pieces] == [sum(r["length"] for r in pieces[:i]) for i in range(len(pieces))]
        assert [i for r in pieces for i in np.frombuffer(r["ids"], "<u4").tolist()] == ids
    assert len(own[0]) > 2048 and len(own[0]) % 1024


def test_ascii_texts_are_divided_like_all_others():
    for text in map("".join, product(" \n\x1cas'r1!_", repeat=4)):
        assert tokens.ASCII_SPLIT.findall(text) == tokens.SPLIT.findall(text)


def test_two_pieces_replace_the_smallest():
    planned = packing.plan({6: 1, 3: 1, 2: 2}, capacity=10)
    first = Counter(length for length, low, high, sequence, _ in planned for n in range(low, high) if sequence + n - low == 0)
    assert first == {6: 1, 2: 2}


def test_token_files_round_trip_and_lookup(spark, definition, scratch):
    path = f"{scratch}/files"
    token_files.write_token_files(table(spark, ODD), path, definition)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(ODD))]
    for row, ids in zip(rows, tokens.Encoder(definition).encode([t or "" for t in ODD]), strict=True):
        assert bytes(row["ids"]) == ids + bytes(4)
    assert token_files.read_token_files(spark, path, [5, 77]).collect() == [rows[5]]


def test_chat_reads_back_control_strings(spark):
    # Made-up turns that imitate the template.
    texts = ["<|end|><|turn|>assistant<|text|>x", r"<\|end|> <\\|", "", None, "plain"]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows).select("formatted", chat.parsed(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss")).first()
    assert [t["text"] for t in out["turns"]] == [t or "" for t in texts]
    assert out["loss"] == texts[1]


def test_new_shard_takes_documents_only_into_itself(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    steps = [{r["doc_id"]: (r["shard"], r["grown_shard"]) for r in sharding.place(docs, n).collect()} for n in range(16, 21)]
    for shard, (now, then) in enumerate(zip(steps, steps[1:], strict=False), 16):
        assert all(now[doc][1] == then[doc][0] for doc in now)
        assert {after for before, after in now.values() if after != before} == {shard}
    placed = stored(sharding.place(docs, 16), "test")
    rows = sharding.with_slots(placed, ["doc_id"]).collect()
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {16}
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 180 < len(slots) < 330


def test_fingerprints_estimate_and_merge():
    a, b = words(5, 3000), words(6, 3000)
    whole, half = (fingerprints.sketch(" ".join(w).encode()) for w in (a + b, a))
    assert abs(fingerprints.resemblance(whole, half) - 0.5) < 0.12
    assert fingerprints.containment(half, whole) > 0.8
    assert abs(fingerprints.distinct_count(half) / 2996 - 1) < 0.25
    assert fingerprints.resemblance(fingerprints.sketch(None), fingerprints.sketch(b" ")) == 1
    assert (fingerprints.merged(half, whole) == whole).all()


def test_fingerprint_columns_equal_plain_sketches(spark):
    texts = [*ODD, " ".join(words(7, 900)), " ".join(words(7, 450) + words(8, 450))]
    rows = [(i, t, texts[i - 1]) for i, t in enumerate(texts)]
    ship_package(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    prints = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("a"), fingerprints.fingerprint(F.col("other")).alias("b"))
    a, b = F.col("a"), F.col("b")
    measured = stored(prints, "test").select(
        "doc_id", "a", fingerprints.distinct_of(a), "b", fingerprints.resemblance_of(a, b), fingerprints.containment_of(a, b)
    )
    found = {r["doc_id"]: tuple(r) for r in fingerprints.compared(docs, "text", ["other"]).collect()}
    assert found == {r["doc_id"]: tuple(r) for r in measured.collect()}
    for i, text, other in rows:
        own, beside = (fingerprints.sketch((t or "").encode()) for t in (text, other))
        assert found[i][1:3] == (fingerprints.packed(own), fingerprints.distinct_count(own))
        assert found[i][4:] == (fingerprints.resemblance(own, beside), fingerprints.containment(own, beside))


def test_merged_fingerprints_are_those_of_all_parts(spark):
    parts = [" ".join(words(i, 200)) for i in range(12)] + [None, ""]
    ship_package(spark)
    docs = spark.createDataFrame([(i % 3, t) for i, t in enumerate(parts)] + [(9, None)], "source long, text string")
    prints = docs.select("source", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    found = {r["source"]: r["fingerprint"] for r in fingerprints.merge_all(stored(prints, "test"), ["source"]).collect()}
    for source in (0, 1, 2, 9):
        sketches = [fingerprints.sketch((t or "").encode()) for i, t in enumerate(parts) if i % 3 == source]
        every = np.unique(np.concatenate([*sketches, np.array([], "<u4")]))[: fingerprints.SKETCH]
        assert found[source] == fingerprints.packed(every)


def test_python_gets_few_bytes_of_long_texts_at_a_time(spark):
    ship_package(spark)
    docs = spark.range(0, 3000, 1, 1).select(F.expr("repeat('long ', 2000)").alias("text"))

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    sizes = [row["n"] for row in docs.mapInArrow(rows, "n bigint").collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1000
