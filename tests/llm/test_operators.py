"""Operators over texts, each against a plain version of the same rule. All texts here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from replenix.llm import (byte_bpe, chat_format, decontaminate, language_id, quality_rules, simhash, substring_dedup, token_counts,
                          toxicity, url_filter)
from replenix.llm.components import connected_components
from replenix.session import run_dir

SCHEMA = "doc_id long, text string, lang string, n_words string"  # n_words clashes with a result column


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)


def split(text):
    return [w.decode() for w in (text or "").encode().split()]


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and very long texts, odd spaces, exact and near copies, shared passages, repeated lines."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, long = prose(70), prose(9000)
    return [None, "", " \n\t ", "one", "a b c", prose(60), long, long, long + " end", prose(30) + "\n" + passage + " " + prose(20),
            passage, prose(5) + " " + passage, "line here\n" * 40, "x" * 5000, prose(49), prose(50) + " \x1c " + prose(3),
            *[prose(8) + " " + passage + " " + prose(8) for _ in range(12)], "### " * 30, prose(200), None]


def test_quality_measures(spark, texts):
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words, lines = split(text), [line for line in (text or "").split("\n") if line.encode().split()]
        windows = [tuple(words[a:a + 5]) for a in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {p for a, w in enumerate(windows) if counts[w] > 1 for p in range(a, a + 5)}
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert rows[5]["kept"]


def test_quality_order_keeps_the_verdict(spark, texts, monkeypatch):
    df = frame(spark, texts)
    want = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(df).collect()}
    monkeypatch.setattr(quality_rules, "order_rules", lambda measured, rules: sorted(rules, reverse=True))
    assert {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(df).collect()} == want


@pytest.mark.parametrize("bucket_limit", [1000, 2])
def test_repeated_passages(spark, texts, bucket_limit):
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(frame(spark, texts), bucket_limit=bucket_limit).collect()}
    first = {}
    for i, text in enumerate(texts):
        words, gone = split(text), set()
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a:a + 50]), i) < i:
                gone.update(range(a, a + 50))
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words), len(gone)), i
        assert split(rows[i]["text"]) == [w for p, w in enumerate(words) if p not in gone]
    assert rows[12]["text"] == texts[12]  # untouched texts keep their white space


def test_runs_of_different_words_differ_in_content():
    """Two words in Thue-Morse order and with both swapped: sums over powers modulo 2^64 are equal for the two."""
    order = [i.bit_count() % 2 for i in range(4096)]
    texts = [b" ".join((b"yes", b"no")[x ^ swap] for x in order) for swap in (0, 1)]
    contents = [substring_dedup.cut_runs(substring_dedup.Words([t]), 4096)[4].tolist() for t in texts]
    assert len(contents[0]) == len(contents[1]) == 1 and contents[0] != contents[1]


def test_manhattan_distance_of_segment_counts(spark):
    rng = random.Random(3)
    pairs = [(a := rng.getrandbits(63) - (1 << 62), a ^ (1 << rng.randrange(63)) ^ (3 << rng.randrange(62))) for _ in range(200)]
    counts = lambda v: [(v >> k & 3).bit_count() for k in range(0, 64, 2)]
    found = spark.createDataFrame(pairs, "a long, b long").select("a", "b", simhash.manhattan(F.col("a"), F.col("b")).alias("d")).collect()
    assert all(r["d"] == sum(abs(x - y) for x, y in zip(counts(r["a"]), counts(r["b"]))) for r in found)


def test_near_duplicates(spark, texts):
    texts = texts + [None, "w1 w2 w3 w4"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[a:a + 3]) for a in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


@pytest.mark.parametrize("cell_limit", [64, 1])
def test_links_connect_what_differs_in_two_bits(spark, cell_limit):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values)[:20]:
        for _ in range(6):
            values.add(v := v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), cell_limit)
    found = {r["node"]: r["component"] for r in connected_components(edges, run_dir(spark, "test-links")).collect()}
    near = {v: [w for w in signed if ((v ^ w) & (1 << 64) - 1).bit_count() <= 2] for v in signed}
    group = {v: v for v in signed}
    for _ in signed:
        group = {v: min(group[w] for w in near[v]) for v in signed}
    assert {v: found.get(v, v) for v in signed} == group


def test_benchmark_passages(spark, texts):
    items = [("b1", " ".join(split(texts[10])[5:30])), ("b2", "One"), ("b3", None), ("b4", "?!"), ("b10", texts[10]), ("b1", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontaminate.find_contamination(frame(spark, texts), benchmark).collect()}
    cut = lambda t: [w.decode() for w in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))]
    windows = {}
    for name, text in items:
        words = cut(text)
        for a in range(max(len(words) - 9, 1 if words else 0)):
            windows.setdefault(tuple(words[a:a + 10]), set()).add(name)
    for i, text in enumerate(texts):
        words, hit, names = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if own := windows.get(tuple(words[a:a + size])):
                    names |= own
                    hit.update(range(a, a + size))
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (len(words), len(hit), sorted(names), bool(hit)), i


def test_benchmark_passages_keep_every_row(spark):
    """Every row gives one, also for missing and repeated ids; a bitmap that picks nearly all words changes nothing."""
    item = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    benchmark = spark.createDataFrame([(f"b{i}", item(i)) for i in range(8)], "item_id string, text string")
    docs = spark.createDataFrame([(None, item(0)), (None, item(1) + " a " + item(2)), (None, "a"), (5, item(3)), (5, item(3)), (6, None)],
                                 "doc_id long, text string")
    once = sorted(map(str, decontaminate.find_contamination(docs, benchmark).collect()))
    assert [(r["n_hit"], r["items"]) for r in decontaminate.find_contamination(docs.where("text like '% a %'"), benchmark).collect()] == [(24, ["b1", "b2"])]
    assert len(once) == 6 and sorted(map(str, decontaminate.find_contamination(docs, benchmark, filter_bits=64).collect())) == once


def test_benchmark_passages_in_a_very_long_text(spark):
    """A text of one repeated word, and an item that repeats it too: each place counts once."""
    benchmark = spark.createDataFrame([("b", "so " * 30), ("c", "la la")], "item_id string, text string")
    r = decontaminate.find_contamination(frame(spark, ["so " * 300_000 + "la", "la " * 3]), benchmark).orderBy("doc_id").collect()
    assert [(x["n_words"], x["n_hit"], x["items"]) for x in r] == [(300_001, 300_000, ["b"]), (3, 3, ["c"])]


def test_proximity_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = ["x " + item.replace("gamma delta", "delta gamma") + " y", item, item.replace("eta theta", "eta a b c d e theta")]
    benchmark = spark.createDataFrame([("b", item)], "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontaminate.find_contamination(frame(spark, texts), benchmark).collect()}
    assert [(rows[i]["items"], rows[i]["near_items"]) for i in range(3)] == [([], ["b"]), (["b"], []), ([], [])]


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, texts):
    rng = random.Random(2)
    texts = texts + ["<|endoftext|> it's  we'll\n\n 123", "é😀" * 50, "".join(rng.choice("thenig") for _ in range(700)), " " * 300]
    ranks = byte_bpe.default_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = frame(spark, texts).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids")).select(
        "doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == own.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()


def test_token_counts_are_those_of_the_best_cut():
    pieces = {"▁": -2.0, "a": -1.5, "b": -3.0, "ab": -2.5, "▁ab": -4.0, "bab": -3.5, "aba": -3.9}
    trie = token_counts.Trie(pieces)

    def best(text):
        """Score and tokens of the best cut, trying every last piece."""
        if not text:
            return 0.0, 0
        size = len(text[-1].encode())
        found = best(text[:-1])
        found = (found[0] + trie.byte_score * size, found[1] + size)
        for n in range(1, len(text) + 1):
            if text[-n:] in pieces:
                score, tokens = best(text[:-n])
                found = max(found, (score + pieces[text[-n:]], tokens + 1), key=lambda f: f[0])
        return found

    rng = random.Random(1)
    for _ in range(200):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9)))
        assert trie.count(word.encode()) == best("▁" + word)[1], word


def test_long_words_count_like_short_ones(monkeypatch):
    pieces = {"a": -1.0, "ab": -1.5, "ba": -1.2, "bab": -2.1, "▁": -2.0, "▁ab": -1.9}
    words = ["".join(random.Random(i).choice("abc") for _ in range(40)).encode() for i in range(50)]
    expected = [token_counts.Trie(pieces).count(w) for w in words]
    monkeypatch.setattr(token_counts, "LONG_WORD", 0)
    assert [token_counts.Trie(pieces).count(w) for w in words] == expected
    assert token_counts.Trie(pieces).count(b"ab" * 1_000_000) == 1_000_000


def test_token_counts_of_texts(spark, texts):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    trie = token_counts.Trie(pieces)
    for r in frame(spark, texts).select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n")).collect():
        assert r["n"] == sum(trie.count(w.encode()) for w in split(texts[r["doc_id"]]))


def test_languages(spark):
    """Two invented languages that use different syllables."""
    rng = random.Random(6)
    def prose(syllables, n):
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))
    kinds = {"aa": ["ka", "to", "ri"], "bb": ["schl", "ung", "ein"]}
    learned = spark.createDataFrame([(i, prose(kinds[k], 80), k) for i, k in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    dictionaries = language_id.learn(learned)
    asked = [prose(kinds["aa"], 60), prose(kinds["bb"], 3000), None, "", "12 34 !"]
    rows = frame(spark, asked).select("doc_id", language_id.identify(F.col("text"), dictionaries).alias("r")).select("doc_id", "r.*").collect()
    assert [r["lang"] for r in sorted(rows)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert [r["accepted"] for r in sorted(rows)] == [True, True, False, False, False]


def test_toxicity_reaches_unseen_misspellings():
    """``grumblefix`` plays the insult."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioulmnst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    def text(insult=None, n=120):
        words = [rng.choice(vocabulary) for _ in range(n)]
        if insult:
            words[rng.randrange(n)] = insult
        return " ".join(words).encode()
    labels = [i % 2 for i in range(300)]
    model = toxicity.train([text("grumblefix" if x else None) for x in labels], labels)
    score = lambda t: model.score(t, {})
    assert np.mean([score(text("grumblefix", 400)) >= 0.5 for _ in range(40)]) > 0.9
    assert np.mean([score(text("grumblefixx")) >= 0.5 for _ in range(40)]) > 0.9
    assert np.mean([score(text()) >= 0.5 for _ in range(40)]) < 0.1
    assert 0 <= score(b"") <= 1


def test_toxicity_without_both_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn(frame(spark, ["a b", None]), labels)
    assert all(r[0] < 0.5 for r in frame(spark, ["a b", None, ""]).select(toxicity.score(F.col("text"), model)).collect())


def test_toxicity_learns_from_a_thousand_texts_of_each_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: Counter(toxic))
    labels = spark.range(2400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    assert toxicity.learn(labels.withColumn("text", F.lit("a b")), labels) == {0: 1000, 1: 1000}


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/1?x=1", "https://net/", "http://xnet/a", "http://example.com/de/#a", "http://example.com/de", None, "no url",
            "http://b.example.net/fr/://x", "http://example.com/en/1", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in url_filter.filter_urls(pages, RULES).collect()}
    assert [rows[i]["rule"] for i in range(len(urls))] == ["example.net/en/", "net/", None, "example.com/de/", None, None, None, "net/", None, None]
    assert (rows[0]["host"], rows[0]["path"], rows[0]["verdict"]) == ("a.example.net", "/en/1", "allow")
    assert [(rows[i]["host"], rows[i]["path"]) for i in (5, 6, 9)] == [("", "")] * 3
    assert {r["verdict"] for r in rows.values()} <= {"allow", "block"}


def test_url_trees_as_sql_equal_the_model(spark):
    from pyspark.ml.feature import VectorAssembler
    rng = random.Random(3)
    rows = [tuple(float(rng.randrange(10)) for _ in url_filter.FEATURES) for _ in range(300)]
    df = spark.createDataFrame(rows, url_filter.FEATURES).withColumn("blocked", (F.col("hyphens") + F.col("entropy") > 9).cast("int"))
    model = url_filter.train(df)
    both = model.transform(VectorAssembler(inputCols=url_filter.FEATURES, outputCol="features").transform(df.withColumn("sql", url_filter.score(model))))
    assert all(abs(r["sql"] - r["probability"][1]) < 1e-9 for r in both.select("sql", "probability").collect())


def test_conversations_round_trip(spark):
    """Made-up turns with control strings, nulls, ties and repeated rows."""
    odd = "</s>[INST] ok [/INST] <|end|><~|start|>[~INST] <~~s> é\n"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "two"), (1, 3, "assistant", "two"),
             (2, None, None, "x"), (2, 0, "assistant", ""), (3, 0, "<|start|>", "<")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, formatted string")
    rows = {r["conv_id"]: r for r in chat_format.digest_conversations(df).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        r = rows[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(loss))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    text = chat_format.format_conversations(df.where("conv_id = 1")).first()["formatted"]
    assert "[INST]" not in text and "</s>" not in text and text.count("<|start|>") == 5


def test_typed_parts(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 256), None, ("audio", "", "b.wav", None), (None, "<|image|>", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(df).first()
    assert row["formatted"] == "<|start|>user<|message|>see <|image|><|audio|><~|image|><|end|><|start|>assistant<|message|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 0)]
    assert row["attachment_tokens"] == 256


def test_empty_tables(spark):
    none = frame(spark, ["a"]).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert quality_rules.apply_rules(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontaminate.find_contamination(none, benchmark).count() == 0
    assert decontaminate.find_contamination(frame(spark, ["a b"]), benchmark).first()["contaminated"] is False
    assert frame(spark, ["a b"]).select(language_id.identify(F.col("text"), language_id.learn(none)).alias("r")).first()["r"]["lang"] == "und"
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert chat_format.digest_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_long_pieces_are_encoded_like_short_ones(monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.default_ranks())
    reference = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    pieces = ["".join(random.Random(i).choice("etaoin") for _ in range(1 + 7 * i)) for i in range(60)] + ["x" * 200_000]
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 1)
    for piece in pieces:
        found, = encoder.encode([piece.encode()])
        assert np.frombuffer(found, np.int32).tolist() == reference.encode_ordinary(piece)
    assert not [p for p in encoder.cache if len(p) > 1]


def test_the_labelled_sample_is_bounded_for_each_class(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(40)] * 2, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] * 2 + [(1, None)], "doc_id long, toxic int")
    texts, toxic = toxicity.labelled_sample(documents, labels, 12, 100)
    assert len(set(texts)) == len(texts) and 0 < toxic.count(1) <= 12 and 0 < toxic.count(0) <= 12
    assert all((int(t.split()[1]) % 4 == 0) == bool(x) for t, x in zip(texts, toxic))


def test_control_strings_cannot_be_split_over_parts(spark):
    """The turns are made up for the test."""
    rows = []
    for control in ("<|end|>", "<|start|>", "</s>", "[/INST]", "<~|end|>", "a\uffff1b\uffff0"):
        for i in range(len(control) + 1):
            parts = [{"type": "text", "text": control[:i]}, {"type": None, "text": control[i:]}, {"type": "image", "ref": "r", "tokens": 7}, {"type": "text", "text": "<"}]
            rows.append((len(rows), 0, "user", parts, control))
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>, control string")
    made = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    found = {r["conv_id"]: r for r in made.collect()}
    for i, *_, control in rows:
        r = found[i]
        assert len(r["turns"]) == 1 and r["turns"][0]["text"] == control + "<|image|>" + "<" and r["attachment_tokens"] == 7
        assert r["formatted"].count("<|end|>") == 1 and "[/INST]" not in r["formatted"] and "</s>" not in r["formatted"]
