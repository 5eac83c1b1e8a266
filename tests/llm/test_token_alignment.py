"""Token alignment against a plain version: every pair of tokens compared by byte range. All texts here are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from replenix.llm import token_alignment
from replenix.session import run_dir

FILES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, n_a string, _row int"  # the last two clash with results


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefghé") for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(30)]
    return [None, "", " ", "a", "▁ no way back", "<|endoftext|> and </s>", "two  spaces\n\tand\r\nlines ", "x" * 3000, " " * 3000 + "x", "日本 😀\x00é",
            *prose, *prose[:5], "end\n", " \n start", "a b", "no break    here"]


def plain_version(texts):
    """Per text: ids of both sides, groups and links, each pair of tokens compared."""
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(FILES, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FILES, "piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()

    def piece_bytes(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    def ranges(ids, parts):
        at, out = 0, []
        for i, part in zip(ids, parts):
            out.append((i, at, at + len(part)))
            at += len(part)
        return out

    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        parts_a, parts_b = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a], [piece_bytes(i) for i in b]
        if not text or b"".join(parts_a) != (" " + text).encode() or b"".join(parts_b) != (" " + text).encode():
            yield 0, 0, 0, "", []
            continue
        a, b = ranges(a, parts_a), ranges(b, parts_b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda tokens, start, end: ",".join(str(i) for i, s, e in tokens if start < e <= end)
        groups = ";".join(inside(a, s, e) + "|" + inside(b, s, e) for s, e in zip([0, *cuts], cuts))
        yield len(a), len(b), len(cuts), groups, [(i, j) for i, s, e in a for j, p, q in b if max(s, p) < min(e, q)]


@pytest.mark.parametrize("common", [500_000, 20, 0])
def test_alignment_and_link_counts(spark, texts, common):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    aligned = token_alignment.align(docs, token_alignment.Vocabulary.read(FILES))
    found = {r["doc_id"]: r for r in token_alignment.score_links(aligned, run_dir(spark, "alignment"), common).collect()}
    assert len(found) == len(texts)
    plain = list(plain_version(texts))
    counts = Counter(link for *_, links in plain for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(plain):
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"]) == (n_a, n_b, n_groups, groups, len(links)), texts[i]
        assert (r["n_best"], r["count_sum"]) == (sum(counts[a, b] == highest[b] for a, b in links), sum(counts[k] for k in links)), texts[i]


def test_empty_table(spark):
    aligned = token_alignment.align(spark.createDataFrame([], SCHEMA), token_alignment.Vocabulary.read(FILES))
    assert token_alignment.score_links(aligned, run_dir(spark, "alignment")).count() == 0
