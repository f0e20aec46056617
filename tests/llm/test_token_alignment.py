"""Compared with a plain version that walks over the tokens of both files' own libraries."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rentlens.llm import token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = ["", None, " ", "  two  spaces ", "\t\n", "▁under▁", "<|endoftext|> <s> </s> <unk> <0x41>", "née ﬁ Ａ １２ ½", "中文字符和日本語テスト", "🙂👩‍👩‍👧 𝔘", "a" * 3000, "\x00\x01", "é", "don't we'll", "\xa0x　y"]


@pytest.fixture(scope="module")
def files():
    return [(FOLDER / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """Per text: ids of both sides with the byte where each token ends, or nothing."""
    one = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    visible = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {**{chr(b): b for b in visible}, **{chr(256 + n): b for n, b in enumerate(hidden)}}
    for text in texts:
        sides = []
        if text:
            encoding = one.encode(f" {text}", add_special_tokens=False)
            sides.append([(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoding.ids, encoding.tokens, strict=True)])
            pieces = [(i, other.id_to_piece(i)) for i in other.encode(text)]
            sides.append([(i, bytes([int(p[3:-1], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or any(b"".join(b for _, b in side) != f" {text}".encode() for side in sides):
            yield [], []
            continue
        ended = []
        for side in sides:
            end, out = 0, []
            for i, b in side:
                end += len(b)
                out.append((i, end))
            ended.append(out)
        yield tuple(ended)


def expected(texts):
    aligned, counts = [], Counter()
    for a, b in plain(texts):
        links = [(i, j) for i, end in a for j, other in b if end == other] if len(a) < 500 else [(i, dict((e, j) for j, e in b)[end]) for i, end in a if end in {e for _, e in b}]
        cuts = sorted({end for _, end in a} & {end for _, end in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, end in side if low < end <= high) for side in (a, b)))
        counts.update(links)
        aligned.append((len(a), len(b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "", links))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(*row, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)) for *row, links in aligned]


def test_matches_a_plain_walk_over_both_tokenizations(frame, files):
    rng = random.Random(3)
    letters = "aeiou    tnrslé中🙂.,'\n\t-0123"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(150)] + ["the cat sat on the mat"] * 5
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = frame(rows, "doc_id long, text string, id string").selectExpr("*", "1 as n_a", "2 as token")
    got = token_alignment.link_support(token_alignment.align(docs, *files)).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    assert [tuple(r)[1:] for r in got] == expected(texts)
    assert sum(r.n_groups < min(r.n_a, r.n_b) for r in got) > 20


def test_every_overlap_is_found(files):
    one, other = token_alignment.tokenize(["anthropology of Tiefseekabel", None, "", "überall éa"], *files)
    found = {(r.token, r.other): r.ends for r in token_alignment.overlaps(one, other).itertuples()}
    every = {
        (i, j): one.ends[i] == other.ends[j]
        for i in range(len(one.ids)) for j in range(len(other.ids))
        if one.starts[i] < other.ends[j] and other.starts[j] < one.ends[i]
    }
    assert found == every


def test_repeated_rows_null_ids_and_an_empty_table(frame, files):
    rows = [(1, "twice"), (1, "twice"), (None, None), (None, "x")]
    got = token_alignment.link_support(token_alignment.align(frame(rows, "doc_id long, text string"), *files)).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in got) == [(0, False), (0, True), (1, True), (1, True)]
    empty = token_alignment.align(frame([], "doc_id long, text string"), *files)
    assert token_alignment.link_support(empty).collect() == []
