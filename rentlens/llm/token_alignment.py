"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into tokens that cover the same bytes. The start of
every token is looked up among the starts of the other side with
``merge_asof``, which finds the token that covers it. Both directions together
give every pair of overlapping tokens. Where two overlapping tokens also end at
the same byte, both tokenizers have a cut: these cuts divide a text into the
smallest groups of tokens that cover the same bytes.

Tokenizer files are read on the driver and travel to the executors with the
code, so only the driver needs them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.columns import stored
from rentlens.sources.tables import read_table

#: Texts are aligned in slices of about so many characters; a longer text has a slice of its own.
SLICE_CHARS = 1 << 20
#: How byte-level vocabularies cut texts into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizer.json``, whose ids follow the order of its merges."""

    def __init__(self, file: bytes):
        description = json.loads(file)
        special = {token["content"] for token in description["added_tokens"]}
        plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        # bytes that do not print are written as the characters from 256 on
        letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = description["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.coding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, text: str) -> list[int]:
        return self.coding.encode_ordinary(f" {text}")


class PieceTokenizer:
    """A SentencePiece model, which puts a space before the text by itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache(maxsize=4)
def load(file: bytes) -> ByteTokenizer | PieceTokenizer:
    """The tokenizer in a file: JSON describes a byte-level one, anything else is a SentencePiece model."""
    return ByteTokenizer(file) if file[:1] == b"{" else PieceTokenizer(file)


@dataclass
class Side:
    """The tokens of one tokenizer over a slice of texts; positions count the bytes of the whole slice."""

    ids: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokens: list[list[int]], pieces: list[bytes]) -> Side:
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter((i for text in tokens for i in text), np.int32, counts.sum())
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))[ids]
        ends = np.cumsum(sizes)
        return cls(ids, counts, ends - sizes, ends)

    def frame(self) -> pd.DataFrame:
        document = np.repeat(np.arange(len(self.counts)), self.counts)
        return pd.DataFrame({"at": self.starts, "document": document, "token": np.arange(len(self.ids)), "end": self.ends})


def tokenize(texts: list[str | None], left: bytes, right: bytes) -> tuple[Side, Side]:
    """The tokens of both tokenizers; a text that one of them does not give back byte for byte has none."""
    one, other = load(left), load(right)
    tokens: tuple[list[list[int]], list[list[int]]] = [], []
    for text in texts:
        a, b = (one.encode(text), other.encode(text)) if text else ([], [])
        whole = f" {text}".encode()
        same = b"".join([one.pieces[i] for i in a]) == whole == b"".join([other.pieces[i] for i in b])
        tokens[0].append(a if same else [])
        tokens[1].append(b if same else [])
    return Side.of(tokens[0], one.pieces), Side.of(tokens[1], other.pieces)


def overlaps(left: Side, right: Side) -> pd.DataFrame:
    """Every pair of overlapping tokens as positions ``token`` and ``other``, by start; ``ends`` marks equal ends."""
    a, b = left.frame(), right.frame()
    # a token that starts inside another one is found from its own side, equal starts from the left
    covering = {"token": "other", "end": "other_end"}
    onto_right = pd.merge_asof(a, b.rename(columns=covering), on="at", by="document")
    onto_left = pd.merge_asof(b.rename(columns=covering), a, on="at", by="document", allow_exact_matches=False)
    # the first token of a text has nothing before it
    onto_left = onto_left[onto_left["token"].notna()].astype({"token": np.int64, "end": np.int64})
    inside = onto_left[onto_left["end"] > onto_left["at"]]
    pairs = pd.concat([onto_right, inside], ignore_index=True)
    pairs["ends"] = pairs["end"] == pairs["other_end"]
    return pairs


@lru_cache(maxsize=8)
def _written(size: int, end: str) -> np.ndarray:
    """The ids below ``size`` as text, each followed by ``end``."""
    return np.array([f"{i}{end}" for i in range(size)], object)


def _at_cut(side: Side, cuts: np.ndarray, end: str) -> np.ndarray:
    """The side's ids as text: ``end`` follows the last token of a group, a comma any other."""
    size = int(side.ids.max(initial=0)) + 1
    size = 1 << size.bit_length()
    text = _written(size, ",")[side.ids]
    text[cuts] = _written(size, end)[side.ids[cuts]]
    return text


def write_groups(left: Side, right: Side, cuts: pd.DataFrame) -> list[str]:
    """Per text, its groups as ``a1,a2|b1;a3|b2``: left ids, a bar and right ids."""
    one, other = np.sort(cuts["token"].to_numpy()), np.sort(cuts["other"].to_numpy())
    before_one, before_other = np.append(0, one + 1), np.append(0, other + 1)
    tokens, others = np.arange(len(left.ids)), np.arange(len(right.ids))
    woven = np.empty(len(tokens) + len(others), object)
    woven[tokens + before_other[np.searchsorted(one, tokens)]] = _at_cut(left, one, "|")
    woven[others + before_one[np.searchsorted(other, others) + 1]] = _at_cut(right, other, ";")
    bounds = np.append(0, np.cumsum(left.counts + right.counts))
    return ["".join(woven[a:b].tolist())[:-1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a batch into runs of texts of a bounded length, with the place of the first."""
    start, run, size = 0, [], 0
    for at, text in enumerate(texts):
        text = text.as_py()
        length = len(text or "")
        if run and size + length > SLICE_CHARS:
            yield start, run
            start, run, size = at, [], 0
        run.append(text)
        size += length
    if run:
        yield start, run


COUNTS = "n_a long, n_b long, n_groups long, groups_sha256 string, link_a array<int>, link_b array<int>, link_times array<int>"
NAMES = [column.split()[0] for column in COUNTS.split(", ")]


def _align(texts: list[str | None], left: bytes, right: bytes) -> list[pa.Array]:
    one, other = tokenize(texts, left, right)
    pairs = overlaps(one, other)
    cuts = pairs[pairs["ends"]]
    groups = write_groups(one, other, cuts)
    document = cuts["document"].to_numpy()
    # equal links of one text are counted, so a text has one entry for each pair of ids
    place, known = pd.factorize(one.ids[cuts["token"]].astype(np.int64) << 32 | other.ids[cuts["other"]])
    entries, times = np.unique(document * max(1, len(known)) + place, return_counts=True)
    owner, pair = np.divmod(entries, max(1, len(known)))
    offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [known[pair] >> 32, known[pair] & 0xFFFFFFFF, times]
    return [
        pa.array(one.counts),
        pa.array(other.counts),
        pa.array(np.bincount(document, minlength=len(texts)).astype(np.int64)),
        pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
        *[pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in lists],
    ]


def align(docs: DataFrame, left: bytes, right: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how the tokens of two tokenizers (their files' contents) line up over its text.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups, and
    ``groups_sha256`` is the digest of all groups in order, written as
    ``a1,a2|b1;a3|b2,b3``. ``link_a``, ``link_b`` and ``link_times`` list the
    pairs of ids whose tokens end together and how often each does.

    NULL and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have zero tokens and an empty digest. Rows stay as they are, repeated
    ones and NULL ids too; other columns are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch["text"]):
                ids = batch["id"].slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_align(texts, left, right)], ["id", *NAMES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(aligned, f"id {rows.schema['id'].dataType.simpleString()}, {COUNTS}").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ``a``, ``b`` ends together in all texts: ``times``, and ``best``, the highest of its ``b``.

    The shorter token of such a pair is the end of the longer one. So there are
    at most as many pairs as the vocabularies' tokens have bytes, however large
    the corpus is.
    """
    links = aligned.select(F.explode(F.arrays_zip("link_a", "link_b", "link_times")).alias("link"))
    pairs = links.groupBy(F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b")).agg(F.sum("link.link_times").alias("times"))
    return pairs.withColumn("best", F.max("times").over(Window.partitionBy("b")))


def link_support(aligned: DataFrame) -> DataFrame:
    """Replace the links of :func:`align` by how common their pairs of ids are in all texts.

    ``n_links`` counts a text's links, ``n_best`` those whose pair is the most
    common one of its right id (ties included), and ``count_sum`` adds up the
    counts of their pairs.
    """
    pairs = pair_counts(aligned).toArrow()
    code = pairs["a"].to_numpy().astype(np.int64) << 32 | pairs["b"].to_numpy()
    order = np.argsort(code)
    code, times = code[order], pairs["times"].to_numpy()[order]
    best = times == pairs["best"].to_numpy()[order]

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def support(left: pa.Array, right: pa.Array, repeated: pa.Array) -> pa.Array:
        # one more offset than texts, so sums of a text are differences of running totals
        offsets = left.offsets.to_numpy() - left.offsets[0].as_py()
        at = np.searchsorted(code, left.flatten().to_numpy().astype(np.int64) << 32 | right.flatten().to_numpy())
        found = repeated.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.append(0, np.cumsum(values))[offsets]) for values in (found, found * best[at], found * times[at])]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_links", "n_best", "count_sum"])

    links = ["link_a", "link_b", "link_times"]
    return aligned.withColumn("support", support(*links)).select("*", "support.*").drop("support", *links)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up over all ``documents``.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default the one named by ``TOKENIZER_DIR``.
    """
    place = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    left, right = ((place / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_support(stored(align(read_table(spark, folder, "documents"), left, right)))
