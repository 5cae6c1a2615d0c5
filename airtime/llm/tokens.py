"""Byte-level BPE encoding and decoding through a SentencePiece model.

The vocabulary is a rank file: one token a line, its bytes in base64 and its rank. It is
written as a SentencePiece BPE model without training: byte b becomes the character
U+0100 + b, a token's score is its negative rank (so the lowest rank merges first), its id
is its rank, and normalisation is the identity. Texts are split into pre-tokens, which are
encoded one by one; decoding looks each id's bytes up and joins them.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from itertools import chain

import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import read, with_result

# How texts are split for these vocabularies. \s is spelled out as Unicode's White_Space, and
# letters come first because most pre-tokens are words.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+"
).replace("SPACE", SPACE)

BYTE_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))
# Pre-tokens remembered between texts of a task: speed only, never the result.
REMEMBERED = 1 << 17


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n % (1 << 64))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model with these tokens as pieces 0, 1, 2, ..."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [
        piece(codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0], -rank, normal)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(piece("<unk>", 0, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    trainer += b"".join(_number(field, -1) for field in (41, 42, 43))  # no begin, end or padding piece
    # No dummy prefix, extra white space kept, white space not escaped.
    normalizer = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


class Encoder:
    """Turns texts into token ids, remembering those of frequent pre-tokens."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        pre_tokens = self.split(text or "")
        new = list({p for p in pre_tokens if p not in self.known})
        mapped = [codecs.charmap_decode(p.encode(), "strict", BYTE_CHARACTERS)[0] for p in new]
        ids = self.pieces.encode(mapped, num_threads=1)
        self.known.update((p, struct.pack(f"<{len(i)}I", *i)) for p, i in zip(new, ids))
        packed = b"".join(map(self.known.__getitem__, pre_tokens))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return packed


def encode(docs: DataFrame, rank_file: str, text: str = "text", out: str = "ids", keep=None) -> DataFrame:
    """Each row's text as token ids in column ``out``, packed as little-endian unsigned
    32-bit integers. A null or empty text has no ids; no token is special."""
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(rank_file)))
    return with_result(docs, text, out, "binary", lambda: Encoder(model.value).encode, keep)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", out: str = "decoded", keep=None) -> DataFrame:
    """The bytes of each row's packed token ids in column ``out``; no ids or null give none."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make():
        of = tokens.value.__getitem__
        return lambda packed: b"".join(map(of, chain.from_iterable(struct.iter_unpack("<I", packed or b""))))

    return with_result(encoded, ids, out, "binary", make, keep)


def rank_file(folder: str | None = None) -> str:
    """The rank file used by the queries, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of tokens, and the SHA-256 of its ids and of the decoded bytes."""
    encoded = encode(read(spark, tables_dir, "documents"), rank_file(), keep=["doc_id"])
    return decode(encoded, rank_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
