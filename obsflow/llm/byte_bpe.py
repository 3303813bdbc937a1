"""Byte-level BPE: texts to token ids and back, with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from obsflow.llm.frames import map_text

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_RANKS = 32 << 20
PIECE = 1 << 16

# No piece of the split pattern runs from a visible character into white space, so a text
# may be cut there. A long run of white space is one piece but for its last character.
_CUT = re.compile(r"(?<=\S)(?=\s)")
_LONG_SPACE = re.compile(r"\s{20000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding(hashlib.sha1(ranks).hexdigest(), pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder`` (by default the one $TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def _ranks(path: str) -> bytes:
    if os.path.getsize(path) > MAX_RANKS:
        raise ValueError(f"{path} is larger than {MAX_RANKS} bytes, too large to send to every worker")
    with open(path, "rb") as f:
        return f.read()


def pieces(text: str, size: int = PIECE):
    """The text in parts of about ``size`` characters that encode as they would in the whole."""
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text as unsigned 32-bit integers."""
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 20000 else ():
        # The pattern's look-ahead would exhaust its stack on such a run: it is taken here.
        end = run.end() if run.end() == len(text) else run.end() - 1
        parts += [encoding.encode_ordinary(p) for p in pieces(text[at : run.start()])]
        parts.append(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    parts += [encoding.encode_ordinary(p) for p in pieces(text[at:])]
    return np.concatenate([np.asarray(p, "<u4") for p in parts])


def encode(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``token_ids``: little-endian unsigned 32-bit
    integers, packed. A null or empty text has no tokens. Texts are encoded whole."""
    sent = docs.sparkSession.sparkContext.broadcast(_ranks(ranks))

    def start():
        encoding = _encoding(sent.value)

        def one(value: bytes | None):
            ids = encode_text(encoding, value.decode("utf-8", "replace")) if value else np.zeros(0, "<u4")
            return len(ids), ids.tobytes()
        return one

    return map_text(docs, text, start, {"n_tokens": "bigint", "token_ids": "binary"})


def round_trip(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by the columns of ``encode`` and by ``decoded``, the bytes that the
    ids stand for, in one pass: each task then needs one Python worker with its ranks, where
    ``decode`` after ``encode`` needs two. A null or empty text has no tokens and no bytes."""
    sent = docs.sparkSession.sparkContext.broadcast(_ranks(ranks))

    def start():
        encoding = _encoding(sent.value)

        def one(value: bytes | None):
            if not value:
                return 0, b"", b""
            packed = encode_text(encoding, value.decode("utf-8", "replace")).tobytes()
            return len(packed) // 4, packed, encoding.decode_bytes(np.frombuffer(packed, "<u4").tolist())
        return one

    return map_text(docs, text, start, {"n_tokens": "bigint", "token_ids": "binary", "decoded": "binary"})


def decode(encoded: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that packed token ids stand for; null ids give no bytes.

    Bytes, not text: ids cut out of the middle of a document may end inside a character.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(_ranks(ranks))
    names = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        import pyarrow as pa

        encoding = _encoding(sent.value)
        for batch in batches:
            packed = batch.column(names.index(ids)).to_pylist()
            out = [encoding.decode_bytes(np.frombuffer(p, "<u4").tolist()) if p else b"" for p in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*names, "decoded"])

    source = encoded.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{schema}, decoded binary")
