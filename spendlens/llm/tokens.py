"""Byte-level BPE encoding and decoding with the tokenizers library.

Token ids travel as binary columns of little-endian unsigned 32-bit integers:
four bytes a token, hashed, cut and measured by Spark's own functions.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from spendlens.llm.storage import free_name

# Pieces remembered by one Python worker, about 200 bytes each.
REMEMBERED_PIECES = 150_000
# Texts held as Python objects at a time.
TEXTS_AT_ONCE = 256
# How byte-level vocabularies divide a text before merging bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for texts of ASCII characters only, which is much faster.
ASCII_SPLIT = re.compile(
    r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
# Ranges with characters that the library's Unicode tables, being of another
# version, may take for a letter or number where this pattern does not.
_NEWER = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\uab6d\U00010000-\U0001e8ff\U0002b73a-\U0010ffff]"
)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself for visible Latin-1, the rest from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[pair : pair + 2] = [parts[pair] + parts[pair + 1]]
    return parts[0], parts[1]


def tokenizer_definition(path: str) -> str:
    """The tokenizer at ``path`` as JSON text, which is sent to the executors.

    ``path`` is a tokenizers JSON file or a ``.tiktoken`` rank file; ranks
    are turned into the merge list that gives the same ids.
    """
    if not path.endswith(".tiktoken"):
        with open(path, encoding="utf-8") as file:
            return file.read()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    longer = sorted((t for t in ranks if len(t) > 1), key=ranks.get)
    merges = [tuple(spelled[part] for part in _merge_of(token, ranks)) for token in longer]
    tokenizer = Tokenizer(models.BPE(vocab={spelled[t]: rank for t, rank in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


class Pieces(dict):
    """Token ids of text pieces, each worked out when it is first asked for."""

    def __init__(self, model: models.BPE) -> None:
        super().__init__()
        self.model = model
        self.letters = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = self[piece] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return ids


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    Tokens never reach over the pieces of the split pattern, and most pieces
    come again and again.  Tokenizers that divide texts in another way, and
    texts with characters of :data:`_NEWER`, are left to the library as a whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.by_piece = parts["normalizer"] is None and plain.items() <= (parts["pre_tokenizer"] or {}).items()
        self.pieces = Pieces(self.tokenizer.model)

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for text in texts:
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
            ascii_only = text.isascii()
            if self.by_piece and (ascii_only or not _NEWER.search(text)):
                pieces = (ASCII_SPLIT if ascii_only else SPLIT).findall(text)
                encoded.append(b"".join(map(self.pieces.__getitem__, pieces)))
            else:
                encoded.append(array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
        return encoded


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each worker process, kept between tasks."""
    return Encoder(definition)


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id, by the reversed byte table."""
    tokenizer = Tokenizer.from_str(definition)
    byte_of = {letter: b for b, letter in enumerate(byte_characters())}
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    spelled = {i: token for token, i in tokenizer.get_vocab().items()}
    return [
        spelled[i].encode() if i in special else bytes(byte_of[c] for c in spelled.get(i, ""))
        for i in range(max(spelled) + 1)
    ]


def token_starts(text: str, ids: bytes, table: np.ndarray) -> bytes:
    """The character of ``text`` in which each token begins, given the bytes in
    each token id.  Tokens that share one split character have the same start."""
    lengths = table[np.frombuffer(ids, "<u4")]
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[np.cumsum(lengths) - lengths].astype("<u4").tobytes() if len(lengths) else b""


def few_at_a_time(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts of :data:`TEXTS_AT_ONCE` values, so that a worker
    never holds a whole batch as Python objects."""
    for values in batches:
        for start in range(0, len(values), TEXTS_AT_ONCE):
            yield values.slice(start, TEXTS_AT_ONCE)


def ids_of(text: Column, definition: str) -> Column:
    """Token ids of a text column as binary; null is encoded as empty text.

    Special tokens are neither added nor recognised inside texts.
    """

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_at_a_time(batches):
            yield pa.array(encoder(definition).encode([text or "" for text in texts.to_pylist()]), pa.binary())

    return encode(text)


def ids_and_starts_of(text: Column, definition: str) -> Column:
    """The ids of :func:`ids_of` and the character offset of each token in
    ``text``, as a struct of the two binaries ``ids`` and ``starts``."""
    lengths = np.array([len(token) for token in token_bytes(definition)], np.int64)

    @F.arrow_udf(T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("starts", T.BinaryType())]))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in few_at_a_time(batches):
            texts = [text or "" for text in values.to_pylist()]
            ids = encoder(definition).encode(texts)
            starts = [token_starts(*pair, lengths) for pair in zip(texts, ids, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(starts, pa.binary())], ["ids", "starts"])

    return encode(text)


def bytes_of(ids: Column, definition: str) -> Column:
    """The bytes that token ids stand for; null gives no bytes.

    A slice of a document may begin or end inside a character.  The bytes are
    exact all the same; ``make_valid_utf8`` turns them into text with U+FFFD
    for the broken ends.
    """
    # Sent along, as a tokenizer takes each worker much more memory.
    table = token_bytes(definition)

    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in few_at_a_time(batches):
            yield pa.array(
                [b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in encoded.to_pylist()],
                pa.binary(),
            )

    return decode(ids)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_texts(docs: DataFrame, definition: str, text: str = "text", starts: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (and ``starts``) in place of any such columns."""
    if not starts:
        return docs.withColumn("ids", ids_of(F.col(text), definition))
    found = free_name(docs, "found")
    encoded = docs.withColumn(found, ids_and_starts_of(F.col(text), definition))
    return encoded.withColumns({name: F.col(found)[name] for name in ("ids", "starts")}).drop(found)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids``."""
    return encoded.withColumn("decoded", bytes_of(F.col("ids"), definition))
