"""Token ids of documents as Parquet list columns that allow selective reads."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import map_batches, stored, type_of
from strata.llm.words import Words, text_blocks
from strata.workspace import run_folder

#: Bytes of text that are encoded together, and pieces of words that go to the tokenizer as one text.
BLOCK_BYTES, PIECES_AT_A_TIME = 1 << 20, 1_000
#: Encoded pieces that a task remembers before it starts anew.
REMEMBERED = 300_000

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[list(string.ascii_letters.encode())] = _LETTER
# But the apostrophe, which contractions have.
_KINDS[list(string.punctuation.replace("'", "").encode())] = _MARK


def kinds_of(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Kind of each byte of UTF-8 text, from those of single bytes and of the letters from U+00C0 to U+00FF."""
    found = kinds[data]
    # Those letters are a byte C3 and another; 97 and B7 make signs.
    second = np.zeros(len(data), bool)
    second[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    found[second] = _LETTER
    found[:-1][second[1:]] = _LETTER
    return found


class PieceEncoder:
    """Encodes texts with the tokenizer file at ``path``, each different piece once.

    Pieces are words or, where the tokenizer lower-cases and takes punctuation off letters, runs of
    letters and of marks within them. They are told apart by hashes, so only new ones become
    Python texts, and most of those go straight to the tokenizer's model.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.final = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.apart = bool(suffix and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer) and self._taken_apart("Word.,") == ["word", ".,"]
        # The model may know letters beyond ASCII by other signs, one for each of their bytes.
        letters = [x for x in map(chr, range(0xC0, 0x100)) if x.isalpha() and x.islower()] if self.apart else []
        self.signs = {x: "".join(self._taken_apart(x)) for x in letters}
        # Tokens that stand for themselves in a text, such as an end mark, must stay in one piece.
        self.kinds = _KINDS.copy()
        self.kinds[[x for token in self.tokenizer.get_added_tokens_decoder().values() for x in token.content.encode() if _KINDS[x] == _MARK]] = _OTHER
        self.known: dict[int, bytes] = {}

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Bytes at which letters end and marks begin, or the other way round."""
        cut = np.zeros(len(data), bool)
        if self.apart:
            kinds = kinds_of(data, self.kinds)
            cut[1:] = ((kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)) | ((kinds[:-1] == _MARK) & (kinds[1:] == _LETTER))
        return cut

    def _taken_apart(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _plain_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of letters alone or marks alone."""
        text = " ".join(pieces).lower()
        for letter, sign in self.signs.items():
            text = text.replace(letter, sign)
        pieces = text.split(" ")
        texts = [" ".join(pieces[i : i + PIECES_AT_A_TIME]) for i in range(0, len(pieces), PIECES_AT_A_TIME)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.plain.encode_batch_fast(texts, add_special_tokens=False)])
        ends = [0, *(4 * (np.flatnonzero(self.final[ids]) + 1)).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _learn(self, words: Words, hashes: list[int], places: np.ndarray) -> None:
        """Encode the pieces at ``places`` of ``words``."""
        data = words.data.tobytes()
        pieces = [data[a:b] for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist(), strict=True)]
        ends = np.cumsum([len(piece) for piece in pieces])
        others = np.concatenate([[0], np.cumsum(kinds_of(np.frombuffer(b"".join(pieces), np.uint8), self.kinds) == _OTHER)])
        plain = (np.diff(others[ends], prepend=0) == 0) & self.apart
        pieces = [piece.decode() for piece in pieces]
        simple = list(compress(pieces, plain))
        whole = self.tokenizer.encode_batch_fast(list(compress(pieces, ~plain)), add_special_tokens=False)
        self.known.update(zip(compress(hashes, plain), self._plain_ids(simple) if simple else [], strict=True))
        self.known.update(zip(compress(hashes, ~plain), (np.array(x.ids, np.uint32).tobytes() for x in whole), strict=True))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Rows of ``texts``, where each one's ids begin and end, and the ids, with ``end_id`` after each text."""
        for rows, words in text_blocks(texts, fold_case=True, block_bytes=BLOCK_BYTES, cuts_of=self._cuts):
            hashes, places, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            keys = hashes.tolist()
            if len(self.known) + len(keys) > REMEMBERED:
                # What the block at hand needs stays.
                self.known = {key: self.known[key] for key in keys if key in self.known}
            new = [i for i, key in enumerate(keys) if key not in self.known]
            if new:
                self._learn(words, [keys[i] for i in new], places[new])
            found = [self.known[key] for key in keys]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            ids = np.frombuffer(b"".join(found), np.int32)
            lengths = sizes[which]
            before = np.concatenate([[0], np.cumsum(lengths)])
            source = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], lengths)
            source += np.arange(before[-1])
            # Each text's ids are followed by one more.
            result = np.insert(ids[source], before[words.bounds[1:]], end_id)
            bounds = before[words.bounds] + np.arange(len(words.bounds))
            yield rows, bounds, result

    def forget(self) -> None:
        """Let go of all pieces, but keep the tokenizer."""
        self.known = {}


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """The encoder that a Python worker uses for all its tasks."""
    return PieceEncoder(path)


def encode(docs: DataFrame, tokenizer: str, end_id: int, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``metadata`` columns and ``tokens``: the ids of ``text`` and ``end_id``.

    For tokenizers that drop white space and never join what it separates. NULL and empty texts
    have ``end_id`` alone.
    """

    def step(batch):
        for rows, bounds, ids in _encoder(tokenizer).encode(batch.column("text"), end_id):
            yield {name: batch.column(name)[rows] for name in ("doc_id", *metadata)} | {
                "tokens": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            }

    kept = "".join(f"`{name}` {type_of(docs, name)}, " for name in ("doc_id", *metadata))
    return map_batches(docs.select("doc_id", "text", *metadata), step, f"{kept}tokens array<int>", lambda: _encoder(tokenizer).forget())


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    metadata: tuple[str, ...] = (),
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Write the token ids of ``docs`` in ascending ``doc_id`` order (NULL first).

    Ids are dictionary-encoded, or with ``encoding="delta"`` bit-packed as differences. Row
    groups and pages have the given sizes, and their indexes hold the smallest and largest
    ``doc_id``, so a reader that filters on it skips the pages of other documents, and one
    that selects only metadata reads no ids.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding must be dictionary or delta")
    ordered = docs.select("doc_id", "text", *metadata).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        encode(ordered, tokenizer, end_id, metadata)
        .write.option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers).

    Rows with equal ``doc_id`` keep the order they have in the files.
    """
    files = spark.read.parquet(path).select(
        "doc_id", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place")
    )

    def step(batch):
        tokens = batch.column("tokens")
        ids = tokens.flatten().to_numpy().view(np.uint8)
        bounds = np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])
        yield {name: batch.column(name) for name in ("doc_id", "file", "place")} | {
            "n_tokens": np.diff(bounds),
            "ids_crc32": [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
        }

    schema = f"doc_id {type_of(files, 'doc_id')}, file string, place bigint, n_tokens bigint, ids_crc32 bigint"
    # Stored, since both the totals and the result need these rows, and the ids are large.
    rows = stored(map_batches(files, step, schema), "token-index")
    # One row per file, so that their running total is a small window.
    totals = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return rows.join(offsets, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word-level token ids of all documents and index what the files hold."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer, end_id=1)
    return read_token_index(spark, path)
