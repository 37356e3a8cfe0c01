"""Token ids of documents in ORC files.

The files hold one row a document, in ascending order of document id: the id, its place and its token ids.
ORC stores the integers run-length encoded in stripes that can be read in parallel, with an index
every few thousand rows and Bloom filters on document ids, so a reader that wants certain
documents skips all other stripes.  Each row also has its place in the file, which tells rows that share
an id apart.
"""

from __future__ import annotations

import re
import zlib
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablestats.llm.rows import short_batches
from tablestats.sources.workspace import saved_table

_LETTERS = re.compile("( ?)[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The character that stands for each byte in a byte-level model: itself if it can be seen, else the next one from U+0100 on.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = sorted({*range(256)} - _SEEN)
BYTE_CHARACTERS = "".join(chr(b if b in _SEEN else 256 + _HIDDEN.index(b)) for b in range(256))

#: What a byte of UTF-8 is.  Solid ones surely begin a character other than white space; of the unsure ones nothing is known.
UNSURE, SOLID, LETTER, SIGN, QUOTE, WHITE, SPACE = range(7)


def _byte_kinds() -> bytes:
    kinds = np.full(256, UNSURE, np.uint8)
    kinds[33:127], kinds[9:14], kinds[32], kinds[39] = SIGN, WHITE, SPACE, QUOTE
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    kinds[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = SOLID
    return kinds.tobytes()


def _always_cut() -> bytes:
    """For each pair of kinds, as ``8 * first + second``, 1 if there is always a cut between the two."""
    cut = np.zeros((32, 8), bool)
    cut[LETTER, SIGN:], cut[SIGN, LETTER], cut[SOLID:WHITE, SPACE] = True, True, True
    return cut.tobytes()


_KINDS, _ALWAYS_CUT = _byte_kinds(), _always_cut()
_IS_SOLID = np.isin(np.arange(8), (SOLID, LETTER, SIGN, QUOTE))


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer that never merges letters with other characters, but for a space before them.

    The ids of a text are then those of its words in a row.  Each word is encoded once and then looked up.
    """

    def __init__(self, path: str, most_words: int = 700_000):
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int64)
        self.lengths, self.uses, self.used = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int64), 0

    def forget(self) -> None:
        """Keep the more used half of the words that fit, so that new ones find room and frequent ones aren't encoded again."""
        kept = np.sort(np.argsort(-self.uses[: len(self.number)], kind="stable")[: self.most_words // 2])
        words = np.array(list(self.number), object)[kept]
        ids, lengths, uses = self.joined(kept), self.lengths[kept], self.uses[kept] // 2
        self.clear()
        self.store(words.tolist(), ids, lengths)
        self.uses[: len(uses)] = uses

    def learn(self, words: list[str]) -> list[int]:
        """Encode words not seen before and return their numbers.  Those of letters only need no rules for cutting and go to the model itself."""
        letters = [w for w in words if _LETTERS.fullmatch(w)]
        others = [w for w in words if not _LETTERS.fullmatch(w)]
        tokenize = self.tokenizer.model.tokenize
        ids, ends = [], []
        for word in letters:
            ids += [t.id for t in tokenize(charmap_decode(self.model_form(word).encode(), "strict", BYTE_CHARACTERS)[0])]
            ends.append(len(ids))
        for found in self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else ():
            ids += found.ids
            ends.append(len(ids))
        self.store(letters + others, np.array(ids, np.int32), np.diff(np.array(ends, np.int64), prepend=0))
        return [self.number[w] for w in words]

    @staticmethod
    def model_form(word: str) -> str:
        """A word of letters as the tokenizer hands it to its model."""
        return word

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of known words, given by number, in a row."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def store(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, end = len(self.number), self.used + len(ids)
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(words) > len(self.starts):
            self.starts, self.lengths, self.uses = (np.concatenate([a, np.zeros_like(a)]) for a in (self.starts, self.lengths, self.uses))
        self.ids[self.used : end] = ids
        self.starts[first : first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(words)] = lengths
        self.number.update(zip(words, range(first, first + len(words))))
        self.used = end

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and how many each text has."""
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.number) > self.most_words:
            self.forget()
        words, ends = self.words(texts)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter((self.number.get(w, -1) for w in distinct), np.int64, len(distinct))
        unseen = np.flatnonzero(numbers < 0)
        numbers[unseen] = self.learn([distinct[i] for i in unseen])
        self.uses[numbers] += 1
        numbers = numbers[np.delete(found.indices.to_numpy(), ends)]
        ends = np.concatenate(([0], np.cumsum(self.lengths[numbers])))[ends - np.arange(len(ends))]
        return np.insert(self.joined(numbers), ends, end_id), np.diff(ends, prepend=0) + 1

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, with one more after each text, and the places of these.

        Texts are cut between letters and other ASCII characters and before spaces, wherever the tokenizer cuts too and what is on
        either side does not matter to the other.  That is not so after an apostrophe, as in "it's", or inside several white spaces.
        """
        closed = pa.array([t + "\0" for t in texts], pa.large_string())
        data = np.frombuffer(closed.buffers()[2], np.uint8)
        starts = np.frombuffer(closed.buffers()[1], np.int64)[: len(texts) + 1]
        data = data[: starts[-1]]
        raw = data.tobytes()
        kinds = np.frombuffer(bytearray(raw.translate(_KINDS)), np.uint8)
        accented = np.flatnonzero(data == 0xC3)  # À to ÿ, which are letters but for two signs
        accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
        kinds[accented] = kinds[accented + 1] = LETTER
        pairs = kinds.copy()
        pairs[1:] |= kinds[:-1] << 3
        cut = np.frombuffer(bytearray(pairs.tobytes().translate(_ALWAYS_CUT)), bool)
        spaces = np.flatnonzero((kinds == SPACE) & ~cut)
        cut[spaces] = _IS_SOLID[kinds[spaces + 1]]
        after_line = np.flatnonzero(pairs == 8 * WHITE + LETTER)
        cut[after_line] = _IS_SOLID[kinds[after_line - 2]]
        for token in self.added:  # the tokenizer looks for these first
            if token in raw:
                for m in re.finditer(rb"\s*" + re.escape(token), raw):
                    cut[m.start() + 1 : m.end()] = False
        cut[starts[:-1]] = cut[starts[1:] - 1] = True
        places = np.append(np.flatnonzero(cut), len(data))
        words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(self.folded(data, kinds)))
        return words, np.searchsorted(places, starts[1:] - 1)

    @staticmethod
    def folded(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The texts' bytes, of which ``kinds`` are known, with those made equal that the tokenizer doesn't tell apart."""
        return data


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder a worker process, which keeps the words of earlier tasks."""
    return WordEncoder(path)


def token_ids(text: Column, tokenizer: str, end_id: int = 0) -> Column:
    """The ids of the whole text, then ``end_id``.  A NULL text counts as empty.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for at in range(0, len(texts), 500):
                ids, counts = encoder(tokenizer).encode([t or "" for t in texts[at : at + 500].to_pylist()], end_id)
                parts.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Write ``key, place, ids`` of every document to ORC files under ``path``, in ascending order of key.

    ``path`` must not exist.  File names sort like the keys in them.  Rows with equal keys are all
    written, side by side; rows with a NULL key come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = short_batches(docs).select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).repartitionByRange(parts, "key").sortWithinPartitions("key", F.crc32("text"))
    ordered.select("key", F.monotonically_increasing_id().alias("place"), token_ids(F.col("text"), tokenizer, end_id).alias("ids")).write.option("orc.bloom.filter.columns", "key").option(
        "orc.bloom.filter.fpp", "0.01").option("orc.row.index.stride", "5000").option("orc.compress", "ZSTD").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key, place, ids, file`` of token files; filters on ``key`` skip stripes."""
    return spark.read.orc(path).select("key", "place", "ids", F.col("_metadata.file_name").alias("file"))


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(lists: pa.Array) -> pa.Array:
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)


def token_positions(tokens: DataFrame) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of what ``read_token_files`` gives.

    ``start`` is the number of ids in all documents before this one.  It is summed inside each
    file, on top of the totals of earlier files, of which there is one number a file.
    """
    known = saved_table(tokens.select("key", "place", "file", F.size("ids").cast("bigint").alias("n_tokens"), ids_checksum(F.col("ids")).alias("ids_crc32")), "token-sizes")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = known.groupBy("file").agg(F.sum("n_tokens").alias("total")).select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return known.join(files, "file").select("key", start.alias("start"), "n_tokens", "ids_crc32")
