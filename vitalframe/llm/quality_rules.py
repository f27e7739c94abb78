"""Quality rules: plain counts, and perplexity bands from a word model with modified Kneser-Ney smoothing.

The model knows how likely a word is after the two words before it, after one, and alone; a character model, learned
from the byte trigrams of all words, spells out those never seen. Its tables grow with the corpus and never leave
Spark: texts are gathered in blocks, n-grams in parts by ranges of their hash. A block sends the sorted hashes of its
distinct n-grams; the parts add them up and answer. From the answers the block works out what it adds to the next lower
order. Only answers are kept between the orders, and texts are gathered anew, since this takes far less disk than
n-grams with all that the lower orders need. Each half of the texts is judged by the model of the other half.

A text is rejected if its words are too surprising where they stand (junk, shuffled words), or too common by their
frequency alone (table rules, a few words over and over). The latter leaves out the words before, as near copies of
other texts are easy to foresee and yet fine. The bands are those of the text's language: beyond the quartiles by a
multiple of their distance, or MARGIN if that is more. Short texts have wider ones, since chance and a single odd
string weigh much in them.

Words are what stands between ASCII white space. Null and empty texts have no words and fail the first rule.
A null language is a language of its own. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.documents import read_documents, slices, stored

LEAST_WORDS = 20
REPEATED_PERCENT = 30
WINDOW = 8               # words; a power of two
ORDER = 3                # words in the longest n-grams
PART_BYTES = 16 << 20    # text for each block of texts and each part of the n-grams
SURPRISING, COMMON = 1.5, 1.0   # quartile distances
MARGIN = 0.2             # nats a word, as all below
FOREIGN = 150.0          # nats that one foreign string, such as a hash of 40 digits, may add to a text
CHANCE = 9.0             # how far one word's frequency strays; a text's mean strays by this over the root of its words
SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\r\v\f"


class TrigramModel(NamedTuple):
    keys: np.ndarray       # sorted trigrams, three bytes in one number
    seen: np.ndarray       # their log-probabilities
    backoff: np.ndarray    # log weight of the bigram model after each pair of bytes
    bigrams: np.ndarray    # log-probability of the second byte after the first

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(grams), -np.log(256))
        place = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        return np.where(self.keys[place] == grams, self.seen[place], self.backoff[grams >> 8] + self.bigrams[grams & 0xFFFF])


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of the words, each between blanks, and the number of trigrams per word."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.int32)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    ends = np.cumsum(sizes + 1)[:-1] - 1
    return np.delete(grams, ends), sizes  # those around the blank between two words belong to neither


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each byte trigram occurs in the words of all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches):
            words, ids, _ = numbered(batch["text"])
            if len(words):
                grams, sizes = word_grams(words.to_pylist())
                pairs = np.sort((grams.astype(np.int64) << 32) | np.repeat(np.bincount(ids), sizes))  # sorts faster than an index of them
                first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                keys, place = np.unique(np.concatenate([keys, pairs[first] >> 32]), return_inverse=True)
                times = np.add.reduceat(pairs & 0xFFFFFFFF, first)
                sums = np.bincount(place, weights=np.concatenate([sums, times]), minlength=len(keys)).astype(np.int64)
        yield pa.record_batch({"gram": pa.array(keys, pa.int64()), "n": pa.array(sums, pa.int64())})

    return docs.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    return _cuts(np.array([np.count_nonzero(counts == k) for k in (1, 2, 3, 4)], dtype=float))


def _cuts(tally: np.ndarray) -> np.ndarray:
    """Discounts of the counts 0, 1, 2 and more by the modified formulas, from how many n-grams have the counts 1 to 4."""
    y = tally[0] / max(tally[0] + 2 * tally[1], 1)
    return np.array([0.0, *(np.clip(k - (k + 1) * y * tally[k] / max(tally[k - 1], 1), 0.1, k - 0.1) for k in (1, 2, 3))])


def smoothed(keys: np.ndarray, counts: np.ndarray) -> TrigramModel:
    """Interpolated model of the sorted trigrams ``keys`` and their counts."""
    def level(context: np.ndarray, counts: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
        """Discounted share of each gram after its context, and the weight left to the lower order."""
        cut = _discounts(counts)[np.minimum(counts, 3).astype(int)]
        total = np.bincount(context, weights=counts, minlength=contexts)
        left = np.bincount(context, weights=cut, minlength=contexts)
        return (counts - cut) / total[context], np.where(total > 0, left / np.maximum(total, 1), 1)

    pairs, continued = np.unique(keys & 0xFFFF, return_counts=True)
    lasts = np.bincount(pairs & 0xFF, minlength=256)
    single = (lasts + 0.5) / (lasts + 0.5).sum()
    own, weight = level(pairs >> 8, continued, 256)
    bigrams = (weight[:, None] * single[None, :]).reshape(-1)
    bigrams[pairs] += own
    own, weight = level(keys >> 8, counts, 1 << 16)
    return TrigramModel(keys, np.log(own + weight[keys >> 8] * bigrams[keys & 0xFFFF]), np.log(weight), np.log(bigrams))


def fit(docs: DataFrame) -> TrigramModel:
    table = count_trigrams(docs).toPandas().sort_values("gram")  # at most 256 cubed rows
    return smoothed(table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def repeated_words(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of WINDOW words that its text has twice or more.

    ``ids`` are the word numbers of several texts in a row, ``ends`` where each one ends.
    """
    if len(ids) < WINDOW:
        return np.zeros(len(ends), dtype=np.int64)
    sizes, hashes = np.diff(ends, prepend=0), _mix(ids.astype(np.uint64), np.uint64(1))
    text = np.repeat(np.arange(len(ends)), sizes)
    for step in (1 << k for k in range(WINDOW.bit_length() - 1)):
        hashes = _mix(hashes[:-step], hashes[step:])
    inside = text[:len(hashes)] == text[WINDOW - 1:]
    # Few texts have two windows of equal hash; only these are looked at word by word.
    bits = np.uint64(len(ends).bit_length())
    found = np.sort((text[:len(hashes)][inside].astype(np.uint64) << (np.uint64(64) - bits)) | (hashes[inside] >> bits))
    some = np.unique((found[1:][found[1:] == found[:-1]] >> (np.uint64(64) - bits)).astype(np.int64))
    total = np.zeros(len(ends), dtype=np.int64)
    if len(some):
        total[some] = _repeated_words(ids[np.isin(text, some)], np.cumsum(sizes[some]))
    return total


def _repeated_words(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows are renumbered by doubling (pairs, pairs of pairs, ...), so equal numbers mean equal words."""
    covered = np.zeros(len(ids) + 1, dtype=np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    names, width = ids.astype(np.int64), 1
    while width < WINDOW and len(names) > width:
        names = np.unique((names[:-width] << 32) | names[width:], return_inverse=True)[1]
        width *= 2
    if width == WINDOW and len(names):
        starts = np.flatnonzero(text[:len(names)] == text[WINDOW - 1:])
        _, place, times = np.unique((text[starts] << 32) | names[starts], return_inverse=True, return_counts=True)
        found = starts[times[place] > 1]
        covered[found] += 1
        np.subtract.at(covered, found + WINDOW, 1) if len(found) else None
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return np.diff(total[ends], prepend=0)


# --- word n-grams -------------------------------------------------------------------------------------------

BLOCK = "home long, texts binary"
ASKED = "part int, block long, keys binary, n binary"
ANSWER = "level int, part int, block long, own binary, n binary, tally array<long>"
BITS = 48   # of the hash of an n-gram; of a billion n-grams, these confuse some two thousand
# Of an n-gram: its count; as a context, how many of the counts after it are 1, 2, and more, and by what these last exceed 3.
STATS = 5


def _mix(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    x = before * np.uint64(0x9E3779B97F4A7C15) + after
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, so that Spark holds and moves little.

    Ascending ones become differences. Bytes of equal weight stand together, without those that are always zero.
    """
    numbers = np.ascontiguousarray(numbers).view(np.uint64)
    ascending = bool(np.all(numbers[1:] >= numbers[:-1]))
    if ascending:
        numbers = np.diff(numbers, prepend=np.uint64(0))
    width = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([ascending, width]) + len(numbers).to_bytes(8) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    width, size = packed[1], int.from_bytes(packed[2:10])
    numbers = np.zeros((size, 8), dtype=np.uint8)
    if width and size:
        planes = np.frombuffer(pa.decompress(packed[10:], size * width, "zstd", asbytes=True), dtype=np.uint8)
        numbers[:, :width] = planes.reshape(width, size).T
    numbers = numbers.reshape(-1).view("<u8")
    return np.cumsum(numbers, dtype=np.uint64) if packed[0] else numbers


def _packed_stats(stats: np.ndarray) -> np.ndarray:
    """The number of rows, one number for each row of small values, as most are, and the other rows in full."""
    columns = stats.shape[1]
    small, codes = stats.max(axis=1, initial=0) < 8, np.zeros(len(stats), dtype=np.int64)
    for k in range(columns):
        codes |= stats[:, k] << 3 * k
    return np.concatenate([[len(stats)], np.where(small, codes, 1 << 3 * columns), stats[~small].reshape(-1)])


def _unpacked_stats(packed: bytes, columns: int = STATS) -> np.ndarray:
    numbers = _unpacked(packed).view(np.int64)
    codes, others = np.split(numbers[1:], [numbers[0]])
    stats = np.stack([(codes >> 3 * k) & 7 for k in range(columns)], axis=1)
    stats[codes == 1 << 3 * columns] = others.reshape(-1, columns)
    return stats


def _columns(order: int) -> int:
    """The longest n-grams are no context of others, so all they have is a count."""
    return 1 if order == ORDER else STATS


def _table(rows: list[dict], columns: str) -> pa.Table:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])
    return pa.Table.from_pylist(rows, schema=schema)


def blocks_of(texts: DataFrame) -> DataFrame:
    """Rows (home, texts): compressed pieces of the block ``home``, as ``_opened`` reads them."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["home"].to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            homes, starts = np.unique(batch["home"].to_numpy(), return_index=True)
            pieces = []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                piece, sink = batch.slice(start, end - start).drop_columns(["home"]), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
                    stream.write(piece)
                pieces.append(sink.getvalue().to_pybytes())
            yield pa.record_batch({"home": pa.array(homes, pa.int64()), "texts": pa.array(pieces, pa.binary())})

    return texts.mapInArrow(packed, BLOCK)


def _opened(rows: pa.Table) -> pa.Table:
    """All texts of a block in a fixed order, whatever order its pieces came in."""
    pieces = sorted(rows["texts"].to_pylist())
    return pa.concat_tables([pa.ipc.open_stream(piece).read_all() for piece in pieces])


def numbered(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the numbers of all words in a row, and where each text ends."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    real = pc.not_equal(pc.binary_length(words), 0)  # blanks around a text leave empty words
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[ends]
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy().astype(np.int64), ends


class Grams(NamedTuple):
    """The distinct n-grams of one order in a block of texts."""
    keys: np.ndarray      # ascending
    counts: np.ndarray
    where: np.ndarray     # a position at which each of them ends
    place: np.ndarray     # the one that ends at each position; -1 where the text has too few words before


def _distinct(hashes: np.ndarray, whole: np.ndarray) -> Grams:
    at = np.flatnonzero(whole)
    order = np.argsort(hashes[at])
    found = hashes[at][order]
    new = np.concatenate([[True], found[1:] != found[:-1]]) if len(found) else np.empty(0, dtype=bool)
    first = np.flatnonzero(new)
    place = np.full(len(hashes), -1, dtype=np.int32)
    place[at[order]] = np.cumsum(new) - 1
    return Grams(found[first], np.diff(first, append=len(found)), at[order[first]], place)


def _single(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, size: int) -> Grams:
    """As ``_distinct`` for single words, from the hash of each word number; start tokens have the hash 0."""
    keys, number = np.unique(np.concatenate([np.zeros(1, np.uint64), hashes]), return_inverse=True)
    place, where = np.full(size, number[0], dtype=np.int32), np.zeros(len(keys), dtype=np.int64)
    place[at] = number[1:][ids]
    where[place] = np.arange(size)
    return Grams(keys, np.bincount(place, minlength=len(keys)), where, place)


def block_grams(words: pa.Array, ids: np.ndarray, ends: np.ndarray, orders: range) -> tuple[dict[int, Grams], np.ndarray]:
    """N-grams of the given orders, and the positions of the words; each text begins with ORDER - 1 start tokens."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at = np.arange(len(ids)) + (ORDER - 1) * (text + 1)
    last = np.zeros(len(ids) + (ORDER - 1) * len(ends), dtype=np.uint64)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    last[at] = hashes[ids]
    starts = np.concatenate([[0], ends[:-1]]) + (ORDER - 1) * np.arange(len(ends))
    levels, whole = {}, np.ones(len(last), dtype=bool)
    for order in range(1, max(orders) + 1):
        if order > 1:
            last = _mix(np.concatenate([last[:1], last[:-1]]), last)
            whole[starts + order - 2] = False
        if order in orders:
            levels[order] = _distinct(last >> np.uint64(64 - BITS), whole) if order > 1 else _single(hashes >> np.uint64(64 - BITS), ids, at, len(last))
    return levels, at


def _parted(keys: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """Each part that has some of the ascending ``keys``, and where these are."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << BITS) // parts)
    ends = [0, *np.searchsorted(keys, edges), len(keys)]
    return [(k, slice(a, b)) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]


def _answered(answers: pa.Table, level: int, column: str, columns: int) -> np.ndarray:
    """What all parts answered about the n-grams of one order, in the order of these."""
    rows = answers.filter(pc.equal(answers["level"], level)).sort_by("part")
    return np.concatenate([_unpacked_stats(x, columns) for x in rows[column].to_pylist()])


def added(upper: Grams, own: np.ndarray, lower: Grams) -> np.ndarray:
    """What a block adds to the stats of its n-grams ``lower`` by those one word longer.

    ``own`` holds the counts of the longer ones that are the block's to add, and 0 for those that another block adds.
    """
    n, where = own[own > 0], upper.where[own > 0]
    before, size = lower.place[where - 1], len(lower.keys)
    columns = [np.bincount(lower.place[where], minlength=size), *(np.bincount(before[n == k], minlength=size) for k in (1, 2)),
               np.bincount(before[n > 2], minlength=size), np.bincount(before[n > 3], weights=n[n > 3] - 3, minlength=size)]
    return np.stack(columns, axis=1).astype(np.int64)


def _tabulated(order: int):
    """Adds up the n-grams of one part and answers the blocks that have them.

    A text is judged by the texts of the other half, so its own words do not make it look likely. In its own half, the
    first block that has an n-gram is told its count, and adds it to the next lower order.
    """
    def tabulate(rows: pa.Table) -> pa.Table:
        asked = [_unpacked(keys) for keys in rows["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        places = np.split(place, np.cumsum([len(x) for x in asked])[:-1])
        blocks, part = rows["block"].to_pylist(), rows["part"][0].as_py()
        stats, told = np.zeros((2, len(keys), _columns(order)), dtype=np.int64), np.zeros((2, len(keys)), dtype=bool)
        for block, at, n in zip(blocks, places, rows["n"].to_pylist()):
            stats[block % 2, at] += _unpacked_stats(n, _columns(order))
        made = []
        for block, at in zip(blocks, places):
            own = np.where(told[block % 2, at], 0, stats[block % 2, at, 0])
            told[block % 2, at] = True
            made.append({"level": order, "part": part, "block": block, "own": _packed(_packed_stats(own[:, None])), "n": _packed(_packed_stats(stats[1 - block % 2, at]))})
        for half, n in enumerate(stats[:, :, 0]):
            tally = [*(np.count_nonzero(n == k) for k in (1, 2, 3, 4)), np.count_nonzero(n > 2), n.sum()]
            made.append({"level": order, "part": half, "tally": list(map(int, tally))})
        return _table(made, ANSWER)

    return tabulate


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within it, Spark removes the shuffle files of each query as soon as the query ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def word_log_probability(levels: dict[int, Grams], at: np.ndarray, stats: dict[int, np.ndarray], tallies: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """Log-probability of each word by each order, from its frequency alone to its place after ORDER - 1 words.

    ``spelled`` is that of its letters, which stands in for words that were never seen.
    """
    chance, by_order = np.exp(spelled), []
    for order, grams in sorted(levels.items()):
        tally = tallies[order - 1]
        cuts, n = _cuts(tally), stats[order][grams.place[at], 0]
        if order > 1:
            ones, twos, more, rest = stats[order - 1][:, 1:].T
            total, context = ones + 2 * twos + 3 * more + rest, levels[order - 1].place[at - 1]
        else:
            (total, ones, twos, more), context = (tally[[k]] for k in (5, 0, 1, 4)), np.zeros(len(at), dtype=int)
        left = np.where(total > 0, (cuts[1] * ones + cuts[2] * twos + cuts[3] * more) / np.maximum(total, 1), 1)
        chance = (n - cuts[np.minimum(n, 3)]) / np.maximum(total, 1)[context] + left[context] * chance
        by_order.append(np.log(np.maximum(chance, 1e-300)))
    return np.stack(by_order)


MEASURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, alone double, log_probability double")


def measured(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Counts of each text, and the mean log-probability of its words, alone and after others (null without words)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # equal texts are in one half, so none is judged by its copies
    block = 2 * F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.lit(parts)) + half
    texts = docs.select(block.alias("home"), "doc_id", "lang", "text")

    def ask(order: int):
        def asked(rows: pa.Table, answers: pa.Table | None) -> pa.Table:
            words, ids, ends = numbered(_opened(rows)["text"])
            if not len(ids):
                return _table([], ASKED)
            levels, _ = block_grams(words, ids, ends, range(order, min(order + 1, ORDER) + 1))
            grams = levels[order]
            n = grams.counts[:, None] if order == ORDER else added(levels[order + 1], _answered(answers, order + 1, "own", 1)[:, 0], grams)
            return _table([{"part": k, "block": rows["home"][0].as_py(), "keys": _packed(grams.keys[to]), "n": _packed(_packed_stats(n[to]))}
                           for k, to in _parted(grams.keys, parts)], ASKED)

        return asked if order < ORDER else lambda rows: asked(rows, None)

    answers: list[DataFrame] = []
    for order in range(ORDER, 0, -1):
        blocks = blocks_of(texts.select("home", "text")).groupBy("home")
        if answers:
            told = answers[-1].where("block is not null").select("block", "level", "part", "own")
            asked = blocks.cogroup(told.groupBy("block")).applyInArrow(ask(order), ASKED)
        else:
            asked = blocks.applyInArrow(ask(order), ASKED)
        answers.append(stored(asked.groupBy("part").applyInArrow(_tabulated(order), ANSWER)))
    answers = reduce(DataFrame.unionByName, answers)
    tallies = np.zeros((2, ORDER, 6))
    sums = [F.sum(F.col("tally")[k]) for k in range(6)]
    for half_, level, *n in answers.where("block is null").groupBy("part", "level").agg(*sums).collect():
        tallies[half_, level - 1] = n
    shared = docs.sparkSession.sparkContext.broadcast((model, tallies))

    def measure(rows: pa.Table, answers: pa.Table) -> pa.Table:
        letters, tallies = shared.value
        half, rows = rows["home"][0].as_py() % 2, _opened(rows)
        texts = rows["text"].to_pylist()
        counts = []
        for text in texts:
            text = text or ""
            raw = text.encode()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            counts.append((len(text) - sum(map(text.count, BLANKS)), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
        words, ids, ends = numbered(rows["text"])
        n_words, means = np.diff(ends, prepend=0), np.full((2, len(texts)), np.nan)
        if len(ids):
            levels, at = block_grams(words, ids, ends, range(1, ORDER + 1))
            stats = {order: _answered(answers, order, "n", _columns(order)) for order in levels}
            grams, sizes = word_grams(words.to_pylist())
            spelled = np.add.reduceat(letters.log_probability(grams), np.cumsum(sizes) - sizes)[ids]
            chance = word_log_probability(levels, at, stats, tallies[1 - half], spelled)
            for mean, by_word in zip(means, (chance[0], chance[-1])):
                sums = np.diff(np.concatenate([[0], np.cumsum(by_word)])[ends], prepend=0)
                mean[n_words > 0] = (sums / np.maximum(n_words, 1))[n_words > 0]
        columns = [rows["doc_id"], rows["lang"], pa.array(n_words), *map(pa.array, zip(*counts)), pa.array(repeated_words(ids, ends)),
                   *(pa.array(mean, from_pandas=True) for mean in means)]
        return pa.table(columns, names=[c.split()[0] for c in MEASURES.split(", ")])

    answers = answers.where("block is not null").select("block", "level", "part", "n")
    return blocks_of(texts).groupBy("home").cogroup(answers.groupBy("block")).applyInArrow(measure, MEASURES)


def judged(docs: DataFrame) -> DataFrame:
    """Each document's counts and perplexities, its bounds, and whether it passes.

    ``most_perplexity`` bounds ``perplexity``; ``least_perplexity`` bounds ``frequency_perplexity``, which goes by single words.
    """
    with shuffles_removed(docs.sparkSession):
        rows = stored(measured(docs, fit(docs)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    def quartiles(column: str) -> Column:
        return F.percentile_approx(column, F.array(F.lit(0.25), F.lit(0.75)))

    def width(q: str, times: float) -> Column:
        return F.greatest(times * (F.col(q)[1] - F.col(q)[0]), F.lit(MARGIN))

    bands = (rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of_lang"))
             .agg(quartiles("log_probability").alias("q"), quartiles("alone").alias("q_alone"))
             .select("of_lang", (F.col("q")[0] - width("q", SURPRISING)).alias("low"), (F.col("q_alone")[1] + width("q_alone", COMMON)).alias("high")))
    words = F.greatest("n_words", F.lit(1))
    low, high = F.col("low") - FOREIGN / words, F.col("high") + CHANCE / F.sqrt(words)
    inside = F.coalesce((F.col("log_probability") >= low) & (F.col("alone") <= high), F.lit(True))
    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & inside).alias("kept"), F.exp(-F.col("log_probability")).alias("perplexity"),
                    F.exp(-high).alias("least_perplexity"), F.exp(-low).alias("most_perplexity"),
                    F.exp(-F.col("alone")).alias("frequency_perplexity")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it passes all rules."""
    return judged(read_documents(spark, tables_dir))
