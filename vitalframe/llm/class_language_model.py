"""Scoring texts with a class-based bigram model.

Words are clustered by exchange: a word moves to the class that raises the likelihood of the class bigrams most.
The most frequent words are placed first, in sweeps over all of them until none moves. Every other word of the
training texts then makes its move against the classes found, by how often it stands next to each of them. The
probability of a word is that of its class after the previous word's class, times the word's share of its class.

Counts cover all training texts. The table of words, with their counts and classes, grows with the corpus and never
leaves Spark: documents are coded in blocks of bounded size with a vocabulary of their own, and each block is met only
by its own words. What reaches the driver is bounded by the number of first words and of classes.

Words are what stands between ASCII white space, with A-Z lower-cased; each text ends with an end token. Unseen
words share one token, whose probability is the corpus' share of words seen once (half a word at least). Null and
empty texts consist of the end token; with no training text every token is unseen and all scores are 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.documents import fold_bucket, id_and_text, read_documents, slices, stored

FIRST = 1024         # most frequent words, whose classes all others are placed by
CLASSES = 32
SWEEPS = 12
PRIOR = 20.0         # weight of the classes' overall shares in each row of transitions
BLOCK_BYTES = 24 << 20
END = "\n"           # no word contains white space


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


# --- coding in blocks ---------------------------------------------------------------------------------------

CODED = "block long, doc_id long, train boolean, ids array<int>, word string, id int, n long"


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds for each block: documents with their word ids, and the words with their training counts."""
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("train", pa.bool_()), ("ids", pa.list_(pa.int32())),
                        ("word", pa.string()), ("id", pa.int32()), ("n", pa.int64())])
    block = TaskContext.get().partitionId() << 32

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def closed() -> pa.RecordBatch:
        size = len(vocabulary)
        return rows(size, block=pa.array(np.full(size, block)), id=pa.array(np.arange(size, dtype=np.int32)),
                    word=pa.array([END, *(w.decode() for w in list(vocabulary)[1:])]),
                    n=pa.array(counts[:size]))

    def opened() -> tuple[defaultdict, np.ndarray, int]:
        fresh: defaultdict = defaultdict()
        fresh.default_factory = fresh.__len__
        fresh[END]  # the end token has id 0
        return fresh, np.zeros(1, dtype=np.int64), 0

    vocabulary, counts, held = opened()
    for batch in slices(batches):
        coded = [np.array([*map(vocabulary.__getitem__, words_of(t)), 0], dtype=np.int32) for t in batch["text"].to_pylist()]
        train = batch["train"].to_pylist()
        counts = np.concatenate([counts, np.zeros(len(vocabulary) - len(counts), dtype=np.int64)])
        learned = [ids for ids, learn in zip(coded, train) if learn]
        if learned:
            counts += np.bincount(np.concatenate(learned), minlength=len(counts))
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        yield rows(len(coded), block=pa.array(np.full(len(coded), block)), doc_id=batch["doc_id"], train=batch["train"],
                   ids=pa.ListArray.from_arrays(ends, np.concatenate(coded)))
        held += batch.nbytes
        if held >= BLOCK_BYTES:
            yield closed()
            block += 1
            vocabulary, counts, held = opened()
    if held:
        yield closed()


# --- classes ------------------------------------------------------------------------------------------------

def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word, from a matrix of bigram counts (word x next word), words by falling frequency."""
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(bigrams)
    place = np.arange(size) % classes
    member = np.eye(classes)[place]
    after, before = bigrams @ member, bigrams.T @ member       # word -> counts of the next, the previous class
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            old, own = place[w], bigrams[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns, diagonal = table.sum(axis=1), table.sum(axis=0), np.diag(table)
            gain = (f(table + right) - f(table)).sum(axis=1) + (f(table + left[:, None]) - f(table)).sum(axis=0)
            gain += f(diagonal + right + left + own) + f(diagonal) - f(diagonal + right) - f(diagonal + left)
            gain -= f(rows + right.sum() + own) - f(rows) + f(columns + left.sum() + own) - f(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                place[w] = new
                for counts, to in ((after, bigrams[:, w]), (before, bigrams[w])):
                    counts[:, old] -= to
                    counts[:, new] += to
        if not moved:
            break
    return place


def _summed(docs: DataFrame, keys_of) -> dict[int, int]:
    """Sum over all texts of how often each key occurs; ``keys_of`` maps a text's words to an array of keys."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches):
            found, n = np.unique(np.concatenate([keys_of(words_of(t)) for t in batch["text"].to_pylist()]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            sums = np.bincount(place, weights=np.concatenate([sums, n]), minlength=len(keys)).astype(np.int64)
        yield pa.record_batch({"key": pa.array(keys, pa.int64()), "n": pa.array(sums, pa.int64())})

    table = docs.select("text").mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(table["key"], table["n"]))


def first_classes(train: DataFrame, top: list[bytes], classes: int) -> tuple[dict[bytes, int], np.ndarray]:
    """Classes of the words in ``top``, the most frequent ones, and how often each class follows each.

    The last two rows and columns are the end token and all other words.
    """
    place = {word: k for k, word in enumerate(top)}
    size = len(top) + 2

    def pairs(found: list[bytes]) -> np.ndarray:
        ids = np.array([size - 2, *(place.get(w, size - 1) for w in found), size - 2], dtype=np.int64)
        return ids[:-1] * size + ids[1:]

    bigrams = np.zeros(size * size)
    for key, n in _summed(train, pairs).items():  # at most ``size`` squared
        bigrams[key] = n
    bigrams = bigrams.reshape(size, size)
    kinds = exchange(bigrams[:-2, :-2], classes)
    member = np.eye(classes + 2)[[*kinds, classes, classes + 1]]
    return dict(zip(top, map(int, kinds))), member.T @ bigrams @ member


def neighbours(train: DataFrame, known: dict[bytes, int], classes: int) -> DataFrame:
    """Rows (word, side, n): how often a word without a class stands after (side < classes + 2) or before each class."""
    kinds = classes + 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_BYTES):
            numbers: defaultdict = defaultdict()
            numbers.default_factory = numbers.__len__
            for word in known:
                numbers[word]
            numbers[END.encode()]
            kind_of = np.array([*known.values(), classes], dtype=np.int64)
            ids = [numbers[END.encode()]]
            for text in batch["text"].to_pylist():
                ids += map(numbers.__getitem__, words_of(text))
                ids.append(len(known))
            ids = np.array(ids, dtype=np.int64)
            kind = np.concatenate([kind_of, np.full(len(numbers) - len(kind_of), classes + 1)])[ids]
            new = np.flatnonzero(kind == classes + 1)
            keys, n = np.unique(np.concatenate([ids[new] * 2 * kinds + kind[new - 1], (ids[new] * 2 + 1) * kinds + kind[new + 1]]),
                                return_counts=True)
            words = pa.array([w.decode() for w in numbers])
            yield pa.record_batch({"word": words.take(pa.array(keys // (2 * kinds))), "side": pa.array(keys % (2 * kinds), pa.int32()),
                                   "n": pa.array(n, pa.int64())})

    return train.select("text").mapInArrow(counted, "word string, side int, n long")


def placed(beside: DataFrame, table: np.ndarray) -> DataFrame:
    """Rows (word, n, kind): a word's count, and the class that makes its neighbours likeliest.

    ``table`` holds how often each class follows each.
    """
    kinds = len(table)
    shares = np.outer(table.sum(axis=1), table.sum(axis=0)) / max(table.sum(), 1) ** 2
    smooth = table + PRIOR * kinds * shares + 1e-9
    # A bigram is as likely as the word's class after the previous one, the word's share of its class, and the next class.
    after = np.log(smooth / smooth.sum(axis=0))
    before = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T
    gains = np.concatenate([after, before])[:, :kinds - 2]

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(gains)))
            row = np.repeat(np.arange(batch.num_rows), batch["sides"].value_lengths().to_numpy())
            sides = batch["sides"].flatten()
            counts[row, sides.field("side").to_numpy()] = sides.field("n").to_numpy()
            yield pa.record_batch({"word": batch["word"], "n": pa.array(counts[:, :kinds].sum(axis=1).astype(np.int64)),
                                   "kind": pa.array((counts @ gains).argmax(axis=1), pa.int32())})

    # A word has few different sides, so its list is short however often it occurs.
    summed = beside.repartition("word").groupBy("word", "side").agg(F.sum("n").alias("n"))
    return (summed.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("sides"))
            .mapInArrow(chosen, "word string, n long, kind int"))


def word_classes(train: DataFrame, words: DataFrame, first: int = FIRST, classes: int = CLASSES) -> DataFrame:
    """Count ``n`` and class ``kind`` of each word in the texts to learn from. The end token has a class of its own, the last.

    ``words``: the words with their counts, the end token included.
    """
    words = words.where("n > 0")
    top = words.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(first).collect()
    known, table = first_classes(train, [r.word.encode() for r in top], classes)
    ends = words.where(F.col("word") == END).select("word", "n", F.lit(classes).alias("kind"))
    given = [(r.word, r.n, known[r.word.encode()]) for r in top]
    given = train.sparkSession.createDataFrame(given, "word string, n long, kind int")
    return given.union(ends).union(placed(neighbours(train, known, classes), table))


# --- scores -------------------------------------------------------------------------------------------------

class Model(NamedTuple):
    sizes: np.ndarray         # tokens of each class; the end token's class is the last but one, unseen words' the last
    unseen: float             # probability of an unseen word
    tokens: int
    distinct: int


PATHS = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, emission double, path binary"
SCORES = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def summary(classed: DataFrame, classes: int = CLASSES) -> Model:
    rows = (classed.groupBy("kind")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once")).collect())
    sizes = np.zeros(classes + 2)
    for r in rows:
        sizes[r.kind] = r.n
    tokens, once = int(sizes.sum()), sum(r.once for r in rows)
    return Model(sizes, min(max(once, 0.5) / (tokens + 1), 0.5), tokens, sum(r.words for r in rows))


def class_paths(coded: DataFrame, classed: DataFrame, model: Model) -> DataFrame:
    """Each text's path through the classes, one byte a token, and what its scores owe to single words."""
    def walked(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        ids = vocabulary["id"].to_numpy()
        count, kind = np.zeros(len(ids)), np.zeros(len(ids), dtype=np.uint8)
        count[ids], kind[ids] = vocabulary["n"].to_numpy(), vocabulary["kind"].to_numpy()
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        share = np.maximum(count, 1) / np.maximum(model.sizes[kind], 1)
        emission = np.log10(np.where(count > 0, share * (1 - model.unseen), model.unseen))
        rows = []
        for row in texts["ids"]:
            found = row.values.to_numpy()
            rows.append((len(found), int((count[found] > 0).sum()), base[found].sum(), emission[found].sum(), kind[found].tobytes()))
        columns = zip(*rows) if rows else [()] * 5
        schema = pa.schema([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                            ("emission", pa.float64()), ("path", pa.binary())])
        return pa.table({"doc_id": texts["doc_id"], "train": texts["train"],
                         **{f.name: pa.array(c, f.type) for f, c in zip(schema, columns)}})

    texts = coded.where("word is null").select(F.col("block").alias("home"), "doc_id", "train", "ids")
    local = coded.where("word is not null").select("block", "id", "word")
    known = local.join(classed, "word", "left").select("block", "id", F.coalesce("n", F.lit(0)).alias("n"),
                                                       F.coalesce("kind", F.lit(len(model.sizes) - 1)).alias("kind"))
    return texts.groupBy("home").cogroup(known.groupBy("block")).applyInArrow(walked, PATHS)


def _steps(batch: pa.RecordBatch, kinds: int) -> np.ndarray:
    """Number of each step from class to class. Every text ends with the end token, after which the next one starts."""
    path = np.frombuffer(b"".join(batch["path"].to_pylist()), dtype=np.uint8).astype(np.int64)
    return np.concatenate([[kinds - 2], path[:-1]]) * kinds + path


def transitions(paths: DataFrame, model: Model) -> np.ndarray:
    """log10 of the probability of each class after each, from the paths of the texts to learn from."""
    kinds = len(model.sizes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(kinds ** 2, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                sums += np.bincount(_steps(batch, kinds), minlength=len(sums))
        yield pa.record_batch({"step": pa.array(np.arange(len(sums))), "n": pa.array(sums)})

    counts = np.zeros(kinds ** 2)
    found = paths.where("train").select("path").mapInArrow(counted, "step long, n long")
    for r in found.groupBy("step").agg(F.sum("n").alias("n")).collect():
        counts[r.step] = r.n
    counts = counts.reshape(kinds, kinds)
    shares = model.sizes / max(model.tokens, 1)
    rows = (counts + PRIOR * shares) / (counts.sum(axis=1, keepdims=True) + PRIOR)  # unseen words are followed by the overall shares
    rows[:, -1] = 1     # an unseen word's probability holds already that it is unseen
    return np.log10(np.where(rows > 0, rows, 1))


def scores(docs: DataFrame) -> tuple[DataFrame, Model, np.ndarray]:
    """Scores of all ``docs`` (doc_id, text, train) by a model learned from those marked ``train``, and that model."""
    coded = stored(docs.select("doc_id", "text", "train").mapInArrow(_code_blocks, CODED))
    words = coded.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    classed = stored(word_classes(docs.where("train"), words, FIRST))
    model = summary(classed)
    paths = stored(class_paths(coded, classed, model))
    steps = transitions(paths, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                starts = np.cumsum([0, *batch["n_tokens"].to_pylist()])[:-1]
                path = np.add.reduceat(steps.ravel()[_steps(batch, len(steps))], starts)
                score = batch["emission"].to_numpy() + path if model.tokens else np.zeros(batch.num_rows)
                yield pa.record_batch([*(batch[c] for c in ("doc_id", "train", "n_tokens", "n_known", "base_score")), pa.array(score)],
                                      names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    return paths.mapInArrow(scored, SCORES), model, steps


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under the class model and under plain word counts, and its perplexity.

    One fold of five is held out of training.
    """
    docs = id_and_text(read_documents(spark, tables_dir)).withColumn("train", fold_bucket(F.col("doc_id")) != 1)
    scored, model, _ = scores(docs)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"))
