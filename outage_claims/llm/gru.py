"""Scoring texts with a gated recurrent language model.

The model reads a text word by word (A-Z lower-cased, words split at ASCII
white space, then one end token) and gives the log-likelihood of the whole
text.  Its output is factored into classes: a softmax over classes, then the
word within its class.  The ``FREQUENT`` most common words share classes of
``CLASS_WORDS`` words with a softmax of their own.  All other words fall into
``RARE_CLASSES`` classes by their last letters; within these a word's chance is
its share of the class in the training texts, and what Good and Turing's
estimate leaves goes to words never seen.

Word counts and the network both learn from all training texts of the corpus.
Texts are dealt into blocks that number their own words; each block is joined
once with the counts of its words, which turns texts into symbols.  The network
begins as a model of the symbols' frequencies and is fitted by truncated
back-propagation: the texts are dealt into rounds of growing size, every task of
a round goes on from the same weights with texts of its own, and the mean of the
tasks' weights, each counted by its tokens, begins the next round.  How many
tasks share a round follows from the corpus alone, not from the cluster.  For
scoring, the state is carried along from window to window, so a text of any
length is scored whole.

Null counts as the empty text, which is one end token; repeated rows are scored
alike; of equally frequent words the first in byte order counts as more common;
columns other than the id and the text are left out, whatever their names; without any training text all words are unknown and the network keeps its
initial weights.  An empty table gives an empty result.
"""

from __future__ import annotations

import binascii
import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.session import new_work_dir

HIDDEN = 24
CLASS_WORDS = 32
FREQUENT = 32 * CLASS_WORDS
RARE_CLASSES = 64
STEPS = 16
# Where the rounds of training end, in 64ths of the texts; the first ones bring the tasks' weights close together.
ROUNDS = (4, 16, 64)
# Tokens that a training task learns from in a round, and those it holds at a time.
TASK_TOKENS = 1_000_000
HELD_TOKENS = 4_000_000
SLICES = 16
# Texts that are scored side by side.
LANES = 513
BLOCK_BYTES = 20 << 20
END = b""  # no word is empty

_SYMBOLS = FREQUENT + RARE_CLASSES
_CLASSES = _SYMBOLS // CLASS_WORDS


def rare_class(word: bytes) -> int:
    return binascii.crc32(word[-3:]) % RARE_CLASSES


@dataclass
class Vocabulary:
    """Numbers of the common words, and per rare class the tokens, and those of them seen once, in training."""

    common: dict[bytes, int]
    tokens: np.ndarray
    once: np.ndarray

    def log_shares(self, counts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log of each rare token's chance within its class (0 for common words)."""
        rare = symbols >= FREQUENT
        out = np.zeros(len(symbols))
        which = symbols[rare] - FREQUENT
        unseen = (self.once[which] + 1) / (self.tokens[which] + 2)
        seen = (1 - unseen) * counts[rare] / np.maximum(self.tokens[which], 1)
        out[rare] = np.log(np.where(counts[rare] > 0, seen, unseen))
        return out


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log of each column's chance at row ``at``, and all chances; ``x`` is overwritten.

    States lie between -1 and 1, so the sums stay small enough without a shift.
    """
    found = x[at, np.arange(len(at))]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    x *= 1 / total
    return found - np.log(total), x


class GatedNetwork:
    """A gated recurrent unit with a class-factored softmax, in numpy.

    States are given and returned as rows, but lie in memory by columns: every
    operation then runs along many texts instead of a few hidden units.
    ``frequency``, how often each symbol occurs, sets the output biases, so that
    the network begins as a model of word counts.
    """

    def __init__(self, seed: int = 0, frequency: np.ndarray | None = None):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)
        self.weights = {
            "read": draw(_SYMBOLS, 3 * HIDDEN),  # what each symbol adds to the gates
            "keep": draw(HIDDEN, 3 * HIDDEN),
            "class": draw(HIDDEN, _CLASSES), "class_bias": np.zeros(_CLASSES, np.float32),
            "symbol": draw(_CLASSES, HIDDEN, CLASS_WORDS),
            "symbol_bias": np.zeros((_CLASSES, CLASS_WORDS), np.float32),
        }
        if frequency is not None:
            inside = frequency.reshape(-1, CLASS_WORDS) + 1
            classes = inside.sum(axis=1)
            self.weights["class_bias"][:] = np.log(classes / classes.mean())
            self.weights["symbol_bias"][:] = np.log(inside / inside.mean(axis=1, keepdims=True))

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state (by columns) after reading one symbol each, and what back-propagation needs."""
        kept = self.weights["keep"].T @ state
        gates = read[: 2 * HIDDEN] + kept[: 2 * HIDDEN]
        gates *= 0.5  # the logistic function, by way of the hyperbolic tangent
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        fresh = reset * kept[2 * HIDDEN :]
        fresh += read[2 * HIDDEN :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= update
        after += fresh
        return after, (state, update, reset, fresh, kept[2 * HIDDEN :])

    def log_chances(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None):
        """Natural log of each target symbol's chance.

        With ``gradient``, adds the gradients of the output weights to it and
        also returns those of the states.
        """
        w = self.weights
        order = np.argsort((targets // CLASS_WORDS).astype(np.uint8), kind="stable")
        klass, places = np.divmod(targets[order], CLASS_WORDS)
        edges = np.searchsorted(klass, np.arange(_CLASSES + 1))
        sorted_states = np.take(states.T, order, axis=1)
        found, error = _softmax(w["class"].T @ sorted_states + w["class_bias"][:, None], klass)
        if gradient is not None:
            error[klass, np.arange(len(klass))] -= 1
            gradient["class"] += sorted_states @ error.T
            gradient["class_bias"] += error.sum(axis=1)
            sorted_back = w["class"] @ error
        for k in range(_CLASSES):
            own = slice(edges[k], edges[k + 1])
            if own.start == own.stop:
                continue
            inside, error = _softmax(w["symbol"][k].T @ sorted_states[:, own] + w["symbol_bias"][k][:, None], places[own])
            found[own] += inside
            if gradient is not None:
                error[places[own], np.arange(len(inside))] -= 1
                gradient["symbol"][k] += sorted_states[:, own] @ error.T
                gradient["symbol_bias"][k] += error.sum(axis=1)
                sorted_back[:, own] += w["symbol"][k] @ error
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        found = found[inverse]
        return found if gradient is None else (found, np.take(sorted_back, inverse, axis=1).T)

    def learn_window(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, dict, float]:
        """Truncated back-propagation through one window of symbols (streams x steps + 1)."""
        w = self.weights
        gradient = {k: np.zeros_like(v) for k, v in w.items()}
        streams, steps = len(symbols), symbols.shape[1] - 1
        state, read = np.ascontiguousarray(state.T), symbols[:, :-1].T.reshape(-1)
        reads = np.ascontiguousarray(w["read"][read].T)
        states, traces = np.empty((HIDDEN, steps * streams), state.dtype), []
        for t in range(steps):
            own = slice(t * streams, (t + 1) * streams)
            state, trace = self.step(state, reads[:, own])
            traces.append(trace)
            states[:, own] = state
        logs, back = self.log_chances(states.T, symbols[:, 1:].T.reshape(-1), gradient)
        later, back = np.zeros_like(state), back.T
        kept_error = np.empty_like(reads[:, :streams])
        for t in range(steps - 1, -1, -1):
            before, update, reset, fresh, kept = traces[t]
            own = slice(t * streams, (t + 1) * streams)
            error = reads[:, own]  # what was read isn't needed any more
            later += back[:, own]
            passed = later * update
            np.multiply(later - passed, 1 - fresh * fresh, out=error[2 * HIDDEN :])
            np.multiply(passed * (before - fresh), 1 - update, out=error[:HIDDEN])
            np.multiply(error[2 * HIDDEN :], reset, out=kept_error[2 * HIDDEN :])
            np.multiply(kept_error[2 * HIDDEN :] * kept, 1 - reset, out=error[HIDDEN : 2 * HIDDEN])
            kept_error[: 2 * HIDDEN] = error[: 2 * HIDDEN]
            gradient["keep"] += before @ kept_error.T
            later = w["keep"] @ kept_error
            later += passed
        order = np.argsort(read.astype(np.int16), kind="stable")
        found, first = np.unique(read[order], return_index=True)
        gradient["read"][found] = np.add.reduceat(np.ascontiguousarray(reads.T)[order], first)
        return state.T, gradient, float(logs.mean())

    def fit(self, symbols: np.ndarray, rate: float = 0.01) -> None:
        """Adam over the symbols of many texts, read as parallel streams with their state carried along."""
        # an odd number, or the columns of a window would compete for the same lines of the processor's cache
        streams = min(512, max(32, len(symbols) // (256 * STEPS))) | 1
        length = -(-len(symbols) // streams)
        # each stream ends with the symbol that the next begins with, so that every symbol is learned
        lanes = symbols[(np.arange(streams)[:, None] * length + np.arange(length + 1)) % len(symbols)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, size = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        done = 0
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length, STEPS):
            window = lanes[:, at : at + STEPS + 1]
            state, gradient, _ = self.learn_window(state, window)
            done += 1
            scale = 1 / (streams * (window.shape[1] - 1))
            for k, g in gradient.items():
                np.multiply(g, g, out=size[k])
                size[k] *= 0.01 * scale * scale
                second[k] *= 0.99
                second[k] += size[k]
                g *= 0.1 * scale
                first[k] *= 0.9
                first[k] += g
                np.sqrt(second[k], out=size[k])
                size[k] += 1e-6 * np.sqrt(1 - 0.99**done)
                np.divide(first[k], size[k], out=size[k])
                size[k] *= rate * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
                self.weights[k] -= size[k]

    def score(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log-likelihood of whole texts (their symbols); every text starts after symbol ``start``."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        out = np.empty(len(texts))
        for at in range(0, len(texts), LANES):  # texts of about the same length go together
            own = order[at : at + LANES]
            out[own] = self._score([texts[i] for i in own], sizes[own], start)
        return out

    def _score(self, texts: list[np.ndarray], sizes: np.ndarray, start: int) -> np.ndarray:
        """``score`` of texts that lie in falling order of their ``sizes``."""
        flat, offsets, longest = np.concatenate(texts), np.cumsum(sizes) - sizes, int(sizes[0])
        table = np.ascontiguousarray(self.weights["read"])
        total = np.zeros(len(texts))
        state = np.zeros((HIDDEN, len(texts)), np.float32)
        last = np.full(len(texts), start)
        for at in range(0, longest, STEPS):
            # the texts longer than each place of the window come first
            alive = np.searchsorted(-sizes, -np.arange(at, min(at + STEPS, longest)), side="left")
            states, targets = [], []
            for t, n in enumerate(alive, at):
                state, _ = self.step(state[:, :n], table[last[:n]].T)
                last = flat[offsets[:n] + t]
                states.append(state)
                targets.append(last)
            logs = self.log_chances(np.concatenate(states, axis=1).T, np.concatenate(targets))
            total += np.bincount(np.concatenate([np.arange(n) for n in alive]), logs, len(texts))
        return total


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place, as the high bytes are nearly all zero."""
    places = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(places)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(places.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _numbered(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """The different words of ``texts``, END among them, and each text's tokens as places in them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.flatten().dictionary_encode()
    found, numbers = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()
    # white space at either edge of a text gives an empty word there
    end = pc.index(found, pa.scalar(END, pa.binary())).as_py()
    if end < 0:
        end, found = len(found), pa.concat_arrays([found, pa.array([END], pa.binary())])
    edges = split.offsets.to_numpy() - split.offsets[0].as_py()
    own = (numbers[a:b] for a, b in zip(edges, edges[1:]))
    return found, [np.append(x[x != end], np.int32(end)) for x in own]


def _blocks(docs: DataFrame, text: str, id: str, training: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Texts dealt into blocks of bounded size, each with its own numbering of words.

    Returns the texts (block, id, learns, numbers) and the words of each block
    (block, number, word, and n: how often the block's training texts have it).
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            found, numbers = _numbered(rows["text"].chunk(0))
            learned = [x for x, learns in zip(numbers, rows["learns"].to_pylist()) if learns]
            times = np.bincount(np.concatenate([np.zeros(0, np.int32), *learned]), minlength=len(found))
            texts = {"id": rows["id"].chunk(0), "learns": rows["learns"].chunk(0),
                     "numbers": pa.array(map(_packed, numbers), pa.binary())}
            own = {"number": pa.array(np.arange(len(found), dtype=np.int32)), "word": found, "n": pa.array(times)}
            schema = pa.schema([("block", pa.int64()), *((k, v.type) for k, v in (texts | own).items())])
            for n, columns in (len(rows), texts), (len(found), own):
                columns["block"] = pa.array(np.full(n, block))
                yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1)
            at = 0
            while at < len(sizes):
                before = sizes[at - 1] if at else 0
                end = int(np.searchsorted(sizes, before + BLOCK_BYTES - size, side="right"))
                if end <= at and held:
                    yield from finished()
                    block, held, size = block + 1, [], 0
                    continue
                end = max(end, at + 1)  # a longer text is a block of its own
                held.append(batch.slice(at, end - at))
                size, at = size + int(sizes[end - 1] - before), end
        if held:
            yield from finished()

    rows = docs.select(docs[id].alias("id"), F.coalesce(training, F.lit(False)).alias("learns"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(dealt, f"block long, id {kind}, learns boolean, numbers binary, number int, word binary, n long"
                    ).write.parquet(path)
    read = docs.sparkSession.read.parquet
    return (read(path).where("word IS NULL").select("block", "id", "learns", "numbers"),
            read(path).where("word IS NOT NULL").select("block", "number", "word", "n"))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame, np.ndarray]:
    """The vocabulary of ``counts`` (word, c: over all training texts).

    Also its common words as a table (word, symbol), and how often each symbol occurs.
    """
    common = [(bytes(r["word"]), r["c"]) for r in counts.orderBy(F.desc("c"), "word").limit(FREQUENT).collect()]
    chosen = counts.sparkSession.createDataFrame([(w, i) for i, (w, _) in enumerate(common)], "word binary, symbol int")
    rare = counts.join(F.broadcast(chosen), on="word", how="left_anti")  # FREQUENT rows at most
    classes = rare.groupBy(_rare_class_of(F.col("word")).alias("k")).agg(
        F.sum("c").alias("tokens"), F.sum((F.col("c") == 1).cast("long")).alias("once"))
    tokens, once = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    for r in classes.collect():
        tokens[r["k"]], once[r["k"]] = r["tokens"], r["once"]
    frequency = np.concatenate([[c for _, c in common], np.zeros(FREQUENT - len(common)), tokens])
    return Vocabulary({w: i for i, (w, _) in enumerate(common)}, tokens, once), chosen, frequency


def _rare_class_of(word: Column) -> Column:
    """``rare_class`` as an expression."""
    return (F.crc32(F.substring(word, -3, 3)) % RARE_CLASSES).cast("int")


def fit_network(texts: DataFrame, frequency: np.ndarray) -> GatedNetwork:
    """The network after learning from all ``texts`` (id, symbols), in which each symbol occurs ``frequency`` times."""
    spark, network, tokens = texts.sparkSession, GatedNetwork(frequency=frequency), int(frequency.sum())
    if not tokens:
        return network
    shapes = {k: v.shape for k, v in network.weights.items()}
    edges = np.cumsum([0, *(int(np.prod(x)) for x in shapes.values())])
    dealt = texts.select("symbols", F.xxhash64("id", "symbols").alias("place"))

    def mean(rows: pa.Table) -> pa.Table:
        values = np.zeros(len(rows["weights"][0].as_py()) // 4)
        for n, own in zip(rows["n"].to_pylist(), rows["weights"]):
            values += n * np.frombuffer(own.as_py(), np.float32)
        total = sum(rows["n"].to_pylist())
        return pa.table({"slice": rows["slice"][:1], "n": pa.array([total], pa.int64()),
                         "weights": pa.array([(values / total).astype(np.float32).tobytes()], pa.binary())})

    for begin, end in zip((0, *ROUNDS), ROUNDS):
        start = spark.sparkContext.broadcast(network)

        def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, n, held, size = copy.deepcopy(start.value), 0, [], 0
            for batch in batches:
                for value in batch.column(0):
                    held.append(_unpacked(value.as_py(), np.int16))
                    size += len(held[-1])
                    if size >= HELD_TOKENS:
                        network.fit(np.concatenate(held))
                        n, held, size = n + size, [], 0
            if held:
                network.fit(np.concatenate(held))
            if n + size:
                flat = np.concatenate([v.reshape(-1) for v in network.weights.values()])
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array(range(SLICES), pa.int32()), "n": pa.array([n + size] * SLICES, pa.int64()),
                    "weights": pa.array([x.tobytes() for x in np.array_split(flat, SLICES)], pa.binary())})

        tasks = -(-tokens * (end - begin) // (64 * TASK_TOKENS))
        own = dealt.where(F.pmod("place", F.lit(64)).between(begin, end - 1)).repartition(tasks, "place")
        # in a fixed order, so that a lost task learns the same again
        learned = own.sortWithinPartitions("place").select("symbols").mapInArrow(fitted, "slice int, n long, weights binary")
        means = sorted(learned.groupBy("slice").applyInArrow(mean, learned.schema).collect())
        if means:
            flat = np.frombuffer(b"".join(r["weights"] for r in means), np.float32)
            network.weights = {k: flat[a:b].reshape(x) for (k, x), a, b in zip(shapes.items(), edges, edges[1:])}
        start.unpersist()
    return network


def score_texts(docs: DataFrame, training: Column, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Log-likelihood of every text under a model that learns from the rows where ``training`` holds.

    Columns: id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10-likelihood by word counts alone, each raised by one) and
    score (the model's log10-likelihood).
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "gru")
    texts, own = _blocks(docs, text, id, training, f"{work}/blocks")
    counts = own.groupBy("word").agg(F.sum("n").alias("c")).where("c > 0").checkpoint()
    vocabulary, common, frequency = _vocabulary(counts)
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    shared = spark.sparkContext.broadcast(vocabulary)

    def counted(texts: pa.Table, known: pa.Table) -> pa.Table:
        counts, symbols = np.zeros(len(known), np.int64), np.zeros(len(known), np.int16)
        counts[known["number"]], symbols[known["number"]] = known["c"], known["symbol"]
        shares, bases = shared.value.log_shares(counts, symbols), np.log10((counts + 1) / (n + v + 1))
        rows = []
        for packed in texts["numbers"]:
            at = _unpacked(packed.as_py(), np.int32)
            rows.append((len(at), int((counts[at] > 0).sum()), bases[at].sum(), shares[at].sum(), _packed(symbols[at])))
        columns = zip(*rows) if rows else [()] * 5
        kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()
        return pa.table([texts["id"], texts["learns"], *map(pa.array, columns, kinds)],
                        names=["id", "learns", "n_tokens", "n_known", "base_score", "share", "symbols"])

    known = own.join(counts, on="word", how="left").join(F.broadcast(common), on="word", how="left").select(
        "block", "number", F.coalesce("c", F.lit(0)).alias("c"),
        F.coalesce("symbol", FREQUENT + _rare_class_of(F.col("word"))).alias("symbol"))
    kind = docs.schema[id].dataType.simpleString()
    texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        counted, f"id {kind}, learns boolean, n_tokens long, n_known long, base_score double, share double, symbols binary",
    ).write.parquet(f"{work}/symbols")
    rows = spark.read.parquet(f"{work}/symbols")

    start = vocabulary.common.get(END, FREQUENT + rare_class(END))
    model = spark.sparkContext.broadcast(fit_network(rows.where("learns"), frequency))

    @F.pandas_udf("double")
    def log_likelihood(symbols: pd.Series) -> pd.Series:
        logs, held, size = [np.zeros(0)], [], 0
        for packed in symbols:
            held.append(_unpacked(packed, np.int16))
            size += len(held[-1])
            if size >= HELD_TOKENS:
                logs.append(model.value.score(held, start))
                held, size = [], 0
        if held:
            logs.append(model.value.score(held, start))
        return pd.Series(np.concatenate(logs))

    return rows.select(
        F.col("id").alias(id), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score",
        ((log_likelihood("symbols") + F.col("share")) / math.log(10)).alias("score"))


def held_out(id: Column) -> Column:
    """One document in seven, which learning leaves out."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document, learned from six in seven of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, ~held_out(docs["doc_id"])).withColumn("held_out", held_out(F.col("doc_id")))
