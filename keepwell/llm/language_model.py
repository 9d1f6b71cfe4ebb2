"""A hierarchical Pitman-Yor language model over words, fitted and applied with Spark.

The model predicts a word from the word before it, its *context*:

* Every context of the training texts has a restaurant of its own.  Its customers are
  the words seen after that context, its dishes all different words.
* All context restaurants share one parent, whose customers are their tables.
* The parent's base holds every word alike, and one more that stands for unseen ones.

Chinese-restaurant seatings are sampled by Gibbs sweeps: context restaurants are
independent given their parent, so each sweep seats them in parallel, then reseats
the parent.  Tables are averaged over the sweeps after burn-in.  A word seen once
after a context always has one table there, so sweeps only pass over repeated pairs.

Word pairs grow with the corpus.  Those of the ``KNOWN`` most frequent words are numbers
of 40 bits and lie in *blocks*: rows that hold the pairs of one part of all numbers in
ascending order, as packed arrays.  Every task holds the figures of these words and up to
``COMMON`` frequent pairs.  Pairs with a rarer word are plain rows, joined by that word.
Words are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwell.llm import words as W
from keepwell.sources.store import stage

KNOWN = 1 << 19      # words whose figures every task has
COMMON = 1 << 20     # word pairs whose figures every task has
START = 1 << 19      # context of the first word of a text
DISCOUNT, CONCENTRATION = 0.75, 5.0
BURN_IN, SWEEPS = 2, 4
EXACT = 128          # customers of a dish whose tables are drawn from the exact conditional
END = 0x7E0D0C5EED     # fingerprint of the end of a text
ID_BITS, PAIR_BITS = 20, 40
BLOCK = 1 << 21      # training tokens for each block of pairs
GATHER = 1 << 20     # tokens whose pairs a task gathers before it hands them on
SLICES = 64          # parts of the sums by id, added up apart from each other


def held_out() -> Column:
    """Texts that the model does not learn from: a seventh of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of every text, A-Z in lower case, with the end after each; and where texts begin."""
    data, at = W.text_buffers(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    hashes, first = W.word_hashes(data, at)
    tokens = np.insert(hashes, first[1:], np.uint64(END))
    return tokens.view(np.int64), first + np.arange(len(first))


def _counted(keys: np.ndarray, name: str) -> pa.RecordBatch:
    value, n = np.unique(keys, return_counts=True)
    return pa.record_batch({name: pa.array(value, pa.int64()), "n": pa.array(n, pa.int64())})


def _counts(docs: DataFrame, name: str, keys) -> DataFrame:
    """Counts of what ``keys`` finds in the texts: combined per task first, then over all."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for part in W.chunks(batch):
                held.append(keys(part.column("text")))
                size += len(held[-1])
                if size > 4_000_000:
                    yield _counted(np.concatenate(held), name)
                    held, size = [], 0
        if held:
            yield _counted(np.concatenate(held), name)

    return docs.select("text").mapInArrow(count, f"{name} bigint, n bigint").groupBy(name).agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------------------
# blocks of pairs


def pack(numbers: np.ndarray, width: int = 5) -> bytes:
    """Whole numbers of ``width`` bytes, first the lowest byte of each, then the next: high bytes are mostly alike and compress well."""
    return np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: pa.Scalar, width: int = 5) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers, as steps from one to the next."""
    return pack(np.diff(keys, prepend=0))


def unpack_keys(data: pa.Scalar) -> np.ndarray:
    return unpack(data).cumsum()


def _in_block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Pairs with the number of their block above them."""
    return (W.mix(keys.view(np.uint64)) % np.uint64(blocks)).astype(np.int64) << PAIR_BITS | keys


def _by_block(placed: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Blocks of ascending ``_in_block`` numbers, and where their pairs are."""
    starts = np.flatnonzero(np.diff(placed >> PAIR_BITS, prepend=-1))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(placed)]):
        yield int(placed[start] >> PAIR_BITS), slice(start, stop)


_KEY = np.int64((1 << PAIR_BITS) - 1)


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job run inside when it ends: its result is stored or collected by then."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


# ---------------------------------------------------------------------------
# seating


def _log_stirling(discount: float) -> np.ndarray:
    """log of the number of ways (generalised Stirling numbers) to seat up to ``EXACT`` customers at t tables."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0.0
    for c in range(1, EXACT):
        t = np.arange(1, c + 1)
        stay = np.full(c + 2, -np.inf)
        stay[1:c + 1] = out[c, t] + np.log(c - t * discount)
        out[c + 1, 1:c + 2] = np.logaddexp(stay[1:], out[c, :c + 1])
    return out


_STIRLING = _log_stirling(DISCOUNT)


def seat(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of every dish given its customers and the weight of a new table.

    The first ``EXACT`` customers are drawn from the exact conditional; others follow
    in batches that grow with the restaurant.
    """
    tables = np.minimum(customers, 1).astype(float)
    log_new = np.log(new_table)
    for c in np.unique(np.minimum(customers, EXACT)):
        if c > 1:
            rows = np.flatnonzero(np.minimum(customers, EXACT) == c)
            t = np.arange(1, c + 1)
            for some in np.array_split(rows, -(-len(rows) * int(c) // 2_000_000) or 1):
                weight = _STIRLING[c, 1:c + 1] + t * log_new[some, None]
                weight = np.exp(weight - weight.max(1, keepdims=True)).cumsum(1)
                tables[some] = 1 + (rng.random((len(some), 1)) * weight[:, -1:] > weight).sum(1)
    rows = np.flatnonzero(customers > EXACT)
    seated = np.full(len(rows), float(EXACT))
    while len(rows):
        step = np.minimum(np.ceil(seated / 8), customers[rows] - seated)
        chance = new_table[rows] / (new_table[rows] + seated + step / 2 - DISCOUNT * tables[rows])
        tables[rows] += rng.binomial(step.astype(np.int64), np.clip(chance, 0, 1))
        seated += step
        more = seated < customers[rows]
        rows, seated = rows[more], seated[more]
    return tables


class Parent(NamedTuple):
    """The restaurant above all contexts.  Its base is uniform, so a word's probability follows from its customers."""

    customers: np.ndarray   # numbers of customers, ascending
    tables: np.ndarray      # mean tables of a word with so many
    scale: float
    unseen: float           # probability of a word without customers

    def probability(self, customers: np.ndarray) -> np.ndarray:
        return (customers - DISCOUNT * np.interp(customers, self.customers, self.tables)) / self.scale + self.unseen


def seat_parent(customers: np.ndarray, words: np.ndarray, rng: np.random.Generator) -> Parent:
    """Seat the parent, given how many ``words`` have each number of ``customers`` (means may lie between whole numbers)."""
    grid = np.unique(np.concatenate([[0], np.floor(customers), np.ceil(customers)])).astype(np.int64)
    types, scale = float(words.sum()) + 1, CONCENTRATION + float((customers * words).sum())
    some = np.minimum(np.interp(grid, customers, words) + 1, 2000).astype(np.int64) if len(words) else np.ones(1, np.int64)
    all_tables, seen = float(words.sum()), []
    for sweep in range(BURN_IN + SWEEPS):
        weight = (CONCENTRATION + DISCOUNT * all_tables) / types
        drawn = seat(np.repeat(grid, some), np.full(int(some.sum()), weight), rng)
        mean = np.add.reduceat(drawn, np.cumsum(some) - some) / some
        all_tables = float((np.interp(customers, grid, mean) * words).sum())
        if sweep >= BURN_IN:
            seen.append(mean)
    tables = np.mean(seen, axis=0)
    all_tables = float((np.interp(customers, grid, tables) * words).sum())
    return Parent(grid, tables, scale, (CONCENTRATION + DISCOUNT * all_tables) / types / scale)


@dataclass(frozen=True)
class Model:
    """What every task holds; all parts but the parent's short list of counts have a fixed bound."""

    known: np.ndarray           # fingerprints of frequent words, ascending
    ids: np.ndarray             # their places in the arrays below
    tokens: int                 # all training tokens
    types: int                  # different ones
    parent: Parent | None = None
    counts: np.ndarray | None = None        # training count by word
    customers: np.ndarray | None = None     # customers in the parent by word
    followers: np.ndarray | None = None     # customers by context
    tables: np.ndarray | None = None        # tables by context
    pairs: np.ndarray | None = None         # frequent pairs, ascending
    excess: np.ndarray | None = None        # their customers less the discount of their tables
    blocks: int = 1

    @cached_property
    def chance(self) -> np.ndarray:
        """Probability in the parent by word."""
        return self.parent.probability(self.customers)

    def backoff(self, keys: np.ndarray) -> np.ndarray:
        """Weight of a new table for pairs of known words."""
        return (CONCENTRATION + DISCOUNT * self.tables[keys >> ID_BITS]) * self.chance[keys & ((1 << ID_BITS) - 1)]

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Id of every token: its place if it is a known word, else its fingerprint as a negative number."""
        other = tokens | np.int64(-1 << 63)
        if not len(self.known):
            return other
        at = np.minimum(np.searchsorted(self.known, tokens), len(self.known) - 1)
        return np.where(self.known[at] == tokens, self.ids[at], other)


class Tables(NamedTuple):
    """All pairs seen in training, and the whole model by id."""

    spark: SparkSession
    model: Model
    near: DataFrame         # block, keys, counts, seats (tables in all sweeps): repeated pairs of known words
    single: DataFrame       # block, keys: those seen once
    far: DataFrame          # context, word, n, at (tables): pairs with a rarer word

    def _figures(self, side: str, n: np.ndarray, at: np.ndarray) -> DataFrame:
        ids = np.flatnonzero(n)
        held = self.spark.createDataFrame(pa.table({"id": ids, "n": n[ids].astype(np.int64), "at": at[ids]}), "id bigint, n bigint, at double")
        return held.unionByName(self.rare(side).select("id", "n", "at"))

    @property
    def words(self) -> DataFrame:
        """``id``, ``n`` (training count), ``at`` (customers in the parent)."""
        return self._figures("word", self.model.counts, self.model.customers)

    @property
    def contexts(self) -> DataFrame:
        """``id``, ``n`` (customers), ``at`` (tables)."""
        return self._figures("context", self.model.followers, self.model.tables)

    @property
    def pairs(self) -> DataFrame:
        """``context``, ``word``, ``excess`` (customers less the discount of their tables)."""

        def spread(batches):
            for keys, excess in (x for batch in batches for x in _excess(batch)):
                yield pa.record_batch({"context": keys >> ID_BITS, "word": keys & ((1 << ID_BITS) - 1), "excess": excess})

        return self.blocks().mapInArrow(spread, "context bigint, word bigint, excess double").unionByName(
            self.far.select("context", "word", (F.col("n") - DISCOUNT * F.col("at")).alias("excess")))

    def blocks(self) -> DataFrame:
        """All pairs of known words; those seen once have no ``counts`` and ``seats``."""
        return self.near.unionByName(self.single, allowMissingColumns=True)

    def rare(self, side: str) -> DataFrame:
        """Figures of the rarer words or contexts, with the ``excess`` of all their pairs by the other id."""
        other = F.col("context" if side == "word" else "word")
        return self.far.filter(F.col(side) < 0).groupBy(F.col(side).alias("id")).agg(
            F.sum("n").alias("n"), F.sum("at").alias("at"),
            F.map_from_entries(F.collect_list(F.struct(other, F.col("n") - DISCOUNT * F.col("at")))).alias("excess"))


def _excess(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each block in a batch, and their customers less the discount of their mean tables."""
    for keys, counts, seats in zip(*(batch.column(c) for c in ("keys", "counts", "seats"))):
        keys = unpack_keys(keys)
        yield keys, unpack(counts) - DISCOUNT * (unpack(seats) / SWEEPS) if counts.is_valid else np.full(len(keys), 1 - DISCOUNT)


def contexts_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Context of every token: the word before it, or ``START``."""
    before = np.concatenate([[START], words[:-1]])[:len(words)]
    before[first[:-1]] = START
    return before


def _pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return W.mix(W.mix(context.view(np.uint64)) + word.view(np.uint64))


def _least(sizes: DataFrame, most: int) -> int | None:
    """Smallest ``n`` such that ``most`` rows at most have it or more, given how many (``size``) have each; None if there is none."""
    least, total = None, 0
    for n, size in sorted(((r["n"], r["size"]) for r in sizes.groupBy("n").agg(F.sum("size").alias("size")).collect()), reverse=True):
        total += size
        if total > most:
            break
        least = n
    return least


def _rare_key(side: str) -> Column:
    """Id of a pair's rare word or context.  Held ids need no company: as various positive numbers they don't crowd one task."""
    return F.when(F.col(side) < 0, F.col(side)).otherwise(F.shiftrightunsigned(F.xxhash64("context", "word"), 1))


def fit(spark: SparkSession, docs: DataFrame) -> tuple[Model, Tables]:
    """Fit the model to the column ``text`` of ``docs``."""
    with _shuffles_freed(spark):
        counts = stage(spark, _counts(docs, "word", lambda text: _tokens(text)[0]), "word_counts")
        total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
        least = _least(counts.select("n", F.lit(1).alias("size")), KNOWN)
        top = counts.filter(F.lit(False) if least is None else F.col("n") >= least).toArrow()
        word, n = top["word"].to_numpy(), top["n"].to_numpy()
        ids = np.empty(len(word), np.int64)
        ids[np.lexsort((word, -n))] = np.arange(len(word))
        order = np.argsort(word)
        model = Model(word[order], ids[order], int(total[0] or 0), int(total[1]), blocks=SLICES + int(total[0] or 0) // BLOCK)
        return _seated(spark, _pairs(spark, docs, model), model)


def _pairs(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """How often each word follows each context: combined per task first, then by block.

    Returns blocks of the pairs of known words (``keys`` and ``counts`` of repeated ones,
    ``single`` ones), and a row (``context``, ``word``, ``n``) for every other pair.
    """
    shared, blocks = spark.sparkContext.broadcast(model), model.blocks
    sent = pa.schema({"block": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "far": pa.binary()})

    def counted(held):
        context, word = (np.concatenate(x) for x in zip(*held))
        near = (context >= 0) & (word >= 0)
        placed, n = np.unique(_in_block(context[near] << ID_BITS | word[near], blocks), return_counts=True)
        rows = [{"block": b, "keys": pack_keys(placed[at] & _KEY), "counts": pack(n[at])} for b, at in _by_block(placed)]
        context, word = context[~near], word[~near]
        _, at, n = np.unique(_pair_key(context, word), return_index=True, return_counts=True)
        context, word = context[at], word[at]
        block = (_pair_key(context, word) % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((context, block))
        for b, at in _by_block(block[order] << PAIR_BITS):
            rows.append({"block": b, "far": pack(np.concatenate([x[order[at]] for x in (context, word, n)]), 8)})
        return _rows(rows, sent)

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for part in W.chunks(batch):
                tokens, first = _tokens(part.column("text"))
                words = shared.value.find(tokens)
                held.append((contexts_of(words, first), words))
                size += len(words)
                if size > GATHER:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    kept = pa.schema({"block": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "single": pa.binary(),
                      "context": pa.int64(), "word": pa.int64(), "n": pa.int64()})

    def added(key, n):
        """Places of different keys, and the sums of their counts."""
        order = np.argsort(key, kind="stable")
        start = np.flatnonzero(np.diff(key[order], prepend=key[order[:1]] + key.dtype.type(1)))
        return order[start], np.add.reduceat(n[order], start) if len(start) else n

    def merge(table):
        near = [(unpack_keys(k), unpack(n)) for k, n in zip(table["keys"], table["counts"]) if k.is_valid]
        far = [unpack(x, 8).reshape(3, -1) for x in table["far"] if x.is_valid]
        out = []
        if near:
            keys, n = (np.concatenate(x) for x in zip(*near))
            at, n = added(keys, n)
            keys = keys[at]
            out.append(_rows([{"block": table["block"][0].as_py(), "keys": pack_keys(keys[n > 1]), "counts": pack(n[n > 1]),
                               "single": pack_keys(keys[n == 1])}], kept))
        if far:
            context, word, n = np.concatenate(far, axis=1)
            at, n = added(_pair_key(context, word), n)
            none = [pa.nulls(len(at), t) for t in kept.types[:4]]
            out.append(pa.record_batch([*none, pa.array(context[at]), pa.array(word[at]), pa.array(n)], schema=kept))
        return pa.Table.from_batches(out, kept)

    found = docs.select("text").mapInArrow(count, "block int, keys binary, counts binary, far binary")
    return stage(spark, found.groupBy("block").applyInArrow(
        merge, "block int, keys binary, counts binary, single binary, context bigint, word bigint, n bigint"), "word_pairs")


def _held(table: DataFrame, column: str) -> np.ndarray:
    """``column`` of the ids that every task holds, as an array by id."""
    rows = table.filter("id >= 0").select("id", F.col(column).cast("double").alias("x")).toArrow()
    out = np.zeros(START + 1)
    out[rows["id"].to_numpy()] = rows["x"].to_numpy()
    return out


def _by_id(keys: np.ndarray, n: np.ndarray | None = None) -> list[np.ndarray]:
    """Sums by word and by context of what belongs to pairs (their number, if ``n`` is missing)."""
    return [np.bincount(ids, n, START + 1).astype(np.int64) for ids in (keys & ((1 << ID_BITS) - 1), keys >> ID_BITS)]


def _sums(blocks: DataFrame, of) -> np.ndarray:
    """Add up the arrays by id that ``of`` gives for each row: within each task, then by slices of ids."""

    def add(batches):
        total = None
        for row in (row for batch in batches for row in zip(*batch.columns)):
            new = np.array(of(*row))
            total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "sums": [pack(x) for x in np.array_split(total.T, SLICES)]})

    def merge(table):
        return pa.table({"slice": table["slice"][:1], "sums": [pack(sum(unpack(x) for x in table["sums"]))]})

    schema = "slice int, sums binary"
    rows = blocks.mapInArrow(add, schema).groupBy("slice").applyInArrow(merge, schema).toArrow().sort_by("slice")
    return np.concatenate([unpack(x) for x in rows["sums"]]).reshape(START + 1, -1).T if len(rows) else np.zeros((6, START + 1), np.int64)


def _draw(sweep: int, model: Model, block: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Tables of a block's repeated pairs in a sweep; drawn again, they are the same."""
    return seat(counts, model.backoff(keys), np.random.default_rng([sweep, block])).astype(np.int64)


def _seater(sweep: int, shared):
    """Function that draws the tables of repeated pairs with a rare word, given all tables of their contexts and the parent."""

    def draw(batches):
        m = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            context, word, n, total = (batch.column(c).to_numpy() for c in ("context", "word", "n", "total"))
            at = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("word_at", "context_at")}
            customers = np.where(word >= 0, m.customers[np.maximum(word, 0)], at["word_at"])
            tables = np.where(context >= 0, m.tables[np.maximum(context, 0)], at["context_at"])
            rng = np.random.default_rng([sweep, int(np.bitwise_xor.reduce(_pair_key(context, word)))])
            drawn = seat(n, (CONCENTRATION + DISCOUNT * tables) * m.parent.probability(customers), rng).astype(np.int64)
            yield pa.record_batch({"context": context, "word": word, "n": n, "word_single": batch.column("word_single"),
                                   "context_single": batch.column("context_single"), "tables": drawn, "total": total + drawn * (sweep >= BURN_IN)})

    return draw


def _seated(spark: SparkSession, pairs: DataFrame, model: Model) -> tuple[Model, Tables]:
    """Sample the seating of all context restaurants and their parent.

    Only repeated pairs take part in the sweeps.  Those with a rare word or context carry
    its number of single pairs along, so no sweep has to join the tables of all words.
    Blocks are not written anew: sweeps only hand on their sums by word and context.
    """
    near, far = pairs.filter("block is not null"), pairs.filter("block is null").select("context", "word", "n")
    repeated = near.select("block", "keys", "counts")
    sides = {side: stage(spark, far.groupBy(F.col(side).alias("id")).agg(
        F.sum("n").alias("n"), F.count(F.when(F.col("n") == 1, 1)).alias("single")), f"{side}_figures") for side in ("word", "context")}

    def figures(keys, counts, single):
        keys, single = unpack_keys(keys), _by_id(unpack_keys(single))
        return [*single, *_by_id(keys), *_by_id(keys, unpack(counts))]

    sums = _sums(near.select("keys", "counts", "single"), figures)
    single = [x + _held(sides[side], "single") for side, x in zip(sides, sums[:2])]
    counts, followers = (x + y + _held(sides[side], "n") for side, x, y in zip(sides, sums[:2], sums[4:]))
    rare = {r["single"]: r["count"] for r in sides["word"].filter("id < 0").groupBy("single").count().collect()}
    seated = far.filter("n > 1")
    for side, table in sides.items():
        table = table.filter("id < 0").select(F.col("id").alias("of"), F.col("single").cast("double").alias(f"{side}_single"))
        seated = seated.withColumn("key", _rare_key(side)).join(table, F.col("key") == F.col("of"), "left").drop("key", "of")
    seated = stage(spark, seated.select("context", "word", "n", "word_single", "context_single",
                                        F.lit(1).cast("long").alias("tables"), F.lit(0).cast("long").alias("total")), "seatings")

    def above(sweep: int, drawn: np.ndarray, tables: Column) -> Model:
        more = {side: seated.groupBy(F.col(side).alias("id")).agg(F.sum(tables).alias("more"), F.first(f"{side}_single").alias("single")) for side in sides}
        customers, seats = (x + y + _held(more[side], "more") for side, x, y in zip(sides, single, drawn))
        words = Counter(rare)  # how many have each number of customers
        for had, new, n in more["word"].filter("id < 0").groupBy("single", "more").count().collect():
            words[had] -= n
            words[had + new] += n
        words.update(customers[:len(model.known)].tolist())
        sizes = np.array(sorted(x for x in words.items() if x[1]), float).reshape(-1, 2)
        return replace(model, parent=seat_parent(sizes[:, 0], sizes[:, 1], np.random.default_rng([sweep, 1 << 20])), customers=customers, tables=seats)

    drawn, total, past = sums[2:4], np.zeros((2, START + 1)), []
    for sweep in range(BURN_IN + SWEEPS):
        now = above(sweep, drawn, F.col("tables"))
        shared = spark.sparkContext.broadcast(now)

        def tables(block, keys, counts, sweep=sweep, shared=shared):
            keys = unpack_keys(keys)
            return _by_id(keys, _draw(sweep, shared.value, block.as_py(), keys, unpack(counts)))

        drawn = _sums(repeated, tables)[:2]
        company = seated
        for side in sides:
            company = company.withColumn(f"{side}_at", F.col(f"{side}_single") + F.sum("tables").over(Window.partitionBy(_rare_key(side))))
        seated = stage(spark, company.mapInArrow(_seater(sweep, shared), seated.schema), "seatings")
        shared.destroy()
        if sweep >= BURN_IN:
            total += drawn
            past.append((sweep, now))
    mean = F.col("total") / SWEEPS
    model = replace(above(BURN_IN + SWEEPS, total / SWEEPS, mean), counts=counts, followers=followers)
    shared = spark.sparkContext.broadcast(past)

    def all_seats(batches):
        for batch in batches:
            seats = []
            for block, keys, counts in zip(*batch.columns):
                keys, counts = unpack_keys(keys), unpack(counts)
                seats.append(pack(sum(_draw(sweep, m, block.as_py(), keys, counts) for sweep, m in shared.value)))
            yield pa.record_batch([*batch.columns, pa.array(seats, pa.binary())], names=["block", "keys", "counts", "seats"])

    repeated = stage(spark, repeated.mapInArrow(all_seats, "block int, keys binary, counts binary, seats binary"), "pair_seats")
    shared.destroy()
    far = seated.select("context", "word", "n", mean.alias("at")).unionByName(far.filter("n = 1").withColumn("at", F.lit(1.0)))
    model = replace(model, **_common(repeated))
    return model, Tables(spark, model, repeated, near.select("block", F.col("single").alias("keys")), far)


def _common(repeated: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent pairs of known words, ascending, and their excess."""

    def sizes(batches):
        for batch in batches:
            for counts in batch.column("counts"):
                n, size = np.unique(unpack(counts), return_counts=True)
                yield pa.record_batch({"n": n, "size": size})

    least = _least(repeated.select("counts").mapInArrow(sizes, "n bigint, size bigint"), COMMON)
    if least is None:
        return {"pairs": np.zeros(0, np.int64), "excess": np.zeros(0)}

    def chosen(batches):
        for batch in batches:
            for (keys, excess), counts in zip(_excess(batch), batch.column("counts")):
                often = unpack(counts) >= least
                yield pa.record_batch({"key": keys[often], "excess": excess[often]})

    common = repeated.mapInArrow(chosen, "key bigint, excess double").toArrow()
    order = np.argsort(common["key"].to_numpy())
    return {"pairs": common["key"].to_numpy()[order], "excess": common["excess"].to_numpy()[order]}


# ---------------------------------------------------------------------------
# scoring


def score_texts(spark: SparkSession, docs: DataFrame, model: Model, tables: Tables) -> DataFrame:
    """log10 probability of every text (``doc_id``, ``text``), word by word.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``base_score`` (add-one word frequencies)
    and ``score`` (the model).  A null text is empty and has its end only.
    """
    shared, blocks = spark.sparkContext.broadcast(model), model.blocks
    smooth = float(model.tokens + model.types + 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base double, score double, context bigint, word bigint, n bigint, "
              "block int, keys binary, rows binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def batch_of(size, id_type, **columns):
        types = dict(zip(names, [pa.int64(), id_type, pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(),
                                 pa.int32(), pa.binary(), pa.binary()]))
        return pa.record_batch([pa.array(columns[c], t) if isinstance(columns.get(c), np.ndarray | list) else columns.get(c, pa.nulls(size, t))
                                for c, t in types.items()], names=names)

    def dealt(held, id_type):
        """Pairs to be looked up in their block, with the rows they are from."""
        keys, rows = (np.concatenate(x) for x in zip(*held))
        placed = _in_block(keys, blocks)
        order = np.argsort(placed, kind="stable")
        placed, rows, least = placed[order], rows[order], rows.min(initial=1 << 62)
        found = [(b, pack_keys(placed[at] & _KEY), pack(rows[at] - least)) for b, at in _by_block(placed)]
        block, keys, rows = zip(*found) if found else ((), (), ())
        return batch_of(len(found), id_type, row=np.full(len(found), least), block=list(block), keys=list(keys), rows=list(rows))

    def parts(batches):
        m, held, size = shared.value, [], 0
        for batch in batches:
            for part in W.chunks(batch):
                tokens, first = _tokens(part.column("text"))
                word = m.find(tokens)
                context = contexts_of(word, first)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                near = np.flatnonzero((word >= 0) & (context >= 0))
                key, followers = context[near] << ID_BITS | word[near], m.followers[context[near]]
                value = np.zeros(len(near))
                done = followers == 0  # contexts that nothing followed in training, and frequent pairs, need no look-up
                if len(m.pairs):
                    at = np.minimum(np.searchsorted(m.pairs, key), len(m.pairs) - 1)
                    hit = m.pairs[at] == key
                    value[hit] = m.excess[at[hit]]
                    done |= hit
                value[done] = np.log10(value[done] + m.backoff(key[done]))
                score = np.zeros(len(word))
                score[near] = value - np.log10(CONCENTRATION + followers)
                base = np.where(word >= 0, np.log10((m.counts[np.maximum(word, 0)] + 1) / smooth), 0)
                total = lambda x: np.add.reduceat(x, first[:-1])
                ids, id_type = part.column("row").to_numpy(), part.column("doc_id").type
                yield batch_of(part.num_rows, id_type, row=ids, doc_id=part.column("doc_id"), n_tokens=np.diff(first),
                               n_known=total((word >= 0).astype(np.int64)), base=total(base), score=total(score))
                # pairs with a rarer word are joined by it, once per text
                at = np.flatnonzero((word < 0) | (context < 0))
                _, one, n = np.unique(W.mix(_pair_key(context[at], word[at]) + text[at].astype(np.uint64)), return_index=True, return_counts=True)
                at = at[one]
                yield batch_of(len(at), id_type, row=ids[text[at]], context=context[at], word=word[at], n=n)
                held.append((key[~done], ids[text[near[~done]]]))
                size += len(held[-1][0])
                if size > GATHER // 2:
                    yield dealt(held, id_type)
                    held, size = [], 0
        if held:
            yield dealt(held, id_type)

    def summed(held):
        rows, scores = (np.concatenate(x) for x in zip(*held))
        rows, at = np.unique(rows, return_inverse=True)
        return pa.record_batch({"row": rows, "score": np.bincount(at, scores, len(rows))})

    def look_up(batches):  # each block's pairs of the model come before those of the texts
        m, held, size, block, known = shared.value, [], 0, None, []
        for batch in batches:
            found = None if not batch.num_rows else zip(batch.column("block").to_pylist(), batch.column("row").to_pylist(), range(batch.num_rows))
            for b, least, i in found or ():
                if b != block:
                    block, known = b, []
                if least is None:
                    known += _excess(batch.slice(i, 1))
                    continue
                if len(known) != 1:
                    keys, excess = (np.concatenate(x) for x in zip(*known, (np.array([-1]), np.zeros(1))))
                    order = np.argsort(keys, kind="stable")
                    known = [(keys[order], excess[order])]
                keys, excess = known[0]
                key, rows = unpack_keys(batch.column("keys")[i]), unpack(batch.column("rows")[i]) + least
                at = np.searchsorted(keys, key, "right") - 1
                held.append((rows, np.log10(np.where(keys[at] == key, excess[at], 0) + m.backoff(key))))
                size += len(rows)
                if size > GATHER // 2:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    def rare_scores(batches):  # of a pair's two figures one may be held here
        m = shared.value
        for batch in batches:
            word, context = batch.column("word").to_numpy(), batch.column("context").to_numpy()
            given = lambda c: np.nan_to_num(batch.column(c).to_numpy(zero_copy_only=False).astype(float))
            w, u = np.maximum(word, 0), np.maximum(context, 0)
            customers = np.where(word >= 0, m.customers[w], given("word_at"))
            seated = np.where(context >= 0, m.tables[u], given("context_at"))
            followers = np.where(context >= 0, m.followers[u], given("context_n"))
            n, count = batch.column("n").to_numpy(), given("word_n")
            weight = given("excess") + (CONCENTRATION + DISCOUNT * seated) * m.parent.probability(customers)
            yield pa.record_batch([batch.column("row"), pa.array(np.where((word < 0) & (count > 0), n, 0)),
                                   pa.array(np.where(word < 0, n * np.log10((count + 1) / smooth), 0)),
                                   pa.array(n * (np.log10(weight) - np.log10(CONCENTRATION + followers)))], names=["row", "n_known", "base", "score"])

    with _shuffles_freed(spark):
        split = stage(spark, docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(parts, schema), "text_scores")
        asked = split.filter("block is not null").select("block", "row", "keys", "rows")
        blocks_of_both = tables.blocks().unionByName(asked, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "row")
        near = stage(spark, blocks_of_both.mapInArrow(look_up, "row bigint, score double"), "pair_scores")

    def with_figures(rows: DataFrame, side: str, other: str) -> DataFrame:
        figures = tables.rare(side).select(F.col("id").alias(side), F.col("n").alias(f"{side}_n"), F.col("at").alias(f"{side}_at"), F.col("excess").alias("of"))
        return rows.join(figures, side, "left").withColumn("excess", F.coalesce("excess", F.try_element_at("of", F.col(other)))).drop("of")

    far = split.filter("word is not null").select("row", "context", "word", "n", F.lit(None).cast("double").alias("excess"))
    by_word = with_figures(far.filter("word < 0"), "word", "context")
    by_context = with_figures(far.filter("word >= 0").unionByName(by_word.filter("context < 0"), allowMissingColumns=True), "context", "word")
    rare = by_word.filter("context >= 0").unionByName(by_context, allowMissingColumns=True).mapInArrow(
        rare_scores, "row bigint, n_known bigint, base double, score double")
    whole = split.filter("n_tokens is not null").select("row", "doc_id", "n_tokens", "n_known", "base", "score")
    return (whole.unionByName(near, allowMissingColumns=True).unionByName(rare, allowMissingColumns=True).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every row of ``documents`` by a model that has not seen the held-out seventh."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model, tables = fit(spark, docs.filter(~held_out()))
    return score_texts(spark, docs, model, tables).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
