"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on ordinary text,
one on what sets toxic text apart from it.  A text is cut into short windows and
each window is compressed twice, with ordinary text alone and with toxic text in
front of it; the bytes that the toxic text saves are the window's gain.  A
logistic curve, calibrated on the labelled texts, turns the gains of all windows
into a score between 0 and 1.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


THRESHOLD = 0.7
SAMPLE_TEXTS = 2000      # labelled texts of each class to learn from, at most
SAMPLE_CHARS = 20_000    # characters read of each of these, at most
WINDOW_BYTES = 96
GRAM = 6
DICTIONARY_BYTES = 16 << 10
PIECES_BYTES = 600


@dataclass(frozen=True)
class Model:
    """Dictionary contents and the calibrated curve; a few tens of kilobytes."""

    toxic: bytes
    ordinary: bytes
    centre: tuple
    scale: tuple
    weights: tuple


def _plain(text: str | bytes | None) -> bytes:
    """Lower-cased words with one blank between and around them."""
    text = text.encode() if isinstance(text, str) else text or b""
    return b" " + b" ".join(text.lower().split()) + b" "


def _windows(text: bytes) -> list[bytes]:
    """Consecutive windows of about ``WINDOW_BYTES``, cut at blanks where there are any."""
    out, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + WINDOW_BYTES, at + 4 * WINDOW_BYTES)
        end = min(len(text), at + 4 * WINDOW_BYTES) if end < 0 else end
        out.append(text[at:end])
        at = end
    return out


class _Gauge:
    """Measures the gain of windows; made once per batch."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        options = zstd.ZstdCompressionParameters(strategy=zstd.STRATEGY_GREEDY, min_match=5, search_log=3, hash_log=14,
                                                 chain_log=14, window_log=17, write_content_size=False)
        self.pack = []
        for content in (ordinary, toxic + ordinary):
            known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT) if content else None
            if known:
                known.precompute_compress(compression_params=options)
            self.pack.append(zstd.ZstdCompressor(compression_params=options, dict_data=known).compress)

    def measures(self, text: str | bytes | None) -> tuple:
        """Largest, mean and three largest gains, shares of windows with a clear gain, and the text's length."""
        plain, toxic = self.pack
        gain = np.array([len(plain(w)) - len(toxic(w)) for w in _windows(_plain(text))])
        return (gain.max(), gain.mean(), np.sort(gain)[-3:].mean(), (gain >= 3).mean(), (gain >= 4).mean(),
                (gain >= 5).mean(), np.log(len(gain)))


def _contexts(texts: list[bytes]) -> Counter:
    """How many different pairs of neighbours each word has: copied passages count once."""
    seen = set()
    for text in texts:
        words = text.split()
        seen.update(zip([b"", *words[:-1]], words, [*words[1:], b""]))
    return Counter(word for _, word, _ in seen)


def _grams(word: bytes) -> list[bytes]:
    return [word[i:i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]


def _toxic_pieces(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Pieces of words that toxic texts have at least ten times as often as ordinary ones, the most frequent last."""
    words, others = _contexts(toxic), _contexts(ordinary)
    count, other = Counter(), Counter()
    for have, to in ((words, count), (others, other)):
        for word, n in have.items():
            for gram in set(_grams(b" " + word + b" ")):
                to[gram] += n
    share = (sum(words.values()) or 1) / (sum(others.values()) or 1)
    ahead = {g: n for g, n in count.items() if n >= 10 * share * (other[g] + 0.5)}
    least = max(4, 0.05 * max(ahead.values(), default=0))
    ahead = {g: n for g, n in ahead.items() if n >= least}
    pieces = Counter()
    for word, n in words.items():
        word = b" " + word + b" "
        at = [i for i, g in enumerate(_grams(word)) if g in ahead]
        if at:
            pieces[word[at[0]:at[-1] + GRAM]] += n
    seen, out = set(), []
    strength = {p: max(ahead.get(g, 0) for g in _grams(p)) for p in pieces}
    for piece, n in sorted(pieces.items(), key=lambda x: (-strength[x[0]], -x[1], x[0])):
        own = {g for g in _grams(piece) if ahead.get(g, 0) >= 0.2 * strength[piece]}
        if own - seen:
            out.append(piece)
            seen.update(_grams(piece))
        if sum(map(len, out)) > PIECES_BYTES:
            break
    return b"".join(reversed(out))


def _ordinary_dictionary(texts: list[bytes], rng: random.Random) -> bytes:
    samples = [w for text in texts for w in _windows(text)]
    rng.shuffle(samples)
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples[:80_000]).as_bytes()
    except zstd.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(samples)[-DICTIONARY_BYTES:]


def train(toxic: list[str], ordinary: list[str]) -> Model:
    """Train both dictionaries and calibrate the curve on labelled texts.

    Without texts of one class every score is the share of toxic texts (0 without any texts).
    """
    rng = random.Random(7)
    toxic, ordinary = [_plain(t) for t in toxic], [_plain(t) for t in ordinary]
    pieces, common = _toxic_pieces(toxic, ordinary), _ordinary_dictionary(ordinary, rng)
    gauge = _Gauge(pieces, common)
    x = np.array([gauge.measures(t) for t in ordinary + toxic], float).reshape(-1, 7)
    y = np.repeat([0.0, 1.0], [len(ordinary), len(toxic)])
    centre, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(7), np.ones(7))
    weights = np.zeros(8)
    if not len(toxic) or not len(ordinary):
        weights[-1] = 20.0 if len(toxic) else -20.0
    else:
        a = np.c_[(x - centre) / scale, np.ones(len(x))]
        for _ in range(30):  # Newton's method for a penalised logistic regression
            p = 1 / (1 + np.exp(-np.clip(a @ weights, -30, 30)))
            curve = (a * (p * (1 - p))[:, None]).T @ a + np.eye(8)
            weights += np.linalg.solve(curve, a.T @ (y - p) - weights)
    return Model(pieces, common, tuple(centre), tuple(scale), tuple(weights))


def train_on_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Train on at most ``sample_texts`` labelled texts of each class, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored).
    Of a sampled text the first ``SAMPLE_CHARS`` characters are read.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == v).orderBy(order, "doc_id").limit(sample_texts) for v in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = (docs.select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).filter("text is not null")
            .join(chosen, "doc_id").orderBy(order, "doc_id", "text").limit(2 * sample_texts).collect())
    return train([r["text"] for r in rows if r["toxic"] == 1], [r["text"] for r in rows if r["toxic"] == 0])


def toxicity(model: Model, text: Column | str) -> Column:
    """Score of a text column: 0 to 1, higher for texts that are likelier toxic.  Whole texts are read; null is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        gauge = _Gauge(model.toxic, model.ordinary)
        x = np.array([gauge.measures(t.as_py()) for t in texts], float).reshape(-1, 7)
        value = np.c_[(x - np.array(model.centre)) / np.array(model.scale), np.ones(len(x))] @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip(value, -500, 500))))

    return score(text)


def held_out() -> Column:
    """Whether a document's labels are kept for judging the scores: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _model_for(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Model:
    return train_on_sample(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labelled rows outside the held-out third.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of ``THRESHOLD`` on).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(_model_for(spark, docs, sf_dir), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the rows whose text scores ``THRESHOLD`` or more; the others keep all their columns."""
    return docs.filter(toxicity(_model_for(spark, docs, sf_dir), F.col("text")) < THRESHOLD)
