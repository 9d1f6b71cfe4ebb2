"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are cut at single blanks, where the split pattern always starts a new piece, and
the ids of the words between them are remembered.  The pieces of new words are merged
together, one merge of every piece at a time.

Pieces too long for that go another way.  The merges are compiled into a finite-state transducer over tokens: from the state
"last token was A" an arc reads the bytes of a token B and emits B if A and B stay
apart when their texts are merged together.  Arcs are determined when a text first
needs them, from the steps in which both tokens are merged, and dropped when there are
too many.  Every prefix of a text has one
encoding, so at every byte one state is right; which of the tokens that go on there
is right shows after the bytes of the longest token at most.  Tokens that lie further
back than that are emitted while a long text is still being read.
"""

from __future__ import annotations

import base64
import codecs
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging; the pattern belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blanks that the pattern makes one piece of: all of a longer run but the last one, or all at the end of a text.
BLANKS = r"(\s{2,}(?=\s\S|\Z))"
#: What a process remembers, about 100 and 200 bytes each; of words, up to twice as many.
MAX_ARCS = 300_000
MAX_WORDS = 300_000
LONG_WORD = 40
LONG_PIECE = 32
STEP_CHARS = 1 << 20
_NEVER = 1 << 62


class Transducer:
    """Encodes single pieces of text; equal to merging adjacent tokens by rank until none can be merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longer = {token[:k] for token in ranks for k in range(1, len(token))}  # what some token goes on from
        self.lookahead = max(map(len, ranks), default=1)
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.arcs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}

    def merge(self, text: bytes, made: dict[bytes, tuple[bytes, bytes]] | None = None) -> list[int]:
        """Tokens of a short text, by the definition; ``made`` takes down both halves of every token merged on the way."""
        rank = self.ranks.get
        parts = [text[i:i + 1] for i in range(len(text))]
        pairs = [rank(parts[i] + parts[i + 1], _NEVER) for i in range(len(parts) - 1)]
        while pairs and (least := min(pairs)) < _NEVER:
            at = pairs.index(least)
            whole = parts[at] + parts[at + 1]
            if made is not None:
                made[whole] = parts[at], parts[at + 1]
            parts[at:at + 2] = [whole]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], _NEVER)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], _NEVER)
        return [self.ranks[p] for p in parts]

    def _edges(self, token: int) -> tuple[list, list] | None:
        """What stands at the start and at the end of a token while it is merged: (text, rank of the merge that takes it in).

        None if some merge has a lower rank than one before it, so that ranks don't tell their order.
        """
        if token not in self.edges:
            text, made, rank = self.spelling[token], {}, self.ranks
            regular = self.merge(text, made) == [token] and all(rank[w] > max(rank[a], rank[b]) for w, (a, b) in made.items())
            both = []
            for side in (0, 1):
                part, then, steps = text, _NEVER, []
                while regular:
                    steps.append((part, then))
                    if part not in made:
                        break
                    part, then = made[part][side], rank[part]
                both.append(steps[::-1])
            self.edges[token] = (both[0], both[1]) if regular else None
        return self.edges[token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses from one token into the next while both are merged side by side."""
        before, after = self._edges(left), self._edges(right)
        if before is None or after is None:
            return self.merge(self.spelling[left] + self.spelling[right]) == [left, right]
        ends, starts, rank, i, j = before[1], after[0], self.ranks.get, 0, 0
        while True:
            (a, a_goes), (b, b_goes) = ends[i], starts[j]
            crossing = rank(a + b, _NEVER)
            if crossing < a_goes and crossing <= b_goes:  # of equal ranks, the merge further left comes first
                return False
            if a_goes <= b_goes:
                if a_goes == _NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _arc(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``; -1 on the left is the start."""
        if len(self.arcs) > MAX_ARCS:
            self.arcs.clear()
        known = self._apart(left, right) if left >= 0 else self.merge(self.spelling[right]) == [right]
        self.arcs[left << 32 | right] = known
        return known

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        ranks, rank, longer, arcs = self.ranks, self.ranks.get, self.longer, self.arcs
        if piece in ranks:
            return [ranks[piece]]
        out: list[int] = []
        n, done = len(piece), 0
        state, start = [-1] + [-2] * n, [0] * (n + 1)  # last token up to each byte, and where it starts
        for at in range(n):
            before = state[at]
            for end in range(at + 1, n + 1):
                text = piece[at:end]
                if state[end] == -2 and (token := rank(text)) is not None:
                    known = arcs.get(before << 32 | token)
                    if known or known is None and self._arc(before, token):
                        state[end], start[end] = token, at
                if text not in longer:
                    break
            if at - done >= 64 * self.lookahead:
                done = self._emit(state, start, done, at, out)
        rest = []
        while n > done:
            rest.append(state[n])
            n = start[n]
        rest.reverse()
        return out + rest if out else rest

    def _emit(self, state: list, start: list, done: int, at: int, out: list) -> int:
        """Append the tokens after ``done`` that all encodings of prefixes still open at ``at`` share; returns where they end."""
        open_ends = range(at, max(done, at - self.lookahead) - 1, -1)
        shared, path = None, []
        for end in open_ends:
            path = []
            while end > done:
                path.append(end)
                end = start[end]
            shared = set(path) if shared is None else shared & set(path)
        sure = max(shared, default=done)
        tokens = []
        end = sure
        while end > done:
            tokens.append(state[end])
            end = start[end]
        out += reversed(tokens)
        return sure


class Merger:
    """Merges many short pieces side by side, by the definition: in each the leftmost pair of lowest rank, until none is left."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (_NEVER, _NEVER)], np.int64).T.copy()
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, which is also the rank of the merge."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of every piece; none may be empty."""
        if not pieces:
            return []
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        if token.min() < 0:
            raise KeyError("a byte without a rank")
        goes = np.full(len(token), _NEVER)  # rank of each token's merge with the next one
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        goes[inside] = self._merged(token[inside], token[inside + 1])
        done = []
        while len(token):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            least = np.repeat(np.minimum.reduceat(goes, first), np.diff(first, append=len(piece)))
            going = least < _NEVER
            done.append((piece[~going], token[~going]))
            piece, token, goes, least = piece[going], token[going], goes[going], least[going]
            at = np.flatnonzero(goes == least)
            at = at[np.diff(piece[at], prepend=-1) > 0]
            token[at] = goes[at]
            stay = np.ones(len(token), bool)
            stay[at + 1] = False
            piece, token, goes = piece[stay], token[stay], goes[stay]
            at -= np.arange(len(at))  # one token less for every merge further left
            for left in (at, at[at > 0] - 1):
                last = left + 1 >= len(piece)
                right = np.where(last, left, left + 1)
                goes[left] = np.where(last | (piece[left] != piece[right]), _NEVER, self._merged(token[left], token[right]))
        piece, token = (np.concatenate(x) for x in zip(*done))
        ids = token[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes whole texts to little-endian 32-bit ids and decodes them again."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.blanks = regex.compile(BLANKS).split
        self.transducer, self.merger = Transducer(ranks), Merger(ranks)
        by_id = [self.transducer.spelling.get(i, b"") for i in range(max(ranks.values(), default=-1) + 1)]
        self.letters, self.sizes = np.frombuffer(b"".join(by_id), np.uint8), np.array([len(t) for t in by_id], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.coded = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        """Words of a text that can be encoded one by one.

        A word stands for itself and the blank before it.  What has no blank before it is marked by one at its end.
        """
        out = []
        for i, part in enumerate(self.blanks(text)):
            words = [part] if i % 2 else part.split(" ")
            words[0] += " "
            out += words
        return out

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece."""
        new = {p for p in pieces if p not in self.coded}
        short = [p for p in new if len(p) <= LONG_PIECE]
        ids = dict(zip(short, self.merger.merge(short)))
        ids.update((p, np.array(self.transducer.encode(p), "<u4").tobytes()) for p in new if len(p) > LONG_PIECE)
        return [self.coded.get(p) or ids[p] for p in pieces]

    def _learn(self, new: set[str]) -> None:
        """Take in the ids of words that aren't among the latest ones."""
        known = {w: self.older[w] for w in new if w in self.older}
        self.words.update(known)
        new = new - known.keys()
        odd = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        # the others are split in one go: each piece with a blank in front starts a word
        words = list(new.difference(odd))
        pieces = self.split("".join([" " + w for w in words]))
        first = [i for i, p in enumerate(pieces) if p[0] == " "]
        for w in odd:
            first.append(len(pieces))
            pieces += self.split(w[:-1] if w.endswith(" ") else " " + w)
        ids = self._pieces([p.encode() for p in pieces])
        at = np.cumsum([0, *map(len, ids)])[[*first, len(pieces)]].tolist()
        ids = b"".join(ids)
        self.words.update((w, ids[a:b]) for w, a, b in zip(words + odd, at, at[1:]))

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text; words in use are remembered longer than others when there are too many."""
        if len(self.words) > MAX_WORDS:
            self.older, self.words = self.words, {}
        cut = [self._cut(t) for t in texts]
        new = {w for words in cut for w in words if w not in self.words}
        if new:
            self._learn(new)
        ids = self.words.__getitem__
        out = [b"".join(map(ids, words)) for words in cut]
        for w in new:
            if len(w) >= LONG_WORD:
                del self.words[w]
        return out

    def decode(self, ids: bytes, step: int = 1 << 16) -> str:
        """Text of the ids, through a UTF-8 decoder that keeps its state between steps; broken bytes become U+FFFD."""
        decoder, numbers, out = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids, "<u4"), []
        for i in range(0, len(numbers), step):
            some = numbers[i:i + step]
            size = self.sizes[some]
            ends = np.cumsum(size)
            out.append(decoder.decode(self.letters[np.repeat(self.starts[some] - ends + size, size) + np.arange(ends[-1])].tobytes()))
        return "".join([*out, decoder.decode(b"", True)])


_codecs: dict[int, Codec] = {}


def _codec(lines: bytes) -> Codec:
    """The process's codec for these ranks."""
    key = hash(lines)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(lines)
    return _codecs[key]


def _encoded(codec: Codec, texts: pa.Array) -> list[bytes]:
    """Ids of every text of a batch, taken in steps that bound the number of words held at once."""
    out, some, size = [], [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= STEP_CHARS:
            out += codec.encode_all(some)
            some, size = [], 0
    return out + codec.encode_all(some)


class Tokenizer:
    """Column functions for the ranks in a file that the driver can read (default: the 50k file of ``TOKENIZER_DIR``).

    The file's lines, a megabyte or so, are broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None):
        path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as f:
            self.lines = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """Ids of a text as binary, four little-endian bytes each; a null text is empty.  No special tokens."""
        lines = self.lines

        @F.arrow_udf("binary")
        def ids(texts: pa.Array) -> pa.Array:
            return pa.array(_encoded(_codec(lines.value), texts), pa.binary())

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of ids made by ``encode``; null for null."""
        lines = self.lines

        @F.arrow_udf("string")
        def text(column: pa.Array) -> pa.Array:
            decode = _codec(lines.value).decode
            return pa.array([decode(i.as_py()) if i.is_valid else None for i in column], pa.string())

        return text(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Ids as ``encode`` makes them and the text decoded from them, in a struct (``token_ids``, ``decoded``).

        ``decode`` on top of ``encode`` would encode every text twice where the ids are also wanted.
        """
        lines = self.lines

        @F.arrow_udf("struct<token_ids binary, decoded string>")
        def both(texts: pa.Array) -> pa.Array:
            codec = _codec(lines.value)
            ids = _encoded(codec, texts)
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                                              names=["token_ids", "decoded"])

        return both(text)


def with_token_ids(spark: SparkSession, docs: DataFrame, text_col: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (see ``Tokenizer.encode``) and ``n_tokens``; columns of these names are replaced."""
    return docs.withColumn("token_ids", Tokenizer(spark, ranks_file).encode(F.col(text_col))).withColumn("n_tokens", _count("token_ids"))


def _count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(spark: SparkSession, docs: DataFrame, text_col: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with the ids of every text (``token_ids``), their number (``n_tokens``) and the text decoded from them (``decoded``).

    Columns of these names are replaced, all others stay.
    """
    both = Tokenizer(spark, ranks_file).encode_and_decode(F.col(text_col))
    return docs.withColumns({"token_ids": both["token_ids"], "n_tokens": _count(both["token_ids"]), "decoded": both["decoded"]})


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every row of ``documents``, with digests of the ids and of the text decoded from them."""
    return token_digests(encode_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")))


def token_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
