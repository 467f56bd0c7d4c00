"""Two tokenizers held against each other, token by token.

Both tokenizers cut the same bytes, each in its own way.  Where tokens of both
end at one byte, the text falls into groups: the least pieces that both spell
with whole tokens.  Tokens of a group whose bytes overlap are linked.

A long document is cut into ranges of bytes that tasks read apart from each
other.  A range need not begin or end with a group, so it yields a fragment: the
open end of a group begun before it, the groups closed inside, and the beginning
of one that is still open.  Joining fragments is associative, so they are reduced
as a tree, a few neighbours in each task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

#: Documents of more bytes are read in ranges of so many.
RANGE = 1 << 16
#: Texts are tokenized together up to about so many characters.
SLICE = 1 << 18
#: A range may end inside a word of up to so many bytes; longer ones stay in one range.
LONGEST_CUT = 1 << 10
#: Neighbouring fragments that one task joins.
FAN_IN = 16
#: At most so many pairs can each make up that share of all links, so their table has a bound.
COMMON_PAIRS = 1 << 17
#: Bits of a token id in a pair of ids.
BITS = 20
#: Words that a worker remembers with their groups; beyond it the memory starts anew.
MOST_WORDS = 1 << 19

#: No token of either kind reaches across the place before such a space.
WORD_START = re.compile("(?<=[!-~])(?= [!-~])")
#: How byte-level BPE splits texts into words before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Fragment:
    """What a range of bytes knows of the groups that it touches; groups is None if no group ends in it."""

    head_a: list[int]
    head_b: list[int]
    groups: str | None
    tail_a: list[int]
    tail_b: list[int]

    def __add__(self, after: Fragment) -> Fragment:
        if self.groups is None:
            return Fragment(self.head_a + after.head_a, self.head_b + after.head_b, after.groups, after.tail_a, after.tail_b)
        if after.groups is None:
            return Fragment(self.head_a, self.head_b, self.groups, self.tail_a + after.head_a, self.tail_b + after.head_b)
        middle = group_text(self.tail_a + after.head_a, self.tail_b + after.head_b)
        return Fragment(self.head_a, self.head_b, self.groups + middle + after.groups, after.tail_a, after.tail_b)

    def closed(self) -> str:
        """The groups of a whole text, which begins and ends with one."""
        return group_text(self.head_a, self.head_b) + (self.groups or "")


def group_text(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))};" if a or b else ""


def read_groups(groups: str) -> tuple[list[int], list[int]]:
    """The ids of both tokenizers in a text of groups."""
    sides = [group.split("|") for group in groups.split(";") if group]
    return tuple([int(n) for side in sides for n in side[k].split(",")] for k in (0, 1))


class Aligner:
    """A byte-level BPE (A) and a sentencepiece model that begins texts with a space (B)."""

    def __init__(self, file_a: str, file_b: str):
        # byte-level vocabularies write printable bytes as themselves and all others as characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(n): n for n in plain} | {chr(256 + k): n for k, n in enumerate(n for n in range(256) if n not in plain)}
        with open(file_a, encoding="utf-8") as source:
            spec = json.load(source)
        ranks = {bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if all(c in byte_of for c in token)}
        merged = [ranks[bytes(byte_of[c] for c in "".join(pair if isinstance(pair, list) else pair.split(" ")))] for pair in spec["model"]["merges"]]
        splits = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or not splits.get("use_regex") or merged != sorted(merged):
            raise ValueError(f"{file_a} is not a plain byte-level BPE whose ids rise with its merges")
        # such a vocabulary gives the same ids when its ids serve as ranks, in a fifth of the time
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            self.bytes_a[n] = token
        pieces = [(self.b.id_to_piece(n), self.b.is_byte(n)) for n in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.names = np.array([f"{n}{end}" for end in ",|;" for n in range(max(len(pieces), len(self.bytes_a)))], object).reshape(3, -1)
        if self.names.shape[1] > 1 << BITS:
            raise ValueError(f"token ids of more than {BITS} bits")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.written: list[str] = []
        # for each word: tokens of A and B, groups, and whether the tokens spell it; its links lie in a row
        self.sizes, self.spelled = np.zeros((3, 0), np.int64), np.zeros(0, bool)
        self.links, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Aligns new words: those that begin and end as word starts need are read as one text, which takes less time."""
        plain = [w for w in words if "!" <= w[1:2] <= "~" and "!" <= w[-1] <= "~"]
        (a, *_), (b, *_), (exact, *_) = self.encode(["".join(plain)])
        ends = np.cumsum([len(w.encode()) for w in plain], dtype=int)
        counts = [np.diff(np.searchsorted(np.cumsum(size[ids]), ends, "right"), prepend=0) for ids, size in ((a, self.size_a), (b, self.size_b)) if exact and plain]
        self._keep(plain if counts else [], a, b, *(counts or [[], []]), np.ones(len(plain) if counts else 0, bool))
        others = [w for w in words if w not in self.known]
        a, b, exact = self.encode(others)
        self._keep(others, *(list(chain.from_iterable(ids)) for ids in (a, b)), *([len(own) for own in ids] for ids in (a, b)), exact)

    def _keep(self, words: list[str], a: list[int], b: list[int], n_a: list[int], n_b: list[int], exact: np.ndarray) -> None:
        if words:
            sizes, written, links, n_links = self._aligned(a, b, n_a, n_b)
            self.known.update(zip(words, range(len(self.written), len(self.written) + len(words))))
            self.written += written
            self.sizes, self.spelled = np.concatenate([self.sizes, sizes], axis=1), np.concatenate([self.spelled, exact])
            self.links, self.first = np.concatenate([self.links, links]), np.concatenate([self.first, self.first[-1] + np.cumsum(n_links)])

    def read(self, texts: list[str]) -> list[tuple]:
        """What `align` gives for whole texts; groups never reach across a word start, so each word is aligned once."""
        if len(self.written) > MOST_WORDS:
            self._forget()
        words = [WORD_START.split(" " + text) if text else [] for text in texts]
        n_words = [len(own) for own in words]
        flat = [word for own in words for word in own]
        new = list(dict.fromkeys(word for word in flat if word not in self.known))
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        text_of, edges = np.repeat(np.arange(len(texts)), n_words), np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])
        good = np.bincount(text_of[~self.spelled[codes]], minlength=len(texts)) == 0
        totals = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(self.sizes[:, codes], axis=1)], axis=1)
        totals = (totals[:, edges[1:]] - totals[:, edges[:-1]]) * good
        counts = (self.first[codes + 1] - self.first[codes]) * good[text_of]
        ends = np.cumsum(counts)
        links = self.links[np.repeat(self.first[codes] - ends + counts, counts) + np.arange(counts.sum())]
        groups, edges = list(map(self.written.__getitem__, codes.tolist())), edges.tolist()
        groups = ["".join(groups[edges[n] : edges[n + 1]]) if good[n] else "" for n in range(len(texts))]
        return [(*own, written, *pairs) for own, written, pairs in zip(totals.T.tolist(), groups, _counted(links, np.repeat(text_of, counts), len(texts)))]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of texts that begin with a space, and whether they spell the text; if not, it has no ids."""
        a = [self.a.encode_ordinary(t) for t in texts]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        data = [t.encode() for t in texts]
        exact = np.ones(len(texts), bool)
        for ids, table, sizes in ((a, self.bytes_a, self.size_a), (b, self.bytes_b, self.size_b)):
            flat = list(chain.from_iterable(ids))
            ends = np.concatenate([[0], np.cumsum(sizes[flat])]) if flat else np.zeros(1, int)
            same = np.array_equal(ends[np.cumsum([len(own) for own in ids], dtype=int)], np.cumsum([len(x) for x in data]))
            if not same or b"".join(map(table.__getitem__, flat)) != b"".join(data):
                exact &= [b"".join(map(table.__getitem__, own)) == x for own, x in zip(ids, data)]
        for n in np.flatnonzero(~exact).tolist():
            a[n], b[n] = [], []
        return a, b, exact

    def _ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where tokens of A and B end in texts that follow each other, and marks of those ends at each byte."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        marks_a, marks_b = (np.zeros(max(ends_a.max(initial=0), ends_b.max(initial=0)) + 1, bool) for _ in range(2))
        marks_a[ends_a], marks_b[ends_b] = True, True
        return ends_a, ends_b, marks_a, marks_b

    def _named(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """The written tokens of groups in order; last: whether a token ends its group."""
        groups = np.concatenate([np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b])
        order = np.argsort(2 * groups + np.repeat([0, 1], [len(a), len(b)]), kind="stable")
        return np.concatenate([self.names[last_a.astype(int), a], self.names[2 * last_b, b]])[order]

    def _aligned(self, a: list[int], b: list[int], n_a: list[int], n_b: list[int]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For texts in a row, of so many ids each: (n_a, n_b, n_groups) of each, their groups, all links in order and how many are of each."""
        a, b, n_a, n_b = (np.array(x, np.int64) for x in (a, b, n_a, n_b))
        ends_a, ends_b, marks_a, marks_b = self._ends(a, b)
        last_a, last_b = marks_b[ends_a], marks_a[ends_b]
        text_of = np.repeat(np.arange(len(n_a)), n_a)
        # between two neighbouring ends lies exactly one link
        at = np.flatnonzero(marks_a | marks_b)
        in_a, in_b = ((np.cumsum(m) - m)[at] for m in (marks_a, marks_b))
        names, edges = self._named(a, b, last_a, last_b).tolist(), np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        sizes = np.array([n_a, n_b, np.bincount(text_of[last_a], minlength=len(n_a))])
        return sizes, ["".join(names[i:j]) for i, j in zip(edges, edges[1:])], a[in_a] << BITS | b[in_b], np.bincount(text_of[in_a], minlength=len(n_a))

    def align(self, a: list[int], b: list[int]) -> tuple:
        """(n_a, n_b, n_groups, groups, pairs, times) of a whole text; pairs of linked ids and how many links hold each."""
        sizes, written, links, _ = self._aligned(a, b, [len(a)], [len(b)])
        return *sizes[:, 0].tolist(), *written, *_counted(links, np.zeros(len(links), int), 1)[0]

    def fragment(self, text: str, low: int, high: int) -> Fragment | None:
        """The fragment of the tokens of a text that end after byte low and up to high; None if they do not spell the text."""
        (a,), (b,), (exact,) = self.encode([text])
        if not exact:
            return None
        a, b = np.array(a), np.array(b)
        ends_a, ends_b, marks_a, marks_b = self._ends(a, b)
        own_a, own_b = (ends_a > low) & (ends_a <= high), (ends_b > low) & (ends_b <= high)
        common = np.flatnonzero(marks_a & marks_b)
        common = common[(common > low) & (common <= high)]
        if not len(common):
            return Fragment(a[own_a].tolist(), b[own_b].tolist(), None, [], [])
        head, tail = (lambda ids, ends, own: ids[own & (ends <= common[0])].tolist()), (lambda ids, ends, own: ids[own & (ends > common[-1])].tolist())
        mid_a, mid_b = (ends_a > common[0]) & (ends_a <= common[-1]), (ends_b > common[0]) & (ends_b <= common[-1])
        groups = self._named(a[mid_a], b[mid_b], marks_b[ends_a[mid_a]], marks_a[ends_b[mid_b]])
        return Fragment(head(a, ends_a, own_a), head(b, ends_b, own_b), "".join(groups.tolist()), tail(a, ends_a, own_a), tail(b, ends_b, own_b))


def _counted(links: np.ndarray, text_of: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct links and how often it has each."""
    links, times = np.unique(text_of << 2 * BITS | links, return_counts=True)
    first = np.searchsorted(links, np.arange(texts + 1) << 2 * BITS).tolist()
    links &= (1 << 2 * BITS) - 1
    return [(links[i:j], times[i:j]) for i, j in zip(first, first[1:])]


@lru_cache(maxsize=1)
def aligner(file_a: str, file_b: str) -> Aligner:
    """One for each Python worker."""
    return Aligner(file_a, file_b)


def ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(first, low, high, last): ranges low to high of a text, and the word starts around each between which it can be read alone."""
    starts = np.array([0, *(m.start() for m in re.finditer(WORD_START.pattern.encode(), data)), len(data)])
    low = 0
    while low < len(data):
        high = min(low + size, len(data))
        after = int(np.searchsorted(starts, high, "right"))
        if high < len(data) and starts[after] - starts[after - 1] > LONGEST_CUT:
            high = int(starts[after])
        yield int(starts[np.searchsorted(starts, low, "right") - 1]), low, high, int(starts[np.searchsorted(starts, high)])
        low = high


_RESULT = "n_a long, n_b long, n_groups long, `groups` string, pairs array<long>, times array<long>"
_FRAGMENT = "exact boolean, head_a array<int>, head_b array<int>, `groups` string, tail_a array<int>, tail_b array<int>"


def _columns(found: list[tuple]) -> list[pa.Array]:
    n_a, n_b, n_groups, groups, pairs, times = zip(*found)
    ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in pairs])]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, times)]
    return [*(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups), *lists]


_NAMES = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]


def align(docs: DataFrame, file_a: str, file_b: str, key: str = "doc_id", text: str = "text", range_bytes: int = RANGE) -> DataFrame:
    """One row for each row of docs: (row, key, n_a, n_b, n_groups, groups, pairs, times).

    groups: the groups in order, as `a1,a2|b1;a3|b2,b3;` in ids of A and B.  pairs
    and times: id pairs (A's id shifted by BITS, with B's) and their links.  row
    tells rows of equal keys apart.  Null and empty texts have no tokens, nor do
    texts that the tokens of A or B do not spell byte by byte.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["key"]
    long_ = F.octet_length("text") >= range_bytes

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(file_a, file_b)
        for batch in batches:
            texts, first, size = batch.column(2).to_pylist(), 0, 0
            for n, text in enumerate(texts, 1):
                size += len(text)
                if size >= SLICE or n == len(texts):
                    part = batch.slice(first, n - first)
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *_columns(own.read(texts[first:n]))], ["row", "key", *_NAMES])
                    first, size = n, 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text in enumerate(batch.column(2)):
                data = b" " + text.as_py().encode()
                for part, (first, low, high, last) in enumerate(ranges(data, range_bytes)):
                    yield pa.RecordBatch.from_pylist([{"row": batch.column(0)[n].as_py(), "part": part, "low": low - first, "high": high - first, "text": data[first:last].decode()}],
                                                     pa.schema([("row", pa.int64()), ("part", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("text", pa.string())]))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(file_a, file_b)
        for frame in frames:
            for r in frame.itertuples():
                yield _as_frame(r.row, r.part, own.fragment(r.text, r.low, r.high))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        total = None
        for r in frame.itertuples():
            if not r.exact:
                total = None
                break
            own = Fragment(*(list(x) for x in (r.head_a, r.head_b)), r.groups, *(list(x) for x in (r.tail_a, r.tail_b)))
            total = own if total is None else total + own
        return _as_frame(int(frame["row"].iloc[0]), int(frame["part"].iloc[0]) // FAN_IN, total)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(file_a, file_b)
        for frame in frames:
            for r in frame.itertuples():
                groups = Fragment(list(r.head_a), list(r.head_b), r.groups, [], []).closed() if r.exact else ""
                a, b = read_groups(groups)
                n_a, n_b, n_groups, _, pairs, times = own.align(a, b)
                yield pd.DataFrame([(r.row, n_a, n_b, n_groups, groups, pairs, times)], columns=["row", *_NAMES])

    short = rows.where(~long_).mapInArrow(whole, f"row long, key {kind}, {_RESULT}")
    longer = written(rows.where(long_), "long-texts")
    parts = written(longer.select("row", "key", "text").mapInArrow(cut, "row long, part long, low long, high long, text string"), "text-ranges")
    fragments = written(parts.repartition("row", "part").mapInPandas(read, f"row long, part long, {_FRAGMENT}"), "fragments")
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        fragments = written(fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("_next")).applyInPandas(join, f"row long, part long, {_FRAGMENT}"), "fragments")
    joined = fragments.mapInPandas(finish, f"row long, {_RESULT}").join(longer.select("row", "key"), "row")
    return short.unionByName(joined.withColumn("row", -1 - F.col("row")))


def _as_frame(row: int, part: int, fragment: Fragment | None) -> pd.DataFrame:
    own = fragment or Fragment([], [], None, [], [])
    return pd.DataFrame([(row, part, fragment is not None, own.head_a, own.head_b, own.groups, own.tail_a, own.tail_b)],
                        columns=["row", "part", "exact", "head_a", "head_b", "groups", "tail_a", "tail_b"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to aligned rows, which must be a written table.

    The count of a pair is the number of its links in all rows.  n_best: links
    whose pair has the highest count of its B id; count_sum: counts over all
    links.  Common pairs are looked up in a broadcast table of bounded size; the
    others, none of which is frequent, by a shuffle.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = written(links.groupBy("pair").agg(F.sum("times").alias("total")), "pair-totals")
    of_b = F.col("pair").bitwiseAND((1 << BITS) - 1)
    best = totals.groupBy(of_b.alias("b")).agg(F.max("total").alias("most"))  # one row for each id of B's vocabulary
    totals = written(totals.join(F.broadcast(best), of_b == F.col("b")).select("pair", "total", (F.col("total") == F.col("most")).alias("best")), "pair-ranks")
    least = (totals.agg(F.sum("total")).first()[0] or 0) / COMMON_PAIRS
    common, rare = totals.where(F.col("total") >= least), totals.where(F.col("total") < least)
    found = links.join(F.broadcast(common), "pair").unionByName(links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair"))
    sums = found.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum"))
    return aligned.join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
