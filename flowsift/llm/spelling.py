"""Grouping of spelling variants: rare words beside a common word that differs by one character.

Two words one error apart agree exactly in one half, the first or the last. Every word is searched twice:
one half must match exactly, and from there the match is extended across the other half with one
insertion, deletion or replacement allowed. Both searches step through suffix-rank intervals of a
Burrows-Wheeler transform over the delimited vocabulary; the one that starts with the first half runs on
the reversed words. Words are dealt to tasks by their halves, so each task indexes and searches only words
that can meet, and a half that very many words share is cut into parts which all its words visit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import saved

LETTERS = "([A-Za-zÀ-ÿ]+)"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10  # how many times as frequent a word's form must be
PART = 2048  # words of one half that are indexed together
CHUNK = 1 << 15  # words that a task indexes or searches at once
ASKING = 2048  # words searched in one step


def word_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word): every run of letters of the whole texts, with A-Z lower-cased; null texts have none."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(1))).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the distinct words that are long and frequent enough."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


class SuffixRanks:
    """Burrows-Wheeler transform of a ring of words, each after a delimiter, searched backwards by many words at once."""

    def __init__(self, words: list[str]):
        raw = np.array([ord(c) for c in "\0" + "\0".join(words)], np.int64)
        self.symbols, text = np.unique(raw, return_inverse=True)
        self.size = size = len(text)
        self.delimiters = len(words)
        ranks, known, longest = text, 1, max(map(len, words)) + 2
        while known < longest:  # ranks of the suffixes by their first ``known`` symbols
            _, ranks = np.unique(ranks * size + np.roll(ranks, -known), return_inverse=True)
            known *= 2
        order = np.argsort(ranks, kind="stable")
        self.unknown = len(self.symbols)  # stands for all symbols that no word has
        self.before = text[order - 1]
        self.places = np.sort(self.before * size + np.arange(size))
        self.word_at = np.cumsum(text == 0)[order] - 1  # the word that begins after a delimiter

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``symbol`` followed by what the given ones hold."""
        return np.searchsorted(self.places, symbol * self.size + low), np.searchsorted(self.places, symbol * self.size + high)

    def one_error_apart(self, asked: list[str], exact: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of asked and indexed words one error apart whose last ``exact`` symbols match.

        ``own`` tells which asked words are indexed themselves: an interval that holds no other word ends the search.
        """
        lengths = np.array([len(a) for a in asked])
        raw = np.zeros((len(asked), lengths.max() + 1), np.int64)
        for i, a in enumerate(asked):
            raw[i, 1 : len(a) + 1] = [ord(c) for c in a]
        code = np.searchsorted(self.symbols, raw).clip(max=self.unknown - 1)
        code[self.symbols[code] != raw] = self.unknown
        who, left = np.arange(len(asked)), lengths.copy()  # ``left`` symbols are still to be matched
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), self.delimiters)
        failed = [(who[:0], left[:0], low[:0], high[:0])]
        while len(who):
            open_half = np.flatnonzero(left <= lengths[who] - exact[who])
            if len(open_half):
                w, at, lo, hi = (a[open_half] for a in (who, left, low, high))
                width = hi - lo
                state = np.repeat(np.arange(len(w)), width)
                row = np.arange(len(state)) - np.repeat(np.cumsum(width) - width, width) + lo[state]
                state, symbol = np.divmod(np.unique(state * self.unknown + self.before[row]), self.unknown)
                state, symbol = state[symbol > 0], symbol[symbol > 0]
                to_low, to_high = self.step(symbol, lo[state], hi[state])
                failed.append((w[state], at[state], to_low, to_high))  # the indexed word has one more symbol
                other = (at[state] > 0) & (symbol != code[w[state], at[state]])
                failed.append((w[state][other], at[state][other] - 1, to_low[other], to_high[other]))  # or another one
                more = at > 0
                failed.append((w[more], at[more] - 1, lo[more], hi[more]))  # or one less
            on = left > 0
            who, left, low, high = who[on], left[on], low[on], high[on]
            low, high = self.step(code[who, left], low, high)
            on = high - low > own[who]
            who, left, low, high = who[on], left[on] - 1, low[on], high[on]
        who, left, low, high = (np.concatenate(parts) for parts in zip(*failed, strict=True))
        found = [(who[:0], who[:0])]
        while len(who):  # the rest must match exactly, up to the delimiter (column 0) before the word
            low, high = self.step(code[who, left], low, high)
            done, on = (low < high) & (left == 0), (low < high) & (left > 0)
            found.append((who[done], self.word_at[low[done]]))
            who, left, low, high = who[on], left[on] - 1, low[on], high[on]
        return np.concatenate([q for q, _ in found]), np.concatenate([w for _, w in found])


def _search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """(word, near) among the rows of some cells: those marked ``asks`` against those marked ``listed``."""
    listed, asks = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("listed", "asks"))
    if not listed.any() or not asks.any():
        return
    words = rows.column("word").combine_chunks()
    indexed = words.filter(pa.array(listed)).unique()
    index = SuffixRanks(indexed.to_pylist())
    asked, exact, own = words.filter(pa.array(asks)), rows.column("exact").to_numpy()[asks], listed[asks]
    for at in range(0, len(asked), ASKING):
        part = slice(at, at + ASKING)
        q, w = index.one_error_apart(asked[part].to_pylist(), exact[part], own[part])
        yield pa.RecordBatch.from_arrays([asked[part].take(pa.array(q)), indexed.take(pa.array(w))], ["word", "near"])


def _search_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search a partition sorted by cell, listed words first, holding about ``CHUNK`` rows at a time."""
    rows = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = new if rows is None else pa.concat_tables([rows, new])
        if rows.num_rows < CHUNK:
            continue
        cells, listed = rows.column("cell").to_numpy(), rows.column("listed").to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(cells, cells[-1]))
        if listed[-1]:  # more listed words of the last cell may follow, so it waits
            if last:
                yield from _search(rows.slice(0, last))
                rows = rows.slice(last)
        else:  # its other askers follow and need its listed words only
            yield from _search(rows)
            kept = rows.slice(last).filter(pa.array(listed[last:]))
            rows = kept.set_column(kept.column_names.index("asks"), "asks", pa.array(np.zeros(kept.num_rows, bool)))
    if rows is not None:
        yield from _search(rows)


def _near_by_last_half(words: DataFrame, first_longer: bool) -> DataFrame:
    """(word, near): words one error apart whose last halves agree."""
    def half(length):  # the halves of a word of odd length differ by one
        return F.floor((length + (0 if first_longer else 1)) / 2).cast("int")

    length = F.length("word")
    halves = F.array_distinct(F.transform(F.array(length - 1, length, length + 1), half))  # those of words it may be near to
    posted = words.select("word", half(length).alias("exact"), F.explode(halves).alias("shared"))
    posted = posted.withColumn("half", F.expr("right(word, shared)"))
    sizes = posted.groupBy("half").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    mine, asks = F.pmod(F.xxhash64("word"), parts).cast("int"), F.col("exact") == F.col("shared")
    visited = posted.join(sizes, "half").select(
        "word", "exact", "half", asks.alias("asks"), mine.alias("mine"),
        F.explode(F.when(asks, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(mine))).alias("part"),
    )
    rows = saved(
        visited.select(F.xxhash64("half", "part").alias("cell"), (F.col("mine") == F.col("part")).alias("listed"), "asks", "exact", "word"),
        "spelling-halves",
    )
    tasks = max(1, -(-rows.count() // CHUNK))
    dealt = rows.repartition(tasks, "cell").sortWithinPartitions("cell", F.desc("listed"))
    return dealt.mapInArrow(_search_cells, "word string, near string")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct words that differ by one inserted, deleted or replaced character."""
    turned = _near_by_last_half(words.select(F.reverse("word").alias("word")), first_longer=False)
    ahead = turned.select(F.reverse("word").alias("word"), F.reverse("near").alias("near"))
    return ahead.union(_near_by_last_half(words.select("word"), first_longer=True)).distinct()


def variant_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """One row per word of a vocabulary (word, n): its form, root, n_near and form_n.

    The form is the most frequent word one error away (ties: the smallest), if it is at least ``dominance``
    times as frequent, else null. The root is the end of the chain of forms. An empty vocabulary gives an
    empty result.
    """
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    formed = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= F.col("n") * dominance
    rows = saved(
        formed.select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps taken; counts grow along a chain, so it ends
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            break
    return rows.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
