"""Removal of passages that the corpus holds earlier, by suffix automata.

A window of ``WINDOW`` words is removed where the same words start earlier.
Comparing every document with every other is avoided by an anchor: the
smallest-hashed run of ``ANCHOR`` words in a window.  Equal windows have equal
anchors, so only texts around the same anchor need to be compared:

1. Each stretch of windows with one anchor is known by a hash of its words.
   Where that hash has come up before, the whole stretch is removed.
2. What is new around an anchor seen before may still share a part with an
   earlier stretch.  These reference stretches are sharded by anchor.  Each
   shard's task builds suffix automata over them in corpus order and streams
   every stretch through the automaton of its forerunners; where the matching
   statistic reaches the window length, the match is removed.
3. An anchor with more than ``COMPARED`` different surroundings, like a stock
   phrase, would make an automaton that grows with the corpus.  Its windows are
   sharded one by one instead, each by a hash of all its words, and all but the
   first of equal windows are removed.  The few anchors that make up a large share
   of the corpus are found in a sample of documents beforehand, and their
   windows are sharded in this way from the start, so that no task gets them all.

The references grow with the corpus, so each task gets its own shard of them
instead of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.common import materialize
from orderpay.llm.hashing import RangeHashes, mixed

WINDOW, ANCHOR = 20, 5
COMPARED = 1_000
SAMPLED = 50  # one document in so many is looked at for frequent anchors
FREQUENT = 2_000  # an anchor is frequent from this part of all stretches on
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True

STRETCH = ("anchor long, content long, id long, doc long, at int, first int, windows int, "
           "known boolean")
MARK = "anchor long, id long, doc long, at int, first int, windows int, known boolean, many boolean"


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; ASCII white space separates them."""
    edge = np.diff(np.r_[True, _SPACE[raw], True].astype(np.int8))
    return np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word: the sum of its bytes' hashes, which depend on their places in the word."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_bounds(raw)
    begins = np.r_[0, starts]
    place = np.arange(len(raw)) - np.repeat(begins, np.diff(np.r_[begins, len(raw)]))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(mixed((place << 8 | raw).astype(np.uint64) + np.uint64(1)), out=total[1:])
    return mixed(total[ends] - total[starts])


def stretches(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, anchor position, first window and number of windows.

    Neighbouring windows with the same anchor make one stretch.
    """
    if len(words) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    runs = np.arange(len(words) - ANCHOR + 1)
    hashes = RangeHashes(words)
    anchors = hashes.of(runs, runs + ANCHOR)
    least, at = anchors, runs
    width, span = 1, WINDOW - ANCHOR + 1
    while width < span:  # the leftmost minimum over ever wider ranges
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, at = (np.where(later, least[step:], least[:-step]),
                     np.where(later, at[step:], at[:-step]))
        width += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)]
    at = at[first]
    content = hashes.of(first, last + WINDOW - 1) ^ mixed((at - first).astype(np.uint64))
    return anchors[at].view(np.int64), content.view(np.int64), at, first, last - first


def _set_apart(anchor: np.ndarray, content: np.ndarray, id: np.ndarray, doc: np.ndarray,
               at: np.ndarray, first: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """The stretches of a batch.  Those that it repeats are ``known``, and dealt out evenly."""
    order = np.lexsort((at, doc, id, content, anchor))
    anchor, content = anchor[order], content[order]
    known = np.r_[False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])]
    # Copies of one row are one document, not repeats of each other.
    same = np.r_[False, (doc[order][1:] == doc[order][:-1]) & (at[order][1:] == at[order][:-1])]
    return pd.DataFrame({
        "anchor": np.where(known, mixed(order.astype(np.uint64)).view(np.int64), anchor),
        "content": np.where(known, 0, content), "id": np.where(known, 0, id[order]),
        "doc": doc[order], "at": at[order], "first": first[order], "windows": windows[order],
        "known": known,
    })[~same]


def _single_windows(words: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """As :func:`stretches`, each window of the given stretches alone, with all its words as anchor."""
    starts = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(int(windows.sum()))
    hashes = RangeHashes(words).of(starts, starts + WINDOW).view(np.int64)
    return hashes, hashes, starts, starts, np.ones_like(starts)


def _find_stretches(frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The stretches of each text; those around ``frequent`` anchors as single windows."""
    def of_text(text: str | None) -> tuple[np.ndarray, ...]:
        words = word_hashes(text)
        found = stretches(words)
        common = np.isin(found[0], frequent)
        if not common.any():
            return found
        single = _single_windows(words, found[3][common], found[4][common])
        return tuple(np.concatenate([f[~common], s]) for f, s in zip(found, single, strict=True))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [of_text(t) for t in batch["text"]]
            counts = [len(f[0]) for f in found]
            if not sum(counts):
                continue
            anchor, content, at, first, windows = map(np.concatenate, zip(*found, strict=True))
            id, doc = (np.repeat(batch[c].to_numpy(np.int64), counts) for c in ("id", "doc"))
            yield _set_apart(anchor, content, id, doc, at, first, windows)

    return find


def frequent_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors with at least one ``FREQUENT``-th of all stretches in a sample: that many at most."""
    sample = texts.where(F.pmod(F.xxhash64(F.lit("sample"), "doc"), F.lit(SAMPLED)) == 0)
    counts = materialize(sample.mapInPandas(_find_stretches(np.empty(0, np.int64)), STRETCH).groupBy(
        "anchor").count(), "anchors")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.where(F.col("count") >= max(3, total / FREQUENT)).select("anchor").collect()
    return np.array([r.anchor for r in found], np.int64)


def _judge_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of stretches sorted by anchor and content: what is known, and what is to be compared.

    However common an anchor is, only two rows are held: the last one, and the
    anchor's first one until a second content shows that it is to be compared.
    ``many`` is true once for each anchor with more than ``COMPARED`` contents.
    """
    last = waiting = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if last is None else pd.concat([last[0], batch])
        anchor, content, doc, at, known = (
            rows[c].to_numpy() for c in ("anchor", "content", "doc", "at", "known"))
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new = new_anchor | np.r_[True, content[1:] != content[:-1]]
        copy = np.r_[False, (doc[1:] == doc[:-1]) & (at[1:] == at[:-1])] & ~new
        starts, number, total = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1, np.cumsum(new)
        nth = total - total[starts][number] + 1
        if last is not None:
            nth[number == 0] += last[1] - 1
        several = nth[np.r_[starts[1:], len(nth)] - 1] > 1
        keep = (known | ~new | several[number]) & ~copy
        keep[0] &= last is None  # otherwise judged with the batch before
        result = rows.drop(columns="content").assign(
            known=known | ~new, many=new & (nth == COMPARED + 1))
        if waiting is not None and several[0]:
            yield waiting
        if last is None or several[0] or len(starts) > 1:
            waiting = None if several[-1] else result[starts[-1]:starts[-1] + 1]
        last = rows[-1:], nth[-1]
        yield result[keep]


class SuffixAutomaton:
    """All word sequences of the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last, self.texts = [-1], [0], 0, 0

    def _append(self, word: int) -> None:
        following, link, length = self.next, self.link, self.length
        new, at = len(following), self.last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if length[target] != length[at] + 1:
                twin = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = twin
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = twin
                    at = link[at]
                target = twin
            link[new] = target
        self.last = new

    def add(self, words: Iterable[int]) -> None:
        for word in words:
            self._append(word)
        self.texts += 1
        self._append(-self.texts)  # hashes are not negative, so no match runs across texts

    def matches(self, words: Iterable[int]) -> Iterator[int]:
        """The matching statistic: the longest match that ends at each word."""
        state, size = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield size


def _spans(doc: int, first: int, matches: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """The windows that end where a match is long enough, neighbours joined."""
    start = end = -1
    for i, size in enumerate(matches):
        if size >= WINDOW:
            window = first + i - WINDOW + 1
            if window != end:
                if start >= 0:
                    yield doc, start, end - start
                start = window
            end = window + 1
    if start >= 0:
        yield doc, start, end - start


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream the stretches, sorted by anchor and place, through their forerunners' automaton.

    Rows without words are single windows under a hash of their own.
    """
    current, automaton, before, place = None, SuffixAutomaton(), None, None
    for batch in batches:
        found = []
        for anchor, doc, at, first, known, packed in zip(
                *(batch[c] for c in ("anchor", "doc", "at", "first", "known", "words")), strict=True):
            new = anchor != current
            if not new and place == (doc, at):
                continue  # a copy of the row before, which is the same document
            place = doc, at
            if new:
                current, automaton, before = anchor, SuffixAutomaton(), None
            if packed is None:
                if known or not new:
                    found.append((doc, first, 1))
                continue
            words = np.frombuffer(packed, np.uint64).tolist()
            if before is not None:
                automaton.add(before)
                found.extend(_spans(doc, first, automaton.matches(words)))
            before = words
        yield pd.DataFrame(found, columns=["doc", "first", "windows"])


def _cut_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each wanted stretch, or its single windows where its anchor has too many."""
    names = ["anchor", "id", "doc", "at", "first", "known", "words"]
    for batch in batches:
        rows, single = [], []
        for id, doc, text, wanted in zip(batch["id"], batch["doc"], batch["text"], batch["wanted"],
                                         strict=True):
            words = word_hashes(text)
            for w in wanted:
                own = words[w["first"]:w["first"] + w["windows"] + WINDOW - 1]
                if w["many"]:
                    hashes, _, starts, _, _ = _single_windows(
                        own, np.zeros(1, np.int64), np.array([w["windows"]]))
                    single.append((hashes, np.full(len(starts), id), np.full(len(starts), doc),
                                   starts + w["first"]))
                else:
                    rows.append((w["anchor"], id, doc, w["at"], w["first"], False, own.tobytes()))
        yield pd.DataFrame(rows, columns=names)
        if single:
            hashes, ids, docs, first = map(np.concatenate, zip(*single, strict=True))
            yield _set_apart(hashes, hashes, ids, docs, first, first, np.ones_like(first)).assign(
                words=None)[names]


def without_windows(text: str | None, first: np.ndarray, windows: np.ndarray,
                    keep_spacing: bool) -> tuple[str | None, int, int]:
    """The text without the words of the windows, its number of words, and how many went."""
    source = (text or "").encode("utf-8", "surrogatepass")
    starts, ends = word_bounds(np.frombuffer(source, np.uint8))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + windows + WINDOW - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    if not keep_spacing:
        words = source.split()
        if gone.any():
            words = [words[i] for i in np.flatnonzero(~gone)]
        return b" ".join(words).decode("utf-8", "surrogatepass"), len(starts), int(gone.sum())
    if gone.any():
        edge = np.diff(np.r_[False, gone, False].astype(np.int8))
        bounds = np.r_[starts, len(source)]
        cuts = zip(np.r_[0, bounds[np.flatnonzero(edge < 0)]],
                   np.r_[bounds[np.flatnonzero(edge > 0)], len(source)], strict=True)
        text = b"".join(source[a:b] for a, b in cuts).decode("utf-8", "surrogatepass")
    return text, len(starts), int(gone.sum())


def remove_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                   keep_spacing: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and two more columns.

    A word goes if a window of 20 words that covers it also starts earlier: in a row
    with a smaller id, or earlier in the same text.  Windows are judged on the
    texts as given.  ``n_words`` and ``n_removed`` count words (columns of these
    names are replaced).  With ``keep_spacing`` the white space between kept
    words stays, and texts that lose nothing are unchanged, null included;
    without it kept words are joined by single spaces and null becomes empty.

    Ids are whole numbers, null before all others.  Rows with the same id are
    ordered by a hash of their text; rows with the same id and text count as one
    document and have the same result.
    """
    order = F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(F.struct("*").alias("row"), order.alias("id"),
                        F.xxhash64(order, F.col(text)).alias("doc"), F.col(text).alias("text"))
    texts = keyed.select("id", "doc", "text")
    marks = materialize(
        texts.mapInPandas(_find_stretches(frequent_anchors(texts)), STRETCH)
        .repartition("anchor").sortWithinPartitions("anchor", "content", "id", "doc", "at")
        .mapInPandas(_judge_anchors, MARK), "passage-marks")
    common = marks.where("many").select("anchor", "many")
    wanted = marks.where("not known").drop("many").join(common, "anchor", "left").groupBy(
        "doc").agg(F.collect_list(F.struct(
            "anchor", "at", "first", "windows", F.coalesce("many", F.lit(False)).alias("many"))
        ).alias("wanted"))
    partly = (
        texts.join(wanted, "doc")
        .mapInPandas(_cut_stretches, "anchor long, id long, doc long, at int, first int, "
                                     "known boolean, words binary")
        .repartition("anchor").sortWithinPartitions("anchor", "id", "doc", "at")
        .mapInPandas(_compare, "doc long, first int, windows int")
    )
    spans = (
        marks.where("known").select("doc", "first", "windows").unionByName(partly)
        .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "windows"))).alias("spans"))
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, firsts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        nothing = np.empty(0, np.int64)
        return pd.DataFrame(
            [without_windows(t, *((nothing, nothing) if f is None else
                                  (f.astype(np.int64), w.astype(np.int64))), keep_spacing)
             for t, f, w in zip(texts, firsts, windows, strict=True)],
            columns=["text", "n_words", "n_removed"])

    done = keyed.join(spans, "doc", "left").withColumn(
        "cut", cut("text", F.col("spans.first"), F.col("spans.windows")))
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(
        *[F.col("cut.text").alias(c) if c == text else F.col("row").getField(c).alias(c)
          for c in names], "cut.n_words", "cut.n_removed")
