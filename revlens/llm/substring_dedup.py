"""Passages that an earlier document already has, by FM-indexes over shards.

Windows of 13 words are compared through anchors: the four-word sequence with
the smallest hash inside a window. Equal windows have equal anchors, so the
neighbouring windows of one anchor travel together as a segment. A window also
holds the five words before its anchor or the five after it, so only segments
of which one such sequence of nine words occurs in two documents are looked at.

Segments are dealt to shards by anchor. Each shard indexes its distinct
segments and streams them through the index: backward search finds all places
of every window, and with them the earliest document that holds it. A segment
that an earlier document has word for word repeats as a whole, without a search.

Anchors with very many segments would overfill a shard. Copies are set apart
from these first. If many different segments are left, their windows are
compared one by one, as keys of a distributed aggregation, with the same result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.fm_index import FMIndex
from revlens.llm.prefilter import flag_probable_matches
from revlens.llm.words import sequence_hashes, text_bytes, word_hashes, word_starts
from revlens.session import Scratch

WINDOW = 13
ANCHOR = 4
#: Words beside the anchor, on one of its sides, that every window holds.
BESIDE = (WINDOW - ANCHOR + 1) // 2
#: Segments expected in one shard, and the most that one anchor may bring to it.
#: Two such shards take some 100 MB of a task's memory.
SHARD_SIZE = 16_384
ANCHOR_LIMIT = 16_384

#: Most places of one anchor that a segment spans, which bounds its length.
ANCHOR_PLACES = 256

#: Bytes of text that are hashed at once, or a single longer text.
CHUNK_BYTES = 1 << 18

_SEGMENT = "anchor long, before long, after long, doc long, start int, stop int, words binary"


class Segments(NamedTuple):
    """Segments of several texts: the number of their text, hashes of their anchors, their first
    windows and the ones after their last, counted over the words of all texts.

    ``before`` and ``after`` are hashes of the anchor with the words on that
    side. They mean something only where ``has_before`` and ``has_after`` say
    that a window of the segment holds all of those words.
    """

    texts: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray
    after: np.ndarray
    has_before: np.ndarray
    has_after: np.ndarray


def segments_of(text: bytes, sizes: np.ndarray) -> Segments:
    """Segments of texts that lie one after the other in ``text`` and have ``sizes`` words."""
    words = word_hashes(text)
    hashes = sequence_hashes(words, ANCHOR)
    width = WINDOW - ANCHOR + 1
    owners = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(owners[WINDOW - 1 :] == owners[: max(len(owners) - WINDOW + 1, 0)])
    if not len(inside):
        return Segments(*[np.zeros(0, np.int64)] * 6, *[np.zeros(0, bool)] * 2)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    places = (windows.argmin(axis=1) + np.arange(len(windows)))[inside]
    first = np.append(0, np.flatnonzero(np.diff(places)) + 1)
    starts = inside[first]
    ends = inside[np.append(first[1:], len(inside)) - 1] + 1
    places = places[first]
    wide = sequence_hashes(words, ANCHOR + BESIDE).view(np.int64)
    return Segments(
        owners[starts],
        hashes[places].view(np.int64),
        starts,
        ends,
        wide[np.maximum(places - BESIDE, 0)],
        wide[np.minimum(places, len(wide) - 1)],
        starts <= places - BESIDE,
        ends - 1 + WINDOW >= places + ANCHOR + BESIDE,
    )


def join_runs(segments: Segments) -> Segments:
    """Join neighbouring segments that have the same anchor between the same words.

    A text that repeats a few words over and over has a segment for every repeat otherwise.
    """
    count = len(segments.anchors)
    keys = np.stack(
        [
            segments.texts,
            segments.anchors,
            np.where(segments.has_before, segments.before, 0),
            np.where(segments.has_after, segments.after, 0),
            segments.has_before + 2 * segments.has_after,
        ]
    )
    runs = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0))[:count])
    if len(runs) == count:
        return segments
    place = np.arange(count) - np.repeat(runs, np.diff(np.append(runs, count)))
    first = np.flatnonzero(place % ANCHOR_PLACES == 0)
    joined = Segments(*[column[first] for column in segments])
    return joined._replace(ends=segments.ends[np.append(first[1:], count) - 1])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Documents of a batch, some at a time: their ids, their words between single spaces, and how many each has."""
    docs, texts, sizes, length = [], [], [], 0
    for doc, text in zip(batch.column("doc").to_pylist(), text_bytes(batch.column("text"))):
        words = text.split()
        if len(words) >= WINDOW:
            docs.append(doc)
            texts.append(b" ".join(words))
            sizes.append(len(words))
            length += len(text)
        if length >= CHUNK_BYTES:
            yield np.array(docs), b" ".join(texts), np.array(sizes)
            docs, texts, sizes, length = [], [], [], 0
    if docs:
        yield np.array(docs), b" ".join(texts), np.array(sizes)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, text, sizes in _chunks(batch):
            segments = join_runs(segments_of(text, sizes))
            before, after = segments.has_before, segments.has_after
            sequences = np.append(segments.before[before], segments.after[after])
            owners = docs[np.append(segments.texts[before], segments.texts[after])]
            yield pa.RecordBatch.from_arrays([pa.array(sequences), pa.array(owners, pa.int64())], ["sequence", "doc"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, text, sizes in _chunks(batch):
            segments = join_runs(segments_of(text, sizes))
            places = np.append(word_starts(text), len(text) + 1)
            edges = zip(places[segments.starts].tolist(), (places[segments.ends + WINDOW - 1] - 1).tolist())
            first_words = (np.cumsum(sizes) - sizes)[segments.texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(segments.anchors),
                    pa.array(segments.before, mask=~segments.has_before),
                    pa.array(segments.after, mask=~segments.has_after),
                    pa.array(docs[segments.texts], pa.int64()),
                    pa.array(segments.starts - first_words, pa.int32()),
                    pa.array(segments.ends - first_words, pa.int32()),
                    pa.array([text[start:end] for start, end in edges], pa.binary()),
                ],
                ["anchor", "before", "after", "doc", "start", "stop", "words"],
            )


def earliest_documents(segments: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document that holds each window of all segments in turn, and each segment's number of windows."""
    split = [segment.split() for segment in segments]
    lengths = np.array([len(words) for words in split])
    symbols = {word: i for i, word in enumerate(dict.fromkeys(word for words in split for word in words), 1)}
    text = np.zeros(lengths.sum() + len(split), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    owners = np.repeat(docs, lengths + 1)
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    text[inside] = [symbols[word] for words in split for word in words]
    index = FMIndex(text, len(symbols) + 1, WINDOW)
    windows = lengths - WINDOW + 1
    first = np.cumsum(windows) - windows
    places = np.arange(windows.sum()) + np.repeat(starts - first, windows)
    patterns = np.lib.stride_tricks.sliding_window_view(text, WINDOW)[places]
    earliest = np.repeat(docs, windows)
    repeated, left, right = index.repeats(patterns)
    if len(repeated):
        ranges, chosen, which = np.unique(left, return_index=True, return_inverse=True)
        ordered = np.append(owners[index.places], np.iinfo(np.int64).max)
        bounds = np.stack([ranges, right[chosen]], axis=1).ravel()
        earliest[repeated] = np.minimum.reduceat(ordered, bounds)[::2][which]
    return earliest, windows


def _search_shard(shard: pa.Table) -> pa.Table:
    docs, starts, stops = (shard.column(name).to_numpy() for name in ("doc", "start", "stop"))
    contents = shard.column("words").to_pylist()
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(content, len(numbers)) for content in contents])
    owners = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(owners, which, docs)
    copied = docs > owners[which]
    earliest, sizes = earliest_documents(list(numbers), owners)
    begins = np.cumsum(sizes) - sizes
    late = earliest < np.repeat(owners, sizes)
    opens, closes = late.copy(), late.copy()
    opens[1:] &= ~late[:-1]
    closes[:-1] &= ~late[1:]
    opens[begins] = late[begins]
    closes[begins + sizes - 1] = late[begins + sizes - 1]
    firsts, lasts = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # Runs of late windows of each distinct segment, for every place where its first document has it.
    low, high = np.searchsorted(firsts, begins), np.searchsorted(firsts, begins + sizes)
    own = np.flatnonzero(~copied)
    counts = (high - low)[which[own]]
    rows = np.repeat(own, counts)
    runs = np.arange(counts.sum()) + np.repeat(low[which[own]] - np.cumsum(counts) + counts, counts)
    shift = starts[rows] - begins[which[rows]]
    return pa.table(
        {
            "doc": np.append(docs[copied], docs[rows]),
            "first": pa.array(np.append(starts[copied], firsts[runs] + shift), pa.int32()),
            "last": pa.array(np.append(stops[copied], lasts[runs] + shift), pa.int32()),
        }
    )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, docs, windows = [], [], []
        for doc, start, content in zip(*(batch.column(name).to_pylist() for name in ("doc", "start", "words"))):
            words = content.split()
            for window in range(len(words) - WINDOW + 1):
                joined = b" ".join(words[window : window + WINDOW])
                keys.append(hashlib.blake2b(joined, digest_size=16).digest())
                docs.append(doc)
                windows.append(start + window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(docs, pa.int64()), pa.array(windows, pa.int32())],
            ["key", "doc", "window"],
        )


def _crowded_anchors(segments: DataFrame) -> DataFrame:
    """Anchors with more segments than one of them may bring to a shard."""
    return segments.groupBy("anchor").count().where(F.col("count") > ANCHOR_LIMIT).select("anchor")


def _search(segments: DataFrame) -> DataFrame:
    """Repeated windows of the segments, dealt to shards by anchor."""
    shards = max(1, math.ceil(segments.count() / SHARD_SIZE))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    return segments.groupBy(shard).applyInArrow(_search_shard, "doc long, first int, last int")


def repeated_windows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Runs of windows that a smaller ``doc`` has too.

    ``first`` and ``last`` are the first words of the first window and of the
    one after the last.
    """
    docs = docs.where("doc IS NOT NULL")
    repeated = scratch.table(
        docs.mapInArrow(_sequences, "sequence long, doc long")
        .groupBy("sequence")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where("first < last")
        .select("sequence")
    )
    segments = docs.mapInArrow(_segments, _SEGMENT)
    for side in ("before", "after"):
        segments = flag_probable_matches(segments, side, repeated, f"{side}_repeats")
    segments = scratch.table(
        segments.where("before_repeats OR after_repeats").select("anchor", "doc", "start", "stop", "words")
    )
    anchors = scratch.table(_crowded_anchors(segments))
    if anchors.isEmpty():
        return _search(segments)

    segments = flag_probable_matches(segments, "anchor", anchors, "crowded")
    crowded = segments.where("crowded")
    earliest = crowded.groupBy("words").agg(F.min("doc").alias("earliest"))
    crowded = scratch.table(crowded.join(earliest, "words"))
    copies = crowded.where("earliest < doc").select("doc", "start", "stop")
    different = crowded.where("earliest = doc").select("anchor", "doc", "start", "stop", "words")
    anchors = scratch.table(_crowded_anchors(different))
    different = flag_probable_matches(different, "anchor", anchors, "crowded")
    single = different.where("crowded").mapInArrow(_single_windows, "key binary, doc long, window int")
    earliest = single.groupBy("key").agg(F.min("doc").alias("earliest"))
    late = single.join(earliest, "key").where("earliest < doc").select("doc", "window", F.col("window") + 1)
    return _search(segments.where("NOT crowded").union(different.where("NOT crowded")).drop("crowded")).union(copies).union(late)


def without_windows(text: bytes, starts: np.ndarray, windows: pa.StructArray) -> tuple[bytes, int]:
    """The text without the words of the given runs of windows, and how many words that takes."""
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, windows.field("first").to_numpy(), 1)
    np.add.at(depth, windows.field("last").to_numpy() + WINDOW - 1, -1)
    covered = np.cumsum(depth) > 0
    edges = np.flatnonzero(np.diff(np.append(False, covered)))
    places = [0, *np.append(starts, len(text))[edges].tolist(), len(text)]
    return b"".join(text[i:j] for i, j in zip(places[0::2], places[1::2])), int(covered.sum())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every passage of 13 words or more that a document with a smaller id has too.

    White space after a cut word goes with it; the rest of the text stays as it
    is. Two columns follow: ``n_words`` before the cut and ``n_removed``. Whether
    a passage repeats is judged on the input, not on what is left of it. Null and
    empty texts have no words and stay; a null id is never matched. Other columns
    stay, unless they have the name of an added one.
    """
    kept = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    docs = docs.select(*kept)
    plain = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    with Scratch(docs.sparkSession, "repeats") as scratch:
        repeats = scratch.result(
            repeated_windows(plain, scratch)
            .groupBy(F.col("doc").alias("repeating_id"))
            .agg(F.collect_set(F.struct("first", "last")).alias("repeated_windows"))
        )
    text_place = kept.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = batch.column(text_column).cast(pa.binary()).to_pylist(), [], []
            for row, windows in enumerate(batch.column("repeated_windows")):
                starts = word_starts(texts[row] or b"")
                sizes.append(len(starts))
                removed.append(0)
                if windows.is_valid:
                    texts[row], removed[-1] = without_windows(texts[row], starts, windows.values)
            columns = [batch.column(name) for name in kept]
            columns[text_place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], [*kept, "n_words", "n_removed"]
            )

    flagged = flag_probable_matches(docs, id_column, repeats.select("repeating_id"), "may_repeat")
    hit = flagged.where("may_repeat").join(repeats, F.col(id_column) == F.col("repeating_id"), "left")
    missed = flagged.where("NOT may_repeat").withColumn("repeated_windows", F.lit(None).cast("array<struct<first:int,last:int>>"))
    columns = [*kept, "repeated_windows"]
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return (
        hit.select(*columns)
        .union(missed.select(*columns))
        .mapInArrow(cut, f"{fields}, n_words long, n_removed long")
    )
