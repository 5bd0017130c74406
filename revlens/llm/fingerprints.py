"""Document fingerprints by a Merkle tree over sections, paragraphs and phrases.

A paragraph is a line. A section ends at a blank line, or after a paragraph
whose digest ends in certain bits, so that an insertion moves no later
section's bounds. Paragraphs are cut into phrases of about eight words in the
same way. Each node's digest covers its children, so equal roots mean equal
texts, and only branches that differ need a look to locate an edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import text_bytes, word_hashes, word_starts

#: One word in so many ends a phrase, one paragraph in so many a section.
PHRASE_WORDS = 8
SECTION_PARAGRAPHS = 8
#: A phrase ends at the latest after so many words.
LONGEST_PHRASE = 64
#: Hexadecimal digits of a phrase's digest that a fingerprint shows.
PHRASE_DIGITS = 6
ROOT_DIGITS = 32
DIGEST_SIZE = ROOT_DIGITS // 2


class Level(NamedTuple):
    """Digests of all nodes of one level and where their children end."""

    digests: list[bytes]
    ends: list[int]


class Tree(NamedTuple):
    """A text's tree. The ends of phrases are bytes of its UTF-8 form."""

    root: bytes
    sections: Level
    paragraphs: Level
    phrases: Level


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=DIGEST_SIZE).digest()


_BLANK_LINE = _digest(_digest(b"\n"))


def _parents(children: list[bytes], ends: list[int]) -> Level:
    parts = zip([0, *ends], ends)
    return Level([_digest(b"".join(children[start:end])) for start, end in parts], ends)


def merkle_tree(text: bytes) -> Tree:
    lines = np.flatnonzero(np.frombuffer(text + b"\n", np.uint8) == 10) + 1
    lines[-1] -= 1
    ends = np.unique(np.concatenate([_phrase_ends(text), lines]))
    ends = ends[ends > 0]
    starts = [0, *ends.tolist()]
    phrases = Level([_digest(text[i:j]) for i, j in zip(starts, starts[1:])], starts[1:])
    paragraphs = _parents(phrases.digests, np.searchsorted(ends, lines, "right").tolist())
    last = len(lines)
    section_ends = [
        number
        for number, digest in enumerate(paragraphs.digests, 1)
        if number == last or digest == _BLANK_LINE or digest[-1] % SECTION_PARAGRAPHS == 0
    ]
    sections = _parents(paragraphs.digests, section_ends)
    return Tree(_digest(b"".join(sections.digests)), sections, paragraphs, phrases)


def _phrase_ends(text: bytes) -> np.ndarray:
    """Where phrases end: before the word that follows one with certain hash bits."""
    starts = word_starts(text)
    last = np.flatnonzero(word_hashes(text)[:-1] % np.uint64(PHRASE_WORDS) == 0) + 1
    bounds = np.concatenate([[0], last, [len(starts)]])
    long = np.flatnonzero(np.diff(bounds) > LONGEST_PHRASE)
    more = [np.arange(bounds[i] + LONGEST_PHRASE, bounds[i + 1], LONGEST_PHRASE) for i in long]
    return starts[np.concatenate([last, *more]).astype(np.int64)]


def fingerprint(tree: Tree) -> str:
    """The root's digest, a colon, and the short digests of all phrases in order."""
    digests = np.frombuffer(b"".join(tree.phrases.digests), np.uint8).reshape(-1, DIGEST_SIZE)
    return f"{tree.root.hex()}:{digests[:, : PHRASE_DIGITS // 2].tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1."""
    if one[:ROOT_DIGITS] == other[:ROOT_DIGITS]:
        return 1.0
    counts = []
    for text in (one, other):
        digits = np.frombuffer(bytes.fromhex(text[ROOT_DIGITS + 1 :]), np.uint8)
        phrases = digits.reshape(-1, PHRASE_DIGITS // 2) @ (256 ** np.arange(PHRASE_DIGITS // 2))
        counts.append(np.unique(phrases, return_counts=True))
    (left, left_counts), (right, right_counts) = counts
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    shared = np.minimum(left_counts[i], right_counts[j]).sum()
    return float(2 * shared / (left_counts.sum() + right_counts.sum()))


def edited_spans(before: Tree, after: Tree) -> list[tuple[int, int]]:
    """Byte ranges of the new text whose phrases the old one lacks.

    Walks down only from nodes whose digest the old tree has not got on the
    same level; neighbouring ranges are joined.
    """
    if before.root == after.root:
        return []
    nodes = range(len(after.sections.digests))
    for old, new in zip(before[1:], after[1:]):
        known = set(old.digests)
        changed = [node for node in nodes if new.digests[node] not in known]
        spans = [(new.ends[node - 1] if node else 0, new.ends[node]) for node in changed]
        nodes = [child for start, end in spans for child in range(start, end)] if new is not after.phrases else []
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and joined[-1][1] == start:
            start = joined.pop()[0]
        joined.append((start, end))
    return joined


def compare_versions(docs: DataFrame, text_column: str, versions: dict[str, str]) -> DataFrame:
    """Fingerprint a text and other versions of it, and say how alike they are.

    ``versions`` maps a name to the column that holds that version. Adds
    ``fingerprint`` and, for each name, ``NAME_fingerprint``, ``NAME_likeness``
    (0 to 1) and ``NAME_edits`` (byte ranges of that version which the text
    lacks). Null texts count as empty. Text columns are left out of the result;
    the others stay, unless they have the name of an added one.
    """
    added = ["fingerprint string"]
    for name in versions:
        added.append(f"{name}_fingerprint string")
        added.append(f"{name}_likeness double")
        added.append(f"{name}_edits array<struct<start:long,end:long>>")
    names = [field.split()[0] for field in added]
    texts = {text_column, *versions.values()}
    kept = [column for column in docs.columns if column not in texts and column not in names]
    docs = docs.select(
        *kept,
        F.col(text_column).alias("version_0"),
        *[F.col(column).alias(f"version_{i}") for i, column in enumerate(versions.values(), 1)],
    )
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [text_bytes(batch.column(f"version_{i}")) for i in range(len(versions) + 1)]
            rows = []
            recent: dict[bytes, tuple[Tree, str]] = {}
            for texts in zip(*columns):
                seen = {}
                for text in texts:
                    if text not in seen:
                        if text in recent:
                            seen[text] = recent[text]
                        else:
                            tree = merkle_tree(text)
                            seen[text] = (tree, fingerprint(tree))
                recent = seen
                tree, mark = seen[texts[0]]
                row = [mark]
                for text in texts[1:]:
                    other, other_mark = seen[text]
                    spans = [{"start": a, "end": b} for a, b in edited_spans(tree, other)]
                    row += [other_mark, likeness(mark, other_mark), spans]
                rows.append(row)
            values = list(zip(*rows)) if rows else [()] * len(names)
            types = [pa.string()] + [pa.string(), pa.float64(), span] * len(versions)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + [pa.array(v, t) for v, t in zip(values, types)],
                kept + names,
            )

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.select(*kept).schema]
    return docs.mapInArrow(compare, ", ".join(fields + added))
