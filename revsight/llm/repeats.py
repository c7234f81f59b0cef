"""Remove byte strings that the corpus holds already, found by fingerprints.

Comparing the string at every position would move many times the corpus.  So
each threshold-long window is known by one of its short strings, the one with
the smallest hash.  Equal windows pick the same one, hence a window whose
pick repeats nowhere is unique.  Neighbouring windows with one pick form a
segment; equal segments settle all their windows at once.  Only where segments
share a pick but differ, as at the edges of copied passages, are single
windows compared, by a hash of the hashes of their two halves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm import blocks as b

ANSWERS = "block int, gone binary, unclear binary, windows binary"  # hashes whose strings an earlier block holds


@dataclass
class Segments:
    """Runs of windows with one pick, in the order of their texts."""

    text: np.ndarray  # which text of the block
    first: np.ndarray  # offset of the first window
    count: np.ndarray  # of windows
    pick: np.ndarray
    content: np.ndarray


def _segments(texts: list[bytes], length: int, short: int) -> Segments:
    parts = []
    for low, high in b.slices(texts):
        data = np.frombuffer(b"".join(texts[low:high]), dtype=np.uint8)
        if len(data) < length:
            continue
        hashes = b.SubstringHashes(data)
        ranks = hashes.all_of_length(short)
        # The lower bits hold the position: the smallest value names the first smallest rank.
        place_bits = np.uint64(len(ranks).bit_length())
        places = np.arange(len(ranks), dtype=np.uint64)
        least = (ranks >> place_bits << place_bits) | places
        width, reach = length - short + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
        picks = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)

        ends = np.cumsum([len(t) for t in texts[low:high]])
        text = np.searchsorted(ends, np.arange(len(picks)), side="right")
        windows = np.flatnonzero(np.arange(len(picks)) + length <= ends[text])
        if not len(windows):
            continue
        new = np.flatnonzero((np.diff(windows) != 1) | (np.diff(picks[windows]) != 0)) + 1
        first = windows[np.concatenate([[0], new])]
        last = windows[np.concatenate([new - 1, [len(windows) - 1]])]
        pick = picks[first]
        # Segments are equal if their bytes are and the pick stands at the same place.
        content = hashes.of(first, last + length) + (pick - first).astype(np.uint64)
        starts = ends - [len(t) for t in texts[low:high]]
        parts.append((text[first] + low, first - starts[text[first]], last - first + 1, ranks[pick], b.mixed(content)))
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return Segments(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Segments(*(np.concatenate(column) for column in zip(*parts)))


@dataclass
class Firsts:
    """Distinct values in a block: where each comes first, and the group of every row."""

    rows: np.ndarray
    group: np.ndarray


def _firsts(values: np.ndarray) -> Firsts:
    _, rows, group = np.unique(values, return_index=True, return_inverse=True)
    return Firsts(rows, group.ravel())


def _any(group: np.ndarray, flags: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount(group[flags], minlength=groups) > 0


class Block:
    """The texts of one block, with what it can tell about them by itself."""

    def __init__(self, rows: pd.DataFrame, length: int, short: int, buckets: int) -> None:
        rows = rows.sort_values(["doc_id", "text"], kind="stable")
        self.length, self.buckets = length, buckets
        self.ids = rows["doc_id"].to_numpy()
        self.texts = rows["text"].tolist()
        self.found = _segments(self.texts, length, short)
        self.codes = b.codes(self.found.pick, buckets)
        self.picks = _firsts(self.codes)
        same = self.found.content == self.found.content[self.picks.rows][self.picks.group]
        self.unclear = _any(self.picks.group, ~same, len(self.picks.rows))

    def settle(self, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Which windows repeat an earlier one, as far as known here.

        Returns these windows as (text, offset), and the other windows of
        unclear segments, each content once and with its hash, to be compared
        across blocks.
        """
        codes, found = self.codes[self.picks.rows], self.found
        unclear = self.unclear | np.isin(codes, b.unpacked(answers["unclear"], "<u8"))
        gone = np.isin(codes, b.unpacked(answers["gone"], "<u8"))
        first = np.zeros(len(found.text), dtype=bool)
        first[self.picks.rows] = True
        group = self.picks.group
        removed = np.flatnonzero(~unclear[group] & (gone[group] | ~first))
        text, offset = _windows(found, removed)

        open_text, open_offset = _windows(found, np.flatnonzero(unclear[group]))
        halves = self._halves(open_text, open_offset)
        firsts = _firsts(halves[0] ^ b.mixed(halves[1]))
        later = np.ones(len(open_text), dtype=bool)
        later[firsts.rows] = False
        rows = np.sort(firsts.rows)
        code = halves[0][rows] ^ b.mixed(halves[1][rows])
        left = {"text": open_text[rows], "offset": open_offset[rows], "code": code}
        return np.concatenate([text, open_text[later]]), np.concatenate([offset, open_offset[later]]), left

    def _halves(self, text: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """The hashes of both halves of each window."""
        half = self.length // 2
        ranks = np.zeros((2, len(text)), dtype=np.uint64)
        for low, high in b.slices(self.texts):
            here = slice(*np.searchsorted(text, [low, high]))
            if here.start == here.stop:
                continue
            starts = np.cumsum([0] + [len(t) for t in self.texts[low:high]])
            hashes = b.SubstringHashes(np.frombuffer(b"".join(self.texts[low:high]), dtype=np.uint8))
            at = starts[text[here] - low] + offset[here]
            ranks[0, here] = hashes.of(at, at + half)
            ranks[1, here] = hashes.of(at + half, at + self.length)
        return ranks


def _windows(found: Segments, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the chosen segments as (text, offset)."""
    count = found.count[chosen]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(found.text[chosen], count), np.repeat(found.first[chosen], count) + nth


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, short: int = 32
) -> DataFrame:
    """One row per row of ``docs``: its UTF-8 bytes without repeated strings.

    Every byte goes that lies in a string of ``length`` bytes which also
    starts earlier: in a text with a smaller id, or earlier in the same text.
    Strings may overlap, never cross texts, and are judged on the input.
    Null texts are empty.  Of rows that share an id, the smaller text counts
    as earlier; a null id comes first.  An empty table gives no rows; other
    columns are not read.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the remaining bytes.
    """
    texts, block_count = b.text_blocks(docs, key, text)
    buckets = min(block_count, b.MOST_BUCKETS)

    def send_picks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, length, short, buckets)
        at = np.sort(block.picks.rows)  # in order of texts, whose ids then pack well
        columns = {
            "code": block.codes[at].astype("<u4"),
            "content": block.found.content[at],
            "unclear": block.unclear[block.picks.group[at]].astype("u1"),
            "doc": block.ids[block.found.text[at]],
        }
        return b.packed("bucket", (block.codes[at] >> np.uint64(32)).astype("int32"), columns).assign(block=key[0])

    def compare_picks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        code = b.unpacked(rows["code"], "<u4").astype(np.uint64) | np.uint64(int(key[0]) << 32)
        block = b.repeated_for(rows["code"], rows["block"], "<u4")
        content, unclear = b.unpacked(rows["content"], "<u8"), b.unpacked(rows["unclear"], "u1").astype(bool)
        order = np.lexsort((b.unpacked(rows["doc"], "<i8"), code))
        code, block, content, unclear = code[order], block[order], content[order], unclear[order]
        firsts = _firsts(code)
        shared = (np.bincount(firsts.group, minlength=len(firsts.rows)) > 1)[firsts.group]
        differs = unclear | (content != content[firsts.rows][firsts.group])
        unclear = shared & _any(firsts.group, differs, len(firsts.rows))[firsts.group]
        gone = shared & ~unclear
        gone[firsts.rows] = False
        answers = [
            b.packed("block", block[flags], {name: code[flags]}) for name, flags in (("gone", gone), ("unclear", unclear))
        ]
        return pd.concat(answers).reindex(columns=ANSWER_COLUMNS)

    def send_windows(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, length, short, buckets)
        _, _, left = block.settle(answers)
        bucket = ((left["code"] >> np.uint64(32)) % np.uint64(buckets)).astype("int32")
        columns = {"code": left["code"], "doc": block.ids[left["text"]]}
        return b.packed("bucket", bucket, columns).assign(block=rows["block"].iloc[0])

    def compare_windows(rows: pd.DataFrame) -> pd.DataFrame:
        code = b.unpacked(rows["code"], "<u8")
        block = b.repeated_for(rows["code"], rows["block"], "<u8")
        order = np.lexsort((b.unpacked(rows["doc"], "<i8"), code))
        code, block = code[order], block[order]
        later = np.ones(len(code), dtype=bool)
        later[_firsts(code).rows] = False
        return b.packed("block", block[later], {"windows": code[later]}).reindex(columns=ANSWER_COLUMNS)

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, length, short, buckets)
        text, offset, left = block.settle(answers)
        told = np.isin(left["code"], b.unpacked(answers["windows"], "<u8"))
        text = np.concatenate([text, left["text"][told]])
        offset = np.concatenate([offset, left["offset"][told]])
        order = np.argsort(text, kind="stable")
        text, offset = text[order], offset[order]
        cuts = np.searchsorted(text, np.arange(len(block.texts) + 1))
        out = [_without(t, offset[cuts[i] : cuts[i + 1]], length) for i, t in enumerate(block.texts)]
        frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return frame.assign(doc_id=block.ids)

    picks = texts.groupBy("block").applyInPandas(
        send_picks, "bucket int, block int, code binary, content binary, unclear binary, doc binary"
    )
    answers = picks.groupBy("bucket").applyInPandas(compare_picks, ANSWERS)
    windows = (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(send_windows, "bucket int, block int, code binary, doc binary")
    )
    answers = answers.unionByName(windows.groupBy("bucket").applyInPandas(compare_windows, ANSWERS))
    kept = (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return kept.withColumn("doc_id", b.id_or_null("doc_id"))


ANSWER_COLUMNS = [c.split()[0] for c in ANSWERS.split(", ")]


def _without(text: bytes, windows: np.ndarray, length: int) -> tuple[int, int, int, bytes]:
    """A text's size, removed bytes and runs, and what stays when the windows go."""
    if not len(windows):
        return len(text), 0, 0, text
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return len(text), int(gone.sum()), runs, kept


def kept_digests(kept: DataFrame) -> DataFrame:
    """The counts of ``remove_repeats`` with a digest in place of the remaining bytes."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
