"""Pack tokenised examples into fixed-length training sequences.

Each sequence is a bin with three limits that hold at once: tokens, segments
(pieces of examples) and loss-bearing tokens.  A bin is filled by the
dot-product heuristic of vector bin packing: of all waiting examples that fit,
the one whose demand points most along the bin's remaining capacity goes in.
When none fits, one example is cut so that the bin ends full.

Every task packs its own rows while it reads them.  It holds a window of
waiting examples and no more, so its memory does not depend on the input.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)
WORDS_KEPT = 300_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many examples wait to be placed."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096
    waiting: int = 512


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    Right for tokenizers that compose characters, lower-case one by one, never
    join characters across white space, nor letters with other characters, and
    mark the end of each run of letters: the ids of a text are then those of
    its words, one after the other.  Special tokens are recognised as the
    tokenizer itself does.  Ids are returned as little-endian unsigned 32-bit
    bytes.

    Remembers up to ``words_kept`` words in each of two generations; others
    are encoded again when they come back.
    """

    def __init__(self, path: str, words_kept: int = WORDS_KEPT) -> None:
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.normalizer = normalizers.Sequence([])  # texts come normalised
        self.tokenizer.encode_special_tokens = True  # what is left of their strings is ordinary text
        self.words_kept = words_kept
        special = {str(token): i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # Words are in lower case, so keys in upper case are free.
        self.special_ids = {token.upper(): np.asarray([i], dtype="<u4").tobytes() for token, i in special.items()}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.mark = np.zeros_like(self.ends)
        self.mark[self.tokenizer.encode(MARK, add_special_tokens=False).ids] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = pc.split_pattern(pa.array(map(self._plain, texts), pa.large_string()), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self.known) + len(words) > self.words_kept:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        self._learn(new)
        ids = pa.array(map(self.known.__getitem__, words), pa.large_binary()).take(coded.indices)
        _, starts, data = ids.buffers()
        starts = np.frombuffer(starts, "i8")[split.offsets.to_numpy()].tolist()
        return [data[start:end].to_pybytes() if start < end else b"" for start, end in zip(starts, starts[1:])]

    def _plain(self, text: str) -> str:
        """The normalised text, in which single spaces part the words."""
        if "<" not in text or not self.special:
            return _plain(text)
        parts = self.special.split(text)
        return " ".join(part.upper() if i % 2 else _plain(part) for i, part in enumerate(parts))

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text."""
        self._learn_joined([w for w in words if w.isalpha()], " ", self.ends, 4)
        others = []
        for word in (w for w in words if not w.isalpha()):
            if word in self.special_ids:
                self.known[word] = self.special_ids[word]
            elif MARK in word:
                self.known[word] = self._ids(word).tobytes()
            else:
                others.append(word)
        self._learn_joined(others, f" {MARK} ", self.mark, 0)

    def _learn_joined(self, words: list[str], between: str, ends: np.ndarray, kept: int) -> None:
        """Encode words with ``between`` after each.  An id in ``ends`` closes a word; ``kept`` of its bytes belong to it."""
        for at in range(0, len(words), 256):
            part = words[at : at + 256]
            ids = self._ids(between.join([*part, ""]))
            data, closed = ids.tobytes(), 4 * np.flatnonzero(ends[ids])
            starts = [0, *(closed + 4).tolist()]
            self.known.update(zip(part, [data[a:b] for a, b in zip(starts, (closed + kept).tolist())], strict=True))

    def _ids(self, text: str) -> np.ndarray:
        # One text at a time, as batches would start threads that compete with other tasks.
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


MARK = "\x01"  # encoded alone, as a single id
WORD_END = "</w>"

# A comma or stop behind a character that is no letter or number, with which it forms one run.
# It starts with what is rare, as looking back is slow.
_CLOSING = re.compile(r"[,.]\s(?<=[^\w\s]..|[\x1c-\x1f_]..)", re.DOTALL)


def _plain(text: str) -> str:
    """The normalised text, with fewer distinct words and the same ids.

    The tokenizer lower-cases, and parts a comma or stop from the word before.
    """
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # lower() alone looks at a sigma's place
    text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ") + " "
    if not _CLOSING.search(text):
        text = text.replace(", ", " , ").replace(". ", " . ")
    return text


class Packer:
    """Places examples into sequences; yields the pieces of each closed sequence."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits = limits
        self.next_sequence = first_sequence
        self.scale = 1.0 / np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.examples: list[tuple[int, bytes, int]] = []  # id, ids, tokens without loss in front
        self.begun = np.zeros(0, dtype=np.int64)  # tokens placed so far
        self.left = np.zeros(0, dtype=np.int64)  # tokens still to place
        self.quiet = np.zeros(0, dtype=np.int64)  # of those, tokens without loss

    def add(self, examples: list[tuple[int, bytes, int]]) -> None:
        size = np.array([len(ids) // 4 for _, ids, _ in examples], dtype=np.int64)
        prompt = np.array([p for _, _, p in examples], dtype=np.int64)
        self.examples += examples
        self.begun = np.concatenate([self.begun, np.zeros(len(size), dtype=np.int64)])
        self.left = np.concatenate([self.left, size])
        self.quiet = np.concatenate([self.quiet, np.minimum(prompt, size)])

    def pack(self, until: int) -> Iterator[tuple]:
        """Close sequences while more than ``until`` examples wait."""
        while (self.left > 0).sum() > until:
            yield from self._close(self._fill())
            if (self.left > 0).mean() < 0.5:
                self._forget_placed()
        self._forget_placed()

    def _forget_placed(self) -> None:
        open_ = np.flatnonzero(self.left > 0)
        self.examples = [self.examples[i] for i in open_]
        self.begun, self.left, self.quiet = self.begun[open_], self.left[open_], self.quiet[open_]

    def _fill(self) -> list[tuple[int, int, int, int]]:
        """One sequence as (example, start, length, loss tokens)."""
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        pieces = []
        while room[0] > 0 and room[1] > 0:
            loss = self.left - self.quiet
            fits = (self.left > 0) & (self.left <= room[0]) & (loss <= room[2])
            if fits.any():
                weight = room * self.scale * self.scale
                gain = np.where(fits, self.left * weight[0] + weight[1] + loss * weight[2], -1.0)
                chosen = int(gain.argmax())
                length = int(self.left[chosen])
            else:
                # The part of each example that fits; the longest example gives it.
                part = np.minimum(np.minimum(self.left, room[0]), self.quiet + room[2])
                if not (part > 0).any():
                    break
                chosen = int(np.where(part == part.max(), self.left, 0).argmax())
                length = int(part[chosen])
            quiet = min(int(self.quiet[chosen]), length)
            pieces.append((chosen, int(self.begun[chosen]), length, length - quiet))
            self.begun[chosen] += length
            self.left[chosen] -= length
            self.quiet[chosen] -= quiet
            room -= (length, 1, length - quiet)
        return pieces

    def _close(self, pieces: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
        """Number the pieces of a sequence.

        A sequence that could not be filled is divided into sequences whose
        lengths are powers of two, which need no padding.
        """
        total = sum(length for _, _, length, _ in pieces)
        if total == self.limits.tokens:
            sizes = [total]
        else:
            sizes = [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
        offset = 0
        for example, start, length, loss in pieces:
            key, ids, _ = self.examples[example]
            quiet = length - loss
            while length:
                step = min(length, sizes[0] - offset)
                step_loss = step - min(step, quiet)
                crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + step)])
                yield key, start, step, crc, len(ids) // 4, self.next_sequence, offset, step_loss
                start, length, quiet, offset = start + step, length - step, quiet - (step - step_loss), offset + step
                if offset == sizes[0]:
                    sizes.pop(0)
                    self.next_sequence += 1
                    offset = 0


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    words_kept: int = WORDS_KEPT,
) -> DataFrame:
    """Pack the examples of ``docs`` into sequences, one row per placed piece.

    An example is the ids of its prompt (no loss), the ids of its text (loss)
    and ``end_id``.  Null texts and prompts count as empty, so such a row
    packs ``end_id`` alone; rows with a null or repeated key are packed like
    any other; an empty table gives no rows.  Other columns are not read.

    ``start`` counts the ids of the example before the piece, ``offset`` those
    of the sequence.  A smaller ``words_kept`` takes less memory and more time;
    the result is the same.  Offsets have no gaps.  Equal input files give equal
    sequences, also after a task is repeated.
    """
    columns = [F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")]
    columns.append((F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")).alias("prompt"))
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, words_kept)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        for part in (part for batch in batches for part in _parts(batch)):
            texts = encoder.encode(part["text"].to_pylist())
            prompts = encoder.encode(part["prompt"].to_pylist())
            examples = [(k, p + t + end, len(p) // 4) for k, p, t in zip(part["key"].to_pylist(), prompts, texts)]
            for at in range(0, len(examples), limits.waiting):
                packer.add(examples[at : at + limits.waiting])
                yield _batch(packer.pack(limits.waiting))
        yield _batch(packer.pack(0))

    return docs.select(*columns).mapInArrow(rows, PIECES)


def _parts(batch: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``size`` bytes; a longer text is a part of its own."""
    lengths = pc.add(pc.binary_length(batch["text"]), pc.binary_length(batch["prompt"])).to_numpy()
    part = np.cumsum(lengths, dtype="i8") // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _batch(pieces: Iterator[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = list(zip(*pieces)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def word_tokenizer_path(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
