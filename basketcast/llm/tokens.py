"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from basketcast.llm.spans import BLOCK, span_hashes, text_bytes

CACHED_WORDS = 600_000


class Encoder:
    """Ids of a column's texts, without added special tokens, exactly as the tokenizer's library gives them.

    A byte-level tokenizer never joins a letter with a following non-letter, nor another visible
    character with a following space, so texts are cut there and equal parts are encoded once; the
    ids of up to ``CACHED_WORDS`` parts stay in memory for later batches. Other tokenizers encode
    each text as it is.
    """

    def __init__(self, path: str):
        self.model = self.merge = None
        self.by_word = False
        if path.endswith(".model"):
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
        )
        self.added = re.compile(b"|".join(re.escape(t["content"].encode()) for t in spec.get("added_tokens", [])) or b"(?!)")
        if self.by_word:
            self.merge = _single_word_encoder(spec["model"])
            self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.flat, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.model:
            return self.model.encode(texts, num_threads=1) if texts else []
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts in a row, and the bounds of each text's ids. Null is empty."""
        if not self.by_word:
            found = self._encode(column.fill_null("").to_pylist())
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int64)
            return np.fromiter(chain.from_iterable(found), np.uint32, bounds[-1]), bounds
        data, bounds = text_bytes(column)
        raw, cut = data.tobytes(), _safe_cuts(data)
        for m in self.added.finditer(raw):
            cut[m.start() + 1 : m.end()] = False
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends, i = np.append(starts[1:], len(data)), 0
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + 4 * BLOCK, "right")))
            ids, sizes = self._parts(raw, data, starts[i:j], ends[i:j])
            found.append(ids)
            counts.append(sizes)
            i = j
        return np.concatenate(found), np.cumsum(np.concatenate(counts))[np.searchsorted(starts, bounds)]

    def _parts(self, raw: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        which, _ = pd.factorize(span_hashes(data, starts, ends))
        first = np.empty(which.max() + 1, np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        which = self._numbers([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])[which]
        counts, begins = self.sizes[which], np.cumsum(self.sizes) - self.sizes
        upto = np.cumsum(counts)
        return self.flat[np.repeat(begins[which] - upto + counts, counts) + np.arange(upto[-1])], counts

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the store, after encoding those that aren't in it."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self._forget()
        known = self.known
        missing = [w for w in words if w not in known]
        plain = [self.merge is not None and w.decode().removeprefix(" ").isalpha() for w in missing]
        found = iter(self._encode([w.decode() for w, p in zip(missing, plain) if not p]))
        new = [self.merge(w) if p else next(found) for w, p in zip(missing, plain)]
        known.update(zip(missing, range(len(known), len(known) + len(missing))))
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(new), np.uint32, int(sizes.sum()))])
        self.sizes = np.concatenate([self.sizes, sizes])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _single_word_encoder(model: dict):
    """A function from the bytes of one pre-split word to its ids, or None where ids aren't in merge order.

    The rank-based library merges the pair with the lowest id first, which is the same as the
    merge list's order only if the ids follow that list.
    """
    import tiktoken

    vocab = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [vocab["".join(p)] for p in pairs]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    if model.get("unk_token") or model.get("dropout") or model.get("ignore_merges") or order != sorted(order) or not all(c in vocab for c in byte_of):
        return None
    made = {"".join(p) for p in pairs} | byte_of.keys()
    ranks = {bytes(byte_of[c] for c in t): vocab[t] for t in made}
    if max(vocab[c] for c in byte_of) > min(order, default=256):
        return None
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece


def _letters(data: np.ndarray) -> np.ndarray:
    low = data | 32
    found = (low >= 97) & (low <= 122) & (data < 128)
    found[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return found


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks where parts may begin: at each ASCII non-letter after a letter, and at each U+0020 after
    another visible ASCII character."""
    cut, letter = np.zeros(len(data), bool), _letters(data)
    cut[1:] = letter[:-1] & ~letter[1:] & (data[1:] < 128)
    cut[1:] |= (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    return cut


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)
