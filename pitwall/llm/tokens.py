"""Token ids of texts, from a public tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from pitwall.llm.words import grouped, hash_words

#: Words whose ids a worker keeps, at about 30 bytes each; beyond that it starts anew.
KNOWN_WORDS = 1 << 20
ENCODED_AT_ONCE = 5_000
#: Text looked up at a time.
GROUP_BYTES = 2 << 20
#: Set between words that are encoded together; NUL has a token that no other text gives.
MARK = "\0"
#: ASCII punctuation from a letter or digit to the end of a word is a token run of its own.
ENDING = re.compile(rb"[!-/:-@\[-`{-~](?:(?<=[0-9A-Za-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*(?![^ \t-\r])")
#: Lower-case letters of Latin-1, which no normalisation changes.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class Encoder:
    """Encodes whole texts without special tokens.

    Where the tokenizer treats white space as a mere separator, folds case and takes punctuation
    after a word for itself, each distinct word is encoded once and then found by its 64-bit hash,
    which gives the same ids as encoding the text. Texts that may hold a special token, and all
    texts of other tokenizers, are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.special = {t.content[:2].encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.mark = self._ids(MARK)
        apart = [i for word in ("ab", "cd", ",", MARK, "!e", ".") for i in self._ids(word)]
        caseless = all(s.lower() == s.upper() for s in self.special)
        self.by_word = caseless and len(self.mark) == 1 and self._ids(f"ab  Cd,\n{MARK} !E.") == apart
        # Words of letters only need no normaliser; the last token of each carries the model's suffix.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        sample = "ab naïve größe"
        self.letters_alone = bool(suffix) and self.letters.encode(sample).ids == self._ids(sample)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _encoded(self, words: list[bytes], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        ids, sizes = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), ENCODED_AT_ONCE):
            some = [w.decode("utf-8", "replace") for w in words[at : at + ENCODED_AT_ONCE]]
            if letters:
                found = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
                ends = np.flatnonzero(self.last[found]) + 1
                sizes.append(np.diff(ends, prepend=0))
            else:
                found = np.array(self._ids("".join(f"{w} {MARK} " for w in some)), self.dtype)
                marks = np.flatnonzero(found == self.mark[0])
                sizes.append(np.diff(marks, prepend=-1) - 1)
                found = np.delete(found, marks)
            ids.append(found)
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add the ids of new words."""
        kinds = np.array([2 if b"\0" in w else 0 if self.letters_alone and LETTERS.fullmatch(w) else 1 for w in words], np.int8)
        order = np.argsort(kinds, kind="stable")
        of = [[words[i] for i in np.flatnonzero(kinds == k)] for k in range(3)]
        alone = [np.array(self._ids(w.decode("utf-8", "replace")), self.dtype) for w in of[2]]
        parts = [self._encoded(of[0], True), self._encoded(of[1], False), *((a, np.array([len(a)])) for a in alone)]
        sizes = np.concatenate([s for _, s in parts])
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *(i for i, _ in parts)])
        merged = np.concatenate([self.hashes, hashes[order]])
        by_hash = np.argsort(merged, kind="stable")
        self.hashes = merged[by_hash]
        self.first = np.concatenate([self.first, first])[by_hash]
        self.size = np.concatenate([self.size, sizes])[by_hash]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of every hash among the known words, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def _looked_up(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Known row of every word of the texts in turn, and where each text's words begin."""
        cut = [ENDING.sub(rb" \g<0>", t or b"") for t in texts]
        data = b"\n".join(cut)
        hashes, starts, ends = hash_words(data)
        bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in cut])]))
        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._find(distinct)
        if not known.all():
            if len(self.hashes) + np.count_nonzero(~known) > KNOWN_WORDS:
                self._forget()
                known[:] = False
            new = one[~known]
            self._learn(distinct[~known], [data[i:j].lower() for i, j in zip(starts[new].tolist(), ends[new].tolist())])
            at, _ = self._find(distinct)
        return at[which], bounds

    def _whole(self, text: bytes) -> bool:
        return not self.by_word or any(s in text for s in self.special)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian ids of ``dtype`` for each text; none for a null text."""
        found = []
        for i, j in grouped(texts, GROUP_BYTES):
            whole = {k: t for k, t in enumerate(texts[i:j]) if t and self._whole(t)}
            rows, bounds = self._looked_up([None if k in whole else t for k, t in enumerate(texts[i:j])])
            sizes = self.size[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.first[rows] - ends[:-1], sizes) + np.arange(ends[-1])]
            at = ends[bounds].tolist()
            found += [np.array(self._ids(whole[k].decode("utf-8", "replace")), self.dtype).tobytes() if k in whole else ids[a:b].tobytes()
                      for k, (a, b) in enumerate(zip(at[:-1], at[1:]))]
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, which keeps its known words from task to task."""
    return Encoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
