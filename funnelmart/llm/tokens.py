"""Token ids of whole texts from a vocabulary file, one word at a time.

The vocabulary splits at white space and at every change between letters and
other characters, so a text's ids are the ids of its words in a row. Words repeat,
so each worker encodes a word once and remembers it."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Runs of these letters are one piece to the vocabulary. They have one composed form,
# so marks that follow can be cut off and encoded by themselves.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]*")
MARKS = ".,;:!?"
REMEMBERED = 500_000  # parts of words a worker keeps before it starts afresh
CHUNK = 2_000


class WordEncoder:
    """Encodes batches of texts with a vocabulary whose words end in a marked token."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.ends[i] = token.endswith("</w>")
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. Null: none."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # may open a special token, whose case counts
            texts = pc.ascii_lower(texts)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten()
        stems = pc.ascii_rtrim(words, characters=MARKS)
        marks = (pc.binary_length(words).to_numpy(zero_copy_only=False) - pc.binary_length(stems).to_numpy(zero_copy_only=False))
        encoded = stems.dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        parts = encoded.dictionary.to_pylist()
        plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in parts), bool, len(parts))

        def add(items: pa.Array) -> np.ndarray:
            """Codes of further parts."""
            more = items.dictionary_encode()
            first = len(parts)
            parts.extend(more.dictionary.to_pylist())
            return more.indices.to_numpy(zero_copy_only=False) + first

        whole = np.flatnonzero((marks > 0) & ~plain[codes])
        n_plain = len(parts)
        codes = codes.copy()
        codes[whole] = add(words.take(pa.array(whole)))
        marks[whole] = 0
        after = np.flatnonzero(marks)
        ends = np.empty(len(after), codes.dtype)
        for n in np.unique(marks[after]).tolist():
            some = marks[after] == n
            ends[some] = add(pc.utf8_slice_codeunits(words.take(pa.array(after[some])), -n))
        codes = np.insert(codes, after + 1, ends)
        coded = self._parts(parts, plain, n_plain)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), np.uint32)
        starts = np.cumsum(sizes) - sizes
        n = sizes[codes]
        upto = np.cumsum(n)
        index = np.repeat(starts[codes] - (upto - n), n)
        index += np.arange(len(index))
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        upto = np.concatenate(([0], upto))
        return flat[index], np.diff(upto[offsets + np.searchsorted(after, offsets)])

    def _parts(self, parts: list[str], plain: np.ndarray, stems: int) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        known = self.known
        new = [k for k, w in enumerate(parts) if w not in known]
        runs = [parts[k] for k in new if k < stems and plain[k]]
        for i in range(0, len(runs), CHUNK):
            part = runs[i:i + CHUNK]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, np.uint32)
            cuts = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
            coded = ids.tobytes()
            known.update((w, coded[a:b]) for w, a, b in zip(part, [0, *cuts[:-1]], cuts, strict=True))
        other = [parts[k] for k in new if k >= stems or not plain[k]]
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(other, found, strict=True))
        return [known[w] for w in parts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(path)
