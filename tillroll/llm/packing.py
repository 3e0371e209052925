"""Packing of documents into training sequences, with lexically similar documents side by side.

Each task packs its documents in shards. A shard has an inverted index with BM25
weights over token ids. The document at the start of a window is the seed; its
best neighbours that are still unused fill the window, found with all its terms.
Input order decides only when no unused document shares a term. The last one is
cut at the end, and its rest seeds the next window. So every window is full. What
is left at the end of a shard goes into sequences whose lengths are powers of two,
which need no padding either.

Texts aren't shuffled, and a shard's size bounds a task's memory.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.language import text_blocks

WINDOW = 2048
END_ID = 1
# A shard is full at this number of tokens.
SHARD_TOKENS = 2_000_000
# Characters encoded at once, unless a single text is longer.
BLOCK_CHARS = 8_000_000
# BM25: saturation of repeated terms and weight of the document length.
K1, B = 1.2, 0.75
# Terms in more than this share of a shard's documents have a full row of weights.
COMMON_SHARE = 1 / 16
# Words whose ids a worker keeps.
MAX_KNOWN = 800_000

PIECES_TYPE = ("start long, length long, tokens binary, doc_tokens long, sequence_id long, "
               "offset long")

# The vocabulary's own rule for splitting words.
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Words of these characters need no Unicode normalisation.
_LATIN = re.compile("[!-~¡-ɏ]*")


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins for bytes in byte-level vocabularies: others shift beyond 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of whole texts as the tokenizer file gives them, looked up word by word.

    White space only separates in this vocabulary, so a text's ids are those of
    its words. Words are told apart in Arrow, and each distinct one is looked up
    once per block of texts. Words of Latin letters skip the general pipeline; all
    others, and special strings, go through it.
    """

    def __init__(self, model: str) -> None:
        self.library = Tokenizer.from_str(model)
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of a part that the vocabulary's rule doesn't split, in lower case."""
        shown = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
        return _packed([t.id for t in self.library.model.tokenize(shown)])

    def _word(self, word: str) -> bytes:
        core = word.rstrip(".,")
        lower = core.lower()
        if lower.isalpha() and _LATIN.fullmatch(lower):
            if lower == word:
                return self._part(word)
            return self.ids(lower) + (self.ids(word[len(core):]) if len(core) < len(word) else b"")
        if _LATIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._part, _PART.findall(word.lower())))
        return _packed(self.library.encode(word, add_special_tokens=False).ids)

    def ids(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit numbers; the first MAX_KNOWN words are kept."""
        found = self.known.get(word)
        if found is None:
            found = self._word(word)
            if len(self.known) < MAX_KNOWN:
                self.known[word] = found
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        own = [self.ids(w) for w in words.dictionary.to_pylist()]
        pool = np.frombuffer(b"".join(own), "<u4")
        sizes = np.array([len(i) // 4 for i in own], dtype=np.int64)
        places = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy()
        each = sizes[codes]
        ends = np.cumsum(each)
        tokens = pool[np.arange(each.sum()) + np.repeat(places[codes] - ends + each, each)]
        bounds = np.append(0, ends)[split.offsets.to_numpy()]
        return [np.append(tokens[a:b], np.uint32(END_ID)) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> WordTokenizer:
    """One per worker process, so that its tables serve all its tasks."""
    return WordTokenizer(model)


class LexicalIndex:
    """Inverted index of a shard with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        n = self.size = len(documents)
        lengths = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(n), lengths)
        keys, times = np.unique(np.concatenate(documents).astype(np.int64) * n + owner,
                                return_counts=True)
        terms, self.owners = np.divmod(keys, n)
        _, self.term_of, spread = np.unique(terms, return_inverse=True, return_counts=True)
        rarity = np.log1p((n - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity[self.term_of] * times * (K1 + 1) / (times + norm[self.owners])
        self.ends = np.cumsum(spread)
        self.starts = self.ends - spread
        # Postings of common terms as rows over all documents, which add up without being gathered.
        common = np.flatnonzero(spread > max(1, n * COMMON_SHARE))
        self.row_of = np.full(len(spread), -1)
        self.row_of[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), dtype=np.float32)
        among = self.row_of[self.term_of]
        self.rows[among[among >= 0], self.owners[among >= 0]] = self.weights[among >= 0]
        by_owner = np.argsort(self.owners, kind="stable")
        bounds = np.searchsorted(self.owners[by_owner], np.arange(n + 1))
        self.postings_of = lambda d: by_owner[bounds[d]:bounds[d + 1]]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for all terms of the seed."""
        terms = self.term_of[self.postings_of(seed)]
        rows = self.row_of[terms]
        scores = self.rows[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
        rare = terms[rows < 0]
        sizes = self.ends[rare] - self.starts[rare]
        places = np.arange(sizes.sum()) + np.repeat(self.ends[rare] - np.cumsum(sizes), sizes)
        return scores + np.bincount(self.owners[places], self.weights[places], self.size)

    def neighbours(self, seed: int, unused: np.ndarray, most: int = WINDOW) -> list[int]:
        """The best unused documents that share a term with the seed, best first.

        No window takes more than ``most``, as every document has a token.
        """
        scores = self.scores(seed) * unused
        best = np.flatnonzero(scores > 0)
        if len(best) > most:
            best = best[np.argpartition(-scores[best], most)[:most]]
        return best[np.lexsort((best, -scores[best]))].tolist()


def window_sizes(tokens: int, window: int = WINDOW) -> Iterator[int]:
    """Full windows, then powers of two that add up to the rest."""
    while tokens:
        size = window if tokens >= window else 1 << (tokens.bit_length() - 1)
        yield size
        tokens -= size


def pack_shard(lengths: list[int], neighbours: Callable[[int, np.ndarray], list[int]],
               window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as document, start, length, sequence and offset; each token lies in one piece."""
    sizes = window_sizes(sum(lengths), window)
    unused = np.ones(len(lengths), dtype=bool)
    in_order = iter(range(len(lengths)))
    near = iter(())
    sequence, size, filled = 0, next(sizes, 0), 0
    for _ in lengths:
        document = next((d for d in near if unused[d]), None)
        if document is None:
            document = next(d for d in in_order if unused[d])
        unused[document] = False
        done = 0
        seeds = filled == 0
        while done < lengths[document]:
            if filled == size:
                sequence, size, filled, seeds = sequence + 1, next(sizes), 0, True
            length = min(size - filled, lengths[document] - done)
            yield document, done, length, sequence, filled
            done, filled = done + length, filled + length
        if filled == size:
            sequence, size, filled, near = sequence + 1, next(sizes, 0), 0, iter(())
        elif seeds:
            near = iter(neighbours(document, unused))


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Cut and pack the token ids of every row of ``documents`` (doc_id, text).

    One row per piece: doc_id, start (ids of its document before it), length,
    tokens (its ids as little-endian 32-bit numbers), doc_tokens (ids of its
    document, end id included), sequence_id and offset in that sequence. A null
    text is empty, and then has only the end id. Repeated rows are packed as
    often as they occur. Only the Spark driver reads the tokenizer file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
        encode = _tokenizer(shared.value).encode
        ids, tokens, held = [], [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_blocks(texts, BLOCK_CHARS):
                for doc_id, own in zip(batch["id"][part], encode(texts[part])):
                    ids.append(doc_id)
                    tokens.append(own)
                    held += len(own)
                    if held >= SHARD_TOKENS:
                        yield ids, tokens
                        ids, tokens, held = [], [], 0
        if ids:
            yield ids, tokens

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for ids, tokens in shards(batches):
            # Arrow keeps the memory of encoded blocks, also while the worker waits for a next task.
            pa.default_memory_pool().release_unused()
            pieces = pd.DataFrame(
                pack_shard([len(t) for t in tokens], LexicalIndex(tokens).neighbours),
                columns=["document", "start", "length", "sequence_id", "offset"])
            pieces["tokens"] = [tokens[d][s:s + n].tobytes() for d, s, n in zip(
                pieces["document"], pieces["start"], pieces["length"])]
            pieces["doc_tokens"] = [len(tokens[d]) for d in pieces["document"]]
            pieces["id"] = [ids[d] for d in pieces["document"]]
            pieces["sequence_id"] += first
            first = int(pieces["sequence_id"].max()) + 1
            yield pieces.drop(columns="document")

    id_type = documents.schema["doc_id"].dataType
    return (documents.select(F.col("doc_id").cast("string").alias("id"),
                             F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(pack, f"id string, {PIECES_TYPE}")
            .select(F.col("id").cast(id_type).alias("doc_id"), "start", "length", "tokens",
                    "doc_tokens", "sequence_id", "offset"))
