"""Exact token counts from a finite-state transducer compiled from a SentencePiece BPE model.

Reading a text character by character, the last token of the encoding so far is
always determined by a bounded window behind it: a vocabulary entry ends there
whose pairing with the token before it survives the merge rules. The transducer's
state is that window, each transition carries the change in the number of tokens,
and both are compiled when a text first needs them.

No entry joins a space to a character before it. So a run of spaces with the
characters after it is a chunk whose state map sends every state to the same
one, and composing the maps of all chunks comes down to one prefix sum of their
counts. Chunks are told apart in Arrow, and each distinct one is read once.

A chunk itself is composed of blocks. A block's state map, from the state before it
to the state behind it and a count, is filled for the states that occur.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.infilling import text_slices

SPACE = "▁"  # stands for a space inside vocabulary entries
# A byte that UTF-8 never uses parts the chunks.
_BREAK = b"\xff"
# Characters of a block. Only chunks of one block are kept, which bounds the tables in bytes.
BLOCK = 32
# Chunks, block maps and transitions held per worker; beyond that, the tables start again.
MAX_CHUNKS = 200_000
MAX_TRANSITIONS = 250_000


class TokenTransducer:
    """Deterministic transducer from characters to numbers of tokens."""

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores = {
            pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        self.prefixes = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.joined: dict[tuple[str, str], bool] = {}
        self.chunks: dict[bytes, int] = {}
        self._clear()

    def _clear(self) -> None:
        """Forget all states but the start: nothing read, no token before it."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.maps: dict[tuple[int, str], tuple[int, int]] = {}
        self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        return found

    def merge(self, text: str) -> list[str]:
        """Apply the merge rules to a short text: best score first, then leftmost."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stays_apart(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow the token ``before`` in an encoding."""
        key = (before, token)
        if key not in self.joined:
            if len(self.joined) > MAX_TRANSITIONS:
                self.joined.clear()
            self.joined[key] = self.merge(before + token) == ([before, token] if before else [token])
        return self.joined[key]

    def compile_move(self, state: int, char: str) -> tuple[int, int]:
        """Next state and change in the number of tokens.

        A state lists, for each position behind which an entry may still go on,
        the characters since, the last token before it, and the tokens up to it
        relative to now.
        """
        if char in self.scores:
            last, change = next(
                (since + char, count + 1) for since, before, count in self.states[state]
                if since + char in self.scores and self.stays_apart(before, since + char))
        else:
            last, change = char, len(char.encode("utf-8", "surrogatepass"))  # written as bytes
        window = tuple(
            (since + char, before, count - change) for since, before, count in self.states[state]
            if since + char in self.prefixes) + (("", last, 0),)
        return self._number(window), change

    def map_block(self, state: int, block: str) -> tuple[int, int]:
        """Where a block leads from a state, and its number of tokens."""
        found = self.maps.get((state, block))
        if found is None:
            now, total, moves = state, 0, self.moves
            for char in block:
                move = moves.get((now, char))
                if move is None:
                    move = moves[now, char] = self.compile_move(now, char)
                now, change = move
                total += change
            found = self.maps[state, block] = now, total
        return found

    def run(self, chunk: str) -> int:
        """Tokens of one chunk: its blocks' maps composed from the start state on."""
        state = total = 0
        for start in range(0, len(chunk), BLOCK):
            if max(len(self.moves), len(self.maps)) > MAX_TRANSITIONS:
                reached = self.states[state]
                self._clear()
                state = self._number(reached)
            state, count = self.map_block(state, chunk[start:start + BLOCK])
            total += count
        return total

    def _chunk(self, chunk: bytes) -> int:
        found = self.chunks.get(chunk)
        if found is None:
            found = self.run(chunk.decode().replace(" ", SPACE))
            if len(chunk) <= BLOCK:
                self.chunks[chunk] = found
        return found

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each whole text."""
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks.clear()
        binary = lambda value: pa.scalar(value, pa.large_binary())
        texts = texts.cast(pa.large_string()).cast(pa.large_binary())
        spaced = pc.replace_substring(texts, pattern=SPACE.encode(), replacement=b" ")
        begun = pc.if_else(pc.equal(pc.binary_length(spaced), 0), spaced,
                           pc.binary_join_element_wise(binary(b" "), spaced, binary(b"")))
        split = pc.split_pattern(pc.replace_substring_regex(
            begun, pattern=b" +", replacement=_BREAK + rb"\0"), pattern=_BREAK)
        chunks = split.flatten().dictionary_encode()
        own = np.array([self._chunk(c) for c in chunks.dictionary.to_pylist()], dtype=np.int64)
        so_far = np.append(0, np.cumsum(own[chunks.indices.to_numpy()]))
        return np.diff(so_far[split.offsets.to_numpy()])


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> TokenTransducer:
    """One transducer per worker process, so that its tables serve all its tasks."""
    return TokenTransducer(model)


def count_tokens(spark: SparkSession, model_path: str, text: Column) -> Column:
    """Number of tokens of each whole text, without begin or end tokens; null counts as empty.

    ``model_path`` is a SentencePiece BPE model with byte fallback whose
    normaliser changes nothing but spaces. Only the Spark driver reads the file.
    """
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        found = [_transducer(shared.value).count(texts.slice(*part)) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *found]))

    return count(F.coalesce(text, F.lit("")))
