"""Fill-in-the-middle: documents rearranged so that a model learns to write what is missing.

A text is cut into units, a word with the white space before it each. Two cuts
part them into prefix, middle and suffix, which are put in another order with a
mark before each. The work is done on whole Arrow arrays: units of all texts of
a block lie in one array beside the number of their text, the ordinal of a unit
within its text gives its role, and the units of one role are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# White space with the word after it, or white space at the end of the text.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
# A byte that UTF-8 never uses parts the units.
_BREAK = b"\xff"
# Bytes of text that are rearranged together, unless a single text is longer.
BLOCK_BYTES = 8_000_000

_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts of about ``block_bytes`` bytes."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        held += size
        if held >= block_bytes:
            yield start, i + 1 - start
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts) - start


def _remainder(number: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _offsets(sizes: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])


def _joined(units: pa.Array, chosen: pa.Array, sizes: pa.Array) -> pa.Array:
    """The chosen units of each text as one string; ``sizes`` says how many each text has."""
    lists = pa.LargeListArray.from_arrays(_offsets(sizes), units.filter(chosen))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))


def rearrange(texts: pa.Array, draws: list[pa.Array], rate: int, suffix_first: int) -> pa.Table:
    """Rearrange each text by its four draws: two cuts, whether to rearrange, and the order."""
    texts = texts.cast(pa.large_string()).cast(pa.large_binary())
    pieces = pc.split_pattern(
        pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + _BREAK),
        pattern=_BREAK)
    # The last piece of each text is the empty one behind its last unit; it adds nothing.
    n_pieces = pc.list_value_length(pieces).cast(pa.int64())
    units = pc.list_flatten(pieces)
    parent = pc.list_parent_indices(pieces)
    first_of_text = _offsets(n_pieces).slice(0, len(texts))
    ordinal = pc.subtract(pa.array(range(len(units)), pa.int64()), first_of_text.take(parent))

    cuts = [_remainder(draw, n_pieces) for draw in draws[:2]]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    in_prefix = pc.less(ordinal, low.take(parent))
    in_suffix = pc.greater_equal(ordinal, high.take(parent))
    prefix = _joined(units, in_prefix, low)
    middle = _joined(units, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))
    suffix = _joined(units, in_suffix, pc.subtract(n_pieces, high))

    mark = {m: pa.scalar(m.encode(), pa.large_binary()) for m in (PREFIX, SUFFIX, MIDDLE, "")}
    psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE],
                                      middle, mark[""])
    spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE],
                                      middle, mark[""])
    plain = pc.or_(pc.or_(pc.equal(n_pieces, 1), pc.match_substring_regex(texts, MARKS.encode())),
                   pc.greater_equal(_remainder(draws[2], 100), rate))
    is_spm = pc.less(_remainder(draws[3], 100), suffix_first)
    chars = lambda part: pc.if_else(
        plain, pa.scalar(None, pa.int64()),
        pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64()))
    return pa.table({
        "n": pc.subtract(n_pieces, 1),
        "form": pc.if_else(plain, "plain", pc.if_else(is_spm, "spm", "psm")),
        "prefix_chars": chars(prefix), "middle_chars": chars(middle),
        "output": pc.if_else(plain, texts, pc.if_else(is_spm, spm, psm))
        .cast(pa.large_string()).cast(pa.string())})


def fill_in_middle(text: Column, key: Column, seed: int = 42, rate: int = 50,
                   suffix_first: int = 80) -> Column:
    """Struct of n, form, prefix_chars, middle_chars and output for each text.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these
    as suffix, prefix, middle (spm) and the others as prefix, suffix, middle (psm).
    ``seed`` and ``key`` alone decide how, so a rerun gives the same result. A text
    that is empty, null or holds a mark stays as it is (plain), without lengths of
    parts; a null text becomes an empty one. A null key counts as the empty string.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
                    .cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @arrow_udf(_RESULT)
    def arrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        parts = [rearrange(texts.slice(*part), [x.slice(*part) for x in (a, b, c, d)], rate,
                           suffix_first) for part in text_slices(texts)]
        if not parts:
            return rearrange(texts, [a, b, c, d], rate, suffix_first).to_struct_array() \
                .combine_chunks()
        return pa.concat_tables(parts).combine_chunks().to_struct_array().combine_chunks()

    return arrange(F.coalesce(text, F.lit("")), *draws)


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(output, MARKS)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
