"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut into units, runs of letters A-Z or single other characters. Two hashes of the
document's id choose where its middle starts and ends; two more choose whether it is left as it
is and in which order the pieces stand. So an example never depends on other documents, on the
partitioning or on the run. The cutting works on Arrow columns, some megabytes of text at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.llm.words import text_slices
from fleetcomply.session import ship_package

# A unit in UTF-8 bytes: letters, another ASCII character, or a character of several bytes.
UNIT = rb"[A-Za-z]+|[\x00-@\[-`{-\x7f]|[\xc0-\xff][\x80-\xbf]*"
CUT = b"\xff"  # no UTF-8 text holds this byte
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Layout:
    """Markers before each piece, and how many of a hundred texts take which form."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1

    @property
    def markers(self) -> str:
        return "|".join(map(re.escape, (self.prefix, self.suffix, self.middle)))


def _remainder(a: pa.Array, b: pa.Array | int) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _join(units: pa.Array, keep: pa.Array, lengths: pa.Array) -> pa.Array:
    """One text for each list: its kept units, of which there are ``lengths``."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(lengths)]).cast(pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(keep).cast(pa.string())), "")


def cut_in_three(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, ...]:
    """Number of units, prefix, middle and suffix of each text, cut at two places chosen by hashes."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\0" + CUT)
    lists = pc.split_pattern(marked, pattern=CUT)  # each list ends with an empty unit
    size = pc.list_value_length(lists).cast(pa.int64())
    cuts = _remainder(first, size), _remainder(second, size)
    start, end = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    before = pc.subtract(pc.cumulative_sum(size), size)
    ordinal = pc.subtract(pa.array(range(len(units)), pa.int64()), before.take(parent))
    in_prefix, in_suffix = pc.less(ordinal, start.take(parent)), pc.greater_equal(ordinal, end.take(parent))
    return (pc.subtract(size, 1), _join(units, in_prefix, start),
            _join(units, pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(end, start)),
            _join(units, in_suffix, pc.subtract(size, end)))


def _transform(layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, offsets in text_slices(batch["text"]):
                rows = batch.slice(at, len(offsets) - 1)
                text = rows["text"]
                n, prefix, middle, suffix = cut_in_three(text, rows["h1"], rows["h2"])
                plain = pc.or_(pc.or_(pc.equal(n, 0), pc.match_substring_regex(text, layout.markers)),
                               pc.greater_equal(_remainder(rows["h3"], 100), 100 - layout.plain_percent))
                turned = pc.less(_remainder(rows["h4"], 100), layout.suffix_first_percent)
                head = pc.binary_join_element_wise(layout.prefix, prefix, "")
                tail = pc.binary_join_element_wise(layout.suffix, suffix, "")
                moved = pc.binary_join_element_wise(pc.if_else(turned, tail, head), pc.if_else(turned, head, tail),
                                                    layout.middle, middle, "")
                none = pa.scalar(None, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], n, pc.if_else(plain, PLAIN, pc.if_else(turned, SUFFIX_FIRST, PREFIX_FIRST)),
                     pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
                     pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
                     pc.if_else(plain, text, moved)],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, layout: Layout = Layout(), *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every whole text as a training example: id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: the text as it is, without lengths. A text that is null, empty
    or holds a marker is always plain; a null one gives an empty output. Rows with the same id
    are cut by the same hashes, each in its own text. An empty table gives no rows; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{layout.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), *hashes,
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_transform(layout), "id long, n long, form string, prefix_chars long, middle_chars long, "
                                               "output string").withColumnRenamed("id", id_col)


def restore_text(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that an example was made from."""
    pieces = F.split(output, layout.markers)  # nothing stands before the first marker
    return (F.when(form == PREFIX_FIRST, F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == SUFFIX_FIRST, F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
