"""Fill-in-the-middle training texts: the middle of a text moves behind its suffix.

A text is cut at two random places between its tokens (a word with the white
space before it, or white space at the end) into prefix, middle and suffix.
They are written in one of two orders, each behind its mark::

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

The work runs on whole Arrow batches: tokens become list arrays, are flattened
beside the number of their text, get their position, are filtered by the part
they fall in, and are joined again. All random numbers come from a hash of the
document's identifier, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
SEED = 42
MOVED_PERCENT = 50         # texts whose middle moves
SUFFIX_FIRST_PERCENT = 80  # of those, texts written as spm
# A token ends where white space follows a character that is none. No UTF-8 text holds the byte FF, so it marks the ends.
TOKEN_END = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
CUT = b"\xff"


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th of the hash's unsigned 32-bit integers, from 0."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _pieces(units: pa.Array, part: np.ndarray, role: int, sizes: np.ndarray) -> pa.Array:
    """The tokens of one part, joined per text; ``sizes`` says how many each text has."""
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(pa.array(part == role))), b"")


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text = batch["text"]
        tokens = pc.split_pattern(pc.replace_substring_regex(text, TOKEN_END, rb"\1" + CUT + rb"\2"), CUT)
        units, parent = pc.list_flatten(tokens), pc.list_parent_indices(tokens).to_numpy()
        held = pc.list_value_length(tokens).to_numpy()
        ordinal = np.arange(len(units)) - np.r_[0, np.cumsum(held)][parent]
        n = np.where(pc.binary_length(text).to_numpy() > 0, held, 0).astype(np.int64)

        form = np.where(batch["suffix_first"].to_numpy(zero_copy_only=False), "spm", "psm").astype(object)
        form[~batch["moved"].to_numpy(zero_copy_only=False) | (n == 0)] = "plain"
        cuts = np.sort([batch["cut1"].to_numpy() % (n + 1), batch["cut2"].to_numpy() % (n + 1)], axis=0)
        part = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
        # An empty text still holds one empty token, which falls into the last part.
        prefix, middle, suffix = (_pieces(units, part, role, sizes) for role, sizes in
                                  enumerate((cuts[0], cuts[1] - cuts[0], held - cuts[1])))

        p, s, m = (pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
        psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b"")
        spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b"")
        form = pa.array(form, pa.string())
        plain = pc.equal(form, "plain")
        output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm))
        lengths = [pc.if_else(plain, None, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64())) for piece in (prefix, middle)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], output.cast(pa.string()), form, pa.array(n), *lengths],
                                         names=["doc_id", "text", "form", "n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id`` and training ``text``, with how it was made.

    ``form`` is psm, spm or plain, ``n`` the number of tokens, ``prefix_chars``
    and ``middle_chars`` the code points of two of the parts (NULL if plain).
    Plain texts stay as they are: those not drawn, empty ones and those that
    already hold a mark. A NULL text counts as empty. Rows with equal doc_id, or
    without one, draw alike. Bytes that are not UTF-8 are read as U+FFFD. Texts of
    any length are cut whole; an empty table gives an empty result, and columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    drawn = docs.select("doc_id", text.cast("binary").alias("text"), _draw(0, seed).alias("cut1"), _draw(1, seed).alias("cut2"),
                        (~marked & (_draw(2, seed) % 100 < moved_percent)).alias("moved"),
                        (_draw(3, seed) % 100 < suffix_first_percent).alias("suffix_first"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(_rearrange, f"doc_id {id_type}, text string, form string, n long, prefix_chars long, middle_chars long")


def restored_text(text: Column, form: Column) -> Column:
    """The original text of a training text."""
    parts = F.split(text, ANY_MARK)  # an empty one before the first mark, then the three parts
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(text))


def training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of its training text and of the original rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
