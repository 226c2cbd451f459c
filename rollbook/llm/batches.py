"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory use scales with ``SLICE_BYTES`` and the longest ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to ``text`` and ``extra_cols``, replacing them with the columns declared in ``output_ddl``."""
    input_cols = ["text", *extra_cols]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passthrough = batch.drop_columns(input_cols)
            columns = func(*(batch[name] for name in input_cols))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(
                passthrough.columns + arrays,
                names=passthrough.column_names + arrow_schema.names,
            )

    return df.mapInArrow(
        process_batches,
        StructType(df.drop(*input_cols).schema.fields + output_schema.fields),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    encoded = (
        tokens.filter(pa.array(~is_empty)) if is_empty.any() else tokens
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.flatnonzero(is_empty).searchsorted(offsets),
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    ).view(np.int64)


def mix_hash_bits(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit keys so that the high bits depend on all input bits."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = sorted_values.searchsorted(keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place; ``roots[i]`` is the smallest index in the component of ``i``."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
