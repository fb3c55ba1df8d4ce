"""SentencePiece BPE encoding and decoding with seeded BPE-dropout (Provilkov et al., 2020).

Dropping merges exposes a model to many segmentations of the same word. SentencePiece's own sampling is not
reproducible across task retries. Here each dropout decision is a hash of the seed, the document id and the merge, so
retries produce the same ids. Change the seed, for example per epoch, to get a different segmentation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tabletree.functions.draws import DEFAULT_SEED
from tabletree.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    row_sums,
    to_binary,
    to_lists,
)
from tabletree.llm.merge_agenda import NO_SYMBOL, MergeTable, merge_runs
from tabletree.llm.texts import select_id_and_text, sliced_udf, slice_text_batches
from tabletree.sources.storage import read_bytes

DROPOUT = 0.1

# SentencePiece represents spaces with this character.
_SPACE_MARKER = "▁"
_SPACE = ord(" ")
_NORMALIZATION_PROBE = "  Ａﬁ\t\n①  é "
# Small enough for a slice's merge queues to stay in the CPU cache.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables: UTF-8 `surfaces` by token id, token ids for `characters` and `bytes`, and the `merges`."""

    surfaces: pa.Array
    characters: np.ndarray
    bytes: np.ndarray
    merges: MergeTable
    prefix: str
    splits_at_spaces: bool


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a BPE model file. The model must be lossless: byte fallback enabled and no text normalization."""
    processor = SentencePieceProcessor(model_proto=read_bytes(spark, path))
    pieces = [
        processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        for token_id in range(len(processor))
    ]
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if (
        not all(map(processor.is_byte, byte_ids))
        or processor.decode(processor.encode(_NORMALIZATION_PROBE))
        != _NORMALIZATION_PROBE
    ):
        raise ValueError(
            f"{path} is not a lossless model: it lacks byte fallback or it normalizes text"
        )

    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    vocab = {
        piece: token_id
        for token_id, piece in enumerate(pieces)
        if not any(check(token_id) for check in special_checks)
    }
    surfaces = {token_id: piece.encode() for piece, token_id in vocab.items()}
    surfaces |= {token_id: bytes([value]) for value, token_id in enumerate(byte_ids)}
    code_point_to_id = {
        ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
    }
    char_ids = np.full(max(code_point_to_id) + 2, NO_SYMBOL, np.int32)
    char_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    splits = (
        (piece[:i], piece[i:], piece) for piece in vocab for i in range(1, len(piece))
    )
    left, right, merged = np.array(
        [
            [vocab[part] for part in split]
            for split in splits
            if split[0] in vocab and split[1] in vocab
        ]
    ).T
    _, ranks = np.unique(
        [-processor.get_score(token_id) for token_id in merged.tolist()],
        return_inverse=True,
    )
    return PieceModel(
        surfaces=pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(pieces))],
            pa.binary(),
        ),
        characters=char_ids,
        bytes=np.array(byte_ids, np.int32),
        merges=MergeTable(left, right, merged, ranks),
        prefix=" " if pieces[processor.encode("a")[0]].startswith(" ") else "",
        splits_at_spaces=not any(" " in piece.lstrip(" ") for piece in vocab),
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = DROPOUT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, skipping candidate merges with probability `dropout`.

    Each text is also decoded in the same task, and `lossless` reports whether it round-trips to the same bytes.

    Without dropout the ids match the SentencePiece library, except that a literal U+2581 uses byte fallback so that
    it does not decode to a space. Null text is treated as empty and yields no ids. Rows with the same `doc_id`
    (including null) and text get the same result. Texts are never truncated, and no shuffle is needed.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("the dropout must be from 0 to 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = _encode(model, dropout, batch["text"], batch["key"])
            lossless = pc.equal(
                _decode(model.surfaces, model.prefix, ids),
                batch["text"].cast(pa.binary()),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    keyed_df = select_id_and_text(docs).withColumn(
        "key", xxhash64(lit(f"{seed}:dropout"), "doc_id")
    )
    return keyed_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, skipping control, unknown and null ids. A null array returns null.

    Invalid UTF-8, which `encode_pieces` never produces, is replaced with U+FFFD.
    """
    return make_valid_utf8(
        sliced_udf(partial(_decode, model.surfaces, model.prefix), "binary")(ids).cast(
            "string"
        )
    )


def _encode(
    model: PieceModel, dropout: float, texts: pa.Array, doc_keys: pa.Array
) -> pa.ListArray:
    prefixed_texts = [text and model.prefix + text for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.array([*map(len, prefixed_texts)], np.int64))
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
    symbols = model.characters.take(code_points, mode="clip")
    oov_positions = np.flatnonzero(symbols == NO_SYMBOL)

    # Merges never cross a word start or an out-of-vocabulary character, so the runs between them are independent.
    is_boundary = np.zeros(len(code_points) + 1, bool)
    if model.splits_at_spaces:
        is_boundary[1:-1] = (code_points[1:] == _SPACE) & (code_points[:-1] != _SPACE)
    is_boundary[offsets] = is_boundary[oov_positions] = is_boundary[
        oov_positions + 1
    ] = True
    dropout_keys = np.repeat(
        doc_keys.to_numpy() - offsets[:-1], np.diff(offsets)
    ) + np.arange(len(code_points))
    merge_runs(
        model.merges,
        symbols,
        np.flatnonzero(is_boundary),
        dropout_keys.view(np.uint64),
        dropout,
    )

    is_piece = symbols != NO_SYMBOL
    ids = symbols[is_piece]
    sizes = row_sums(is_piece, offsets)
    if len(oov_positions):
        fallback_bytes, fallback_offsets = from_binary(
            pa.array([*map(chr, code_points[oov_positions].tolist())]), np.uint8
        )
        fallback_positions = np.repeat(oov_positions, np.diff(fallback_offsets))
        ids = np.insert(
            ids, np.cumsum(is_piece)[fallback_positions], model.bytes[fallback_bytes]
        )
        sizes += np.diff(np.searchsorted(fallback_positions, offsets))
    return to_lists(ids, sizes_to_offsets(sizes))


def _decode(surfaces: pa.Array, prefix: str, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(surfaces))
    data, offsets = from_binary(
        surfaces.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b""), np.uint8
    )
    texts = to_binary(
        data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    texts = pc.if_else(
        pc.starts_with(texts, prefix),
        pc.binary_replace_slice(texts, 0, len(prefix), b""),
        texts,
    )
    return pc.if_else(ids.is_valid(), texts, None)
