"""Encode and decode text with SentencePiece BPE models.

The `sentencepiece` library loads the model and normalises text. BPE merging (see `agenda`) and
decoding are implemented here. Unless verification is disabled, each Arrow batch is checked against
the library's output.
"""

import re
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyhouse.errors import InputError, TallyhouseError
from tallyhouse.llm.common.batches import text_or_empty, with_batch_columns
from tallyhouse.llm.common.ragged import RaggedArray
from tallyhouse.llm.tokens.agenda import PairMerger
from tallyhouse.llm.tokens.units import UnitEncoder, cuts_by_pairs
from tallyhouse.llm.tokens.vocabulary import read_tokenizer_file

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class EncodingMismatchError(TallyhouseError):
    """Raised when output differs from the `sentencepiece` library's, as with non-BPE models."""


def encode_pieces(
    docs: DataFrame,
    model: str,
    round_trip: bool = False,
    verify: bool = True,
    text: str = "text",
) -> DataFrame:
    """Add each full text's token `ids`, without BOS or EOS, plus `decoded` if `round_trip` is set.

    A null or empty text produces no ids. Rows, including duplicates, are encoded independently.
    Existing columns are preserved unless they share a name with an added one. Empty input produces
    no rows.
    """
    broadcast_model = _broadcast_model(docs, model, verify)

    def encode_batch(texts: pa.Array) -> dict:
        ids = broadcast_model.value.encode(texts)
        encoded = {"ids": ids.to_lists()}
        return (
            encoded | {"decoded": broadcast_model.value.decode(ids)}
            if round_trip
            else encoded
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_batch_columns(docs, text_or_empty(text), encode_batch, schema)


def decode_pieces(
    rows: DataFrame, model: str, verify: bool = True, ids: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into `decoded`, replacing that column if it exists.

    A null list is treated as empty. Null and out-of-vocabulary ids map to the unknown piece, and
    each byte piece that is not part of valid UTF-8 becomes U+FFFD. Rows, including duplicates, are
    decoded independently and in full. Other columns are preserved. Empty input produces no rows.
    """
    broadcast_model = _broadcast_model(rows, model, verify)

    def decode_batch(id_lists: pa.Array) -> dict:
        return {
            "decoded": broadcast_model.value.decode(
                broadcast_model.value.known_ids(RaggedArray.of_lists(id_lists))
            )
        }

    return with_batch_columns(rows, col(ids), decode_batch, "decoded string")


@dataclass(frozen=True)
class PieceModel:
    """A serialised model with byte fallback. Each worker builds its lookup tables lazily."""

    serialised: bytes
    verify: bool = True

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        raw_texts = texts.to_pylist()
        normalised = pa.array(self._library.normalize(raw_texts), pa.string())
        encoded = self._units(pc.replace_substring(normalised, _SPACE_MARKER, " "))
        ids = RaggedArray(encoded.values.view(np.int32), encoded.offsets)
        if self.verify:
            expected = self._library.encode_as_numpy(raw_texts, num_threads=1)
            if not all(map(np.array_equal, ids, expected)):
                raise EncodingMismatchError("the library encodes a text differently")
        return ids

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        id_bytes = RaggedArray.of_bytes(self._spellings.take(ids.values))
        texts = []
        for start, stop in pairwise(ids.offsets.tolist()):
            row = ids.values[start:stop]
            is_control = self._kinds["control"][row]
            # A control piece decodes to nothing, but still terminates a run of byte pieces.
            bounds = id_bytes.offsets[
                [start, *(start + np.flatnonzero(is_control)), stop]
            ]
            text = "".join(
                _decode_utf8(id_bytes.values[low:high])
                for low, high in pairwise(bounds)
            )
            if (
                text
                and self._adds_space
                and self._kinds["normal"][row[is_control.argmin()]]
            ):
                text = text.removeprefix(" ")
            texts.append(text)
        if self.verify:
            expected = (self._library.decode(row) if len(row) else "" for row in ids)
            if texts != list(expected):
                raise EncodingMismatchError("the library decodes some ids differently")
        return pa.array(texts, pa.string())

    def known_ids(self, ids: RaggedArray) -> RaggedArray:
        """Replace invalid ids with the id of the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._library))
        values = np.where(in_vocab, ids.values, self._library.unk_id())
        return RaggedArray(values.astype(np.int32), ids.offsets)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def _kinds(self) -> dict[str, np.ndarray]:
        """Boolean masks over the vocabulary for control, unknown, byte and normal pieces."""
        processor = self._library
        ids = list(range(len(self._library)))
        masks = {
            "control": np.array(processor.is_control(ids)),
            "unknown": np.array(processor.is_unknown(ids)),
            "byte": np.array(processor.is_byte(ids)),
        }
        return masks | {"normal": ~np.any(list(masks.values()), axis=0)}

    @cached_property
    def _adds_space(self) -> bool:
        return self._library.normalize("a").startswith(_SPACE_MARKER)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        return np.array(self._library.piece_to_id(byte_pieces), np.int32)

    @cached_property
    def _pieces(self) -> dict[str, int]:
        """Mapping from each normal piece to its id, with space markers replaced by spaces."""
        ids = np.flatnonzero(self._kinds["normal"]).tolist()
        pieces = self._library.id_to_piece(ids)
        return {
            piece.replace(_SPACE_MARKER, " "): piece_id
            for piece, piece_id in zip(pieces, ids)
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        """The bytes that each id decodes to."""
        unk_id = self._library.unk_id()
        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in self._pieces.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        bytes_by_id[unk_id] = self._library.decode([unk_id]).encode()
        return pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(len(self._library))]
        )

    @cached_property
    def _units(self) -> UnitEncoder:
        # It is safe to split between bytes that are never adjacent in a piece: no merge spans them.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._pieces for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        character_ids = np.full(0x110000, -1, np.int32)
        for piece, piece_id in self._pieces.items():
            if len(piece) == 1:
                character_ids[ord(piece)] = piece_id
        scores = np.array(self._library.get_score(list(range(len(self._library)))))
        merger = PairMerger(self._pieces, scores)
        byte_ids = self._byte_ids

        def encode_units(units: pa.Array) -> pa.Array:
            return pa.array(
                merger(_initial_symbols(units, character_ids, byte_ids)), pa.binary()
            )

        return UnitEncoder(partial(cuts_by_pairs, can_split), encode_units)


def _broadcast_model(rows: DataFrame, model: str, verify: bool) -> Broadcast:
    serialised = read_tokenizer_file(model)
    processor = SentencePieceProcessor(model_proto=serialised)
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise InputError(
            f"{model} has no byte fallback, so it cannot encode every text"
        )
    return rows.sparkSession.sparkContext.broadcast(PieceModel(serialised, verify))


def _initial_symbols(
    units: pa.Array, character_ids: np.ndarray, byte_ids: np.ndarray
) -> RaggedArray:
    """Return the initial BPE symbols: each character's piece, falling back to its byte pieces."""
    unit_bytes = RaggedArray.of_bytes(units)
    data = unit_bytes.values
    is_first_byte = data & 0xC0 != 0x80
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    piece_ids = character_ids[code_points][np.cumsum(is_first_byte) - 1]
    symbols = RaggedArray(
        np.where(piece_ids < 0, byte_ids[data], piece_ids), unit_bytes.offsets
    )
    return symbols.where(is_first_byte | (piece_ids < 0))


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        escaped = str(data, "utf-8", "surrogateescape")
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)
