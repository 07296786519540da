"""SentencePiece encoding that tracks each piece's byte span in the original text."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from lapledger.llm.arrays import (
    Lists,
    build_byte_classes,
    lengths_to_offsets,
    split_words,
)
from lapledger.llm.columns import configure_workers, with_text_columns
from lapledger.llm.piece_model import (
    BPE,
    MODEL_TYPE,
    IDENTITY_NORMALIZER_SPEC,
    SPACE_MARKER,
    TRAINER_SPEC,
    Normalizer,
    settings,
)
from lapledger.llm.tokens import WordCache

PIECE_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
CROSS_WORD_PATTERN = re.compile("[^▁]▁")
NO_SEPARATOR_BYTE_CLASSES = build_byte_classes(b"")


class PieceCodec:
    """Produces the same token ids as the `sentencepiece` library (without sampling), along with their byte spans.

    Text is normalized here so that each byte can be aligned with the source. The library then segments the
    normalized words, and the piece boundaries are mapped back to source offsets through the alignment.
    """

    def __init__(self, model: bytes, add_end: bool = True):
        self.model = model
        self.add_end = add_end
        self.normalizer = Normalizer.of(model)
        processor = self._library
        if add_end and processor.eos_id() < 0:
            raise ValueError("The model has no end-of-text piece.")
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        self.widths = np.array(
            [
                1 if processor.is_byte(i) else len(piece.encode())
                for i, piece in enumerate(pieces)
            ]
        )
        is_bpe = settings(model, TRAINER_SPEC).get(MODEL_TYPE) == BPE
        has_space_piece = SPACE_MARKER.decode() in pieces
        # If no merge can cross a word boundary, words can be segmented independently and cached.
        self.is_wordwise = (
            is_bpe
            and has_space_piece
            and not any(map(CROSS_WORD_PATTERN.search, pieces))
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's token ids and their start and end offsets in its UTF-8 bytes."""
        normalized, alignments = zip(
            *map(self.normalizer.normalize, Lists.of_bytes(texts).each())
        )
        source_offsets = Lists.of(alignments, np.int32)
        ids, widths = self._segment(
            Lists.of_bytes(pa.array(normalized, pa.large_binary()))
        )
        # Each alignment has one more entry than its text has bytes, which shifts every subsequent text by one.
        end_indices = lengths_to_offsets(widths)[1:] + ids.owners
        starts = ids.holding(source_offsets.values.take(end_indices - widths))
        ends = ids.holding(source_offsets.values.take(end_indices))
        if self.add_end:
            eos_offsets = source_offsets.values[source_offsets.offsets[1:] - 1]
            ids = ids.appended(self._library.eos_id())
            starts = starts.appended(eos_offsets)
            ends = ends.appended(eos_offsets)
        return [ids.to_arrow(), starts.to_arrow(), ends.to_arrow()]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [self._library.decode(sequence) for sequence in Lists.of_arrow(ids).each()],
            pa.string(),
        )

    def encode_and_decode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the columns from `encode`, followed by the decoded text."""
        columns = self.encode(texts)
        return [*columns, self.decode(columns[0])]

    def _segment(self, normalized: Lists) -> tuple[Lists, np.ndarray]:
        """Return the token ids of normalized texts and the byte length of each token."""
        ids = self._cache.ids(
            split_words(
                normalized,
                NO_SEPARATOR_BYTE_CLASSES,
                _find_word_starts(normalized.values) if self.is_wordwise else (),
            )
        )
        is_unknown = ids.values < 0
        widths = np.where(
            is_unknown, -ids.values, self.widths.take(ids.values, mode="clip")
        )
        return (
            ids.holding(np.where(is_unknown, self._library.unk_id(), ids.values)),
            widths,
        )

    def _segment_words(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's token ids. Unknown pieces vary in width, so they are encoded as negated byte lengths."""
        unk_id = self._segmenter.unk_id()
        encoded = self._segmenter.encode(words, num_threads=1)
        for word, ids in zip(words, encoded):
            if unk_id in ids:
                pieces = self._segmenter.encode_as_pieces(word.decode())
                ids[:] = [
                    -len(piece.encode()) if i == unk_id else i
                    for i, piece in zip(ids, pieces)
                ]
        return encoded

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + IDENTITY_NORMALIZER_SPEC)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segment_words)


def encode_pieces(
    documents: DataFrame,
    codec: PieceCodec,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add the token `ids` of each full text, with the `starts` and `ends` of their UTF-8 byte spans.

    Spans are contiguous. When several pieces come from one source character, the last gets the character's span and
    the others get empty spans, as does the EOS token. `decode` adds the `decoded` text in the same pass. Null text is
    treated as empty and yields only the EOS token. All rows are kept, and columns with the same names are overwritten.
    """
    if decode:
        return with_text_columns(
            documents,
            text_col,
            codec.encode_and_decode,
            f"{PIECE_SCHEMA}, decoded string",
        )
    return with_text_columns(documents, text_col, codec.encode, PIECE_SCHEMA)


def decode_pieces(
    sequences: DataFrame, codec: PieceCodec, ids_col: str = "ids"
) -> DataFrame:
    """Add the `decoded` text for each array of token ids. Null ids are skipped, and a null array yields empty text."""
    configure_workers(sequences.sparkSession)
    broadcast_codec = sequences.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return sequences.withColumn(
        "decoded",
        arrow_udf(decode_batch, "string")(array_compact(ids_col).cast("array<int>")),
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space markers."""
    first, second, third = SPACE_MARKER
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[
        np.diff(marker_offsets, prepend=-len(SPACE_MARKER) - 1) != len(SPACE_MARKER)
    ]
