"""Encode texts as token ids using the ``tokenizers`` library."""

from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm.text_batches import TokenizedTexts, to_byte_buffer, split_at_offsets
from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIECES_PER_BATCH = 256

# Capacity of an encoder's LRU cache of token ids, measured in bytes of the cached words.
REMEMBERED_BYTES = 8 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which the byte-level pre-tokenizer always starts a new word.

    These are a space or line feed after non-whitespace, and a comma or full stop after a letter.
    The regex has no lookbehind and only looks ahead from within whitespace, so splitting the text
    at these boundaries does not change its token ids.
    """
    starts = np.zeros(len(data), bool)
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    starts[2:] = ((current == ord(" ")) | (current == ord("\n"))) & (prev > ord(" "))
    after_multibyte = np.flatnonzero(starts[2:] & (prev >= 0x80))
    starts[after_multibyte + 2] = ~np.isin(prev2[after_multibyte], _UNICODE_SPACE_BYTES)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    starts[2:] |= ((current == ord(",")) | (current == ord("."))) & after_letter
    return starts


class Encoder:
    """Encodes full texts without special tokens; any in the input are treated as plain text.

    With a byte-level tokenizer, only distinct words missing from the cache are tokenized.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = max(self.tokenizer.get_vocab().values()) + 1
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _pieces(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = to_byte_buffer(texts)
        starts = _word_start_mask(data) if self.by_word else np.zeros(len(data), bool)
        starts[offsets[offsets < len(data)]] = True
        return split_at_offsets(data, np.flatnonzero(starts), offsets)

    def _tokenized(self, pieces: pa.Array) -> pa.ListArray:
        # Set here because this flag is lost when the tokenizer is serialised for a task.
        self.tokenizer.encode_special_tokens = True
        strings = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids, offsets = array("I"), array("i", [0])
        for batch in batched(strings, _PIECES_PER_BATCH):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        is_hit = pc.is_in(self._words, words)
        hits = self._words.filter(is_hit)
        is_unused = pc.invert(is_hit)
        misses = words.filter(pc.invert(pc.is_in(words, hits)))
        batch_words = pa.concat_arrays([hits, misses])
        all_words = pa.concat_arrays([batch_words, self._words.filter(is_unused)])
        ids = [
            self._ids.filter(is_hit),
            self._tokenized(misses),
            self._ids.filter(is_unused),
        ]
        ids = pa.concat_arrays(ids)
        n_cached = np.searchsorted(
            np.cumsum(pc.binary_length(all_words)), REMEMBERED_BYTES
        )
        self._words, self._ids = all_words[:n_cached], ids[:n_cached]
        return ids.take(pc.index_in(words, batch_words))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Append ``eos_id`` to each text's ids; return the flattened ids and per-text counts."""
        pieces = self._pieces(texts)
        tokenize = self._recalled if self.by_word else self._tokenized
        piece_ids = tokenize(pieces.distinct).take(pieces.index)
        bounds = piece_ids.offsets.to_numpy()[pieces.bounds].astype(np.int64)
        return (
            np.insert(piece_ids.flatten().to_numpy(), bounds[1:], eos_id),
            np.diff(bounds) + 1,
        )
