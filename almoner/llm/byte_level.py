"""Fast path for plain byte-level BPE that yields the same token IDs by encoding each distinct word once per batch."""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

# The byte-level BPE pre-tokenizer pattern, minus the rule that attaches the last of several spaces to the next word.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# The characters with Unicode's White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_RUN_END = re.compile(f"[{_WHITESPACE}][{_WHITESPACE}][^{_WHITESPACE}]")

# Safe split points: no token spans a byte that cannot end a whitespace character and a following space or line feed.
_ENDS_WORD = ~np.isin(np.arange(256), [char.encode()[-1] for char in _WHITESPACE])
_STARTS_WORD = np.isin(np.arange(256), list(b" \n"))


class ByteLevelEncoder:
    """A ``tiktoken`` encoder built from a mapping of token bytes to token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    @classmethod
    def if_equivalent(cls, config: dict) -> "ByteLevelEncoder | None":
        """Return an encoder if the ``tokenizers`` config is plain byte-level BPE with IDs in merge order, else None."""
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            != ("ByteLevel", True)
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or "merges" not in model
            or any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            or not all(token["special"] for token in config["added_tokens"])
        ):
            return None
        # Visible Latin-1 characters map to their own byte; characters from U+0100 onward map to the remaining bytes.
        visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        char_to_byte = {chr(byte): byte for byte in visible_bytes}
        char_to_byte |= {
            chr(0x100 + i): byte
            for i, byte in enumerate(sorted(set(range(0x100)) - set(visible_bytes)))
        }
        vocab = model["vocab"]
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        if not char_to_byte.keys() <= vocab.keys() or any(
            vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
        ):
            return None
        return cls(
            {
                bytes(map(char_to_byte.get, token)): vocab[token]
                for token in (*char_to_byte, *merged_tokens)
            }
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        data, text_offsets = _get_bytes_and_offsets(pa.array(texts, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _ENDS_WORD[data[:-1]] & _STARTS_WORD[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )

    def _word_ids(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each word.

        Words with a safe split point on both sides are concatenated and encoded together. The few remaining words,
        which begin or end a text, are encoded individually.
        """
        data, offsets = _get_bytes_and_offsets(words)
        is_interior = (
            _STARTS_WORD[data[offsets[:-1]]] & _ENDS_WORD[data[offsets[1:] - 1]]
        )
        data, offsets = _get_bytes_and_offsets(words.filter(is_interior))
        ids = self._text_ids(data.tobytes())
        interior_ids = pa.LargeListArray.from_arrays(
            self._token_bytes[ids].cumsum().searchsorted(offsets, "right"), ids
        )
        boundary_ids = pa.array(
            list(map(self._text_ids, words.filter(~is_interior).to_pylist())),
            interior_ids.type,
        )
        indices = (
            np.where(
                is_interior,
                is_interior.cumsum(),
                len(interior_ids) + (~is_interior).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays([interior_ids, boundary_ids]).take(indices)

    def _text_ids(self, data: bytes) -> np.ndarray:
        text = data.decode()
        spans = pairwise(
            [
                0,
                *(match.start() + 1 for match in _WHITESPACE_RUN_END.finditer(text)),
                len(text),
            ]
        )
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(text[a:b], disallowed_special=())
                for a, b in spans
            ]
        )


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
