"""Encoding texts with a tokenizer of the ``tokenizers`` library, inside a task."""

import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from salesmart.llm.arrays import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    iter_batch_slices,
)

# The library keeps hundreds of bytes for each token, and more for each input, until a call returns.
_BYTES_PER_CALL = 200_000
_STEMS_PER_INPUT = 100

# The letters of Latin-1, which no normalisation but lower-casing changes, and marks that commonly follow a word.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation


class TextEncoder:
    """Gives the ids of each text, with no special tokens added but ``end_id`` after it."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = flatten(self._ids_of(texts))
        return to_list_array(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        return _encode_texts(self._tokenizer, texts)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Only for uncased byte-level BPE that drops white space and marks word ends.

    Most words are a stem of letters and perhaps some punctuation. Stems go straight to the tokenizer's model, and
    everything else through the whole tokenizer.
    """

    def __init__(self, definition: str, end_id: int, max_words: int = 1_500_000):
        super().__init__(definition, end_id)
        self._model = Tokenizer(self._tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), as_bytes]
        )
        word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        letters = pa.array([_LETTERS])
        if not word_end or _encode_texts(
            self._model, pc.utf8_lower(letters)
        ) != _encode_texts(self._tokenizer, letters):
            raise ValueError(
                "This tokenizer is no uncased byte-level BPE with word ends, and must see whole texts."
            )
        tokens = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        self._ends_word = np.array([token.endswith(word_end) for token in tokens])
        self._stems, self._rests = _TokenCache(
            self._encode_stems, max_words
        ), _TokenCache(super()._ids_of, max_words)

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        stems, rests = _split_stems_and_suffixes(coded.dictionary)
        halves = pa.concat_arrays(
            [self._stems.ids_of(stems), self._rests.ids_of(rests)]
        )
        in_turn = np.arange(len(halves)).reshape(2, -1).T.ravel()
        distinct = _concat_lists(halves.take(in_turn), np.arange(0, len(halves) + 1, 2))
        return _concat_lists(distinct.take(coded.indices), words.offsets.to_numpy())

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Many stems share an input, since inputs cost more than words. Each stem's last token marks its end."""
        bounds = np.append(np.arange(0, len(stems), _STEMS_PER_INPUT), len(stems))
        ids, _ = flatten(
            _encode_texts(
                self._model, pc.binary_join(to_list_array(stems, bounds), " ")
            )
        )
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return to_list_array(
            ids, ends[lengths_to_offsets(pc.binary_length(stems).to_numpy() > 0)]
        )


class _TokenCache:
    """The ids of the strings seen so far. It starts afresh beyond ``limit``, which bounds memory and changes no id."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], limit: int):
        self._encode, self._limit = encode, limit
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, strings: pa.Array) -> pa.ListArray:
        if len(self._known) > self._limit:
            self._known, self._ids = self._known[:0], self._ids[:0]
        coded = strings.dictionary_encode()
        # The hash table is built from the batch's strings, which are far fewer than the known ones.
        places = (
            pc.index_in(self._known, value_set=coded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.full(len(coded.dictionary), -1)
        matched = np.flatnonzero(places >= 0)
        entries[places[matched]] = matched
        unknown = coded.dictionary.filter(entries < 0)
        entries[entries < 0] = len(self._known) + np.arange(len(unknown))
        self._known = pa.concat_arrays([self._known, unknown])
        self._ids = pa.concat_arrays([self._ids, self._encode(unknown)])
        return self._ids.take(entries[coded.indices.to_numpy()])


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, lengths = [np.empty(0, np.int32)], []
    for part in iter_batch_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[part].to_pylist(), add_special_tokens=False
        )
        lists = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(lists), np.int32))
        lengths.extend(map(len, lists))
    return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Part words into lowered letters and the marks after them. A word of any other form is all rest."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    marks = pc.utf8_ltrim(words, _LETTERS)
    is_parted = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(marks)),
        pc.binary_length(words),
    )
    return pc.if_else(is_parted, pc.utf8_lower(stems), ""), pc.if_else(
        is_parted, marks, words
    )


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the runs of lists that lie between the bounds."""
    values, offsets = flatten(lists)
    return to_list_array(values, offsets[bounds])
