"""Split texts into pre-tokens: the words, numbers, symbols and whitespace that BPE encodes separately."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hangarlake.llm.ragged import Ragged

# The split pattern of byte-level BPE vocabularies in the GPT-2 family.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16, which tiktoken and tokenizers still treat as symbols.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# The possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def pretokenize(
    texts: pa.Array, special_tokens: Sequence[str] = ()
) -> tuple[pa.Array, Ragged]:
    """Return the distinct pre-tokens of ``texts`` as bytes, and each text as a sequence of indices into them.

    A space before a non-whitespace character always starts a pre-token. Texts are split there first, so
    the expensive regex runs only once per distinct chunk.
    """
    text_bytes = Ragged.of_bytes(texts)
    chunks, text_offsets = text_bytes.cut_before(
        _mark_spaces_before_words(text_bytes, special_tokens)
    )
    encoded_chunks = chunks.to_binary().dictionary_encode()

    distinct_chunks = encoded_chunks.dictionary.cast(pa.string())
    split = _make_splitter(_build_pattern(distinct_chunks), special_tokens)
    tokens = []
    offsets = [0]
    for chunk in distinct_chunks.to_numpy(zero_copy_only=False):
        tokens += split(chunk)
        offsets.append(len(tokens))
    pretokens = pa.array(tokens, pa.string()).cast(pa.binary()).dictionary_encode()
    chunk_ids_by_text = Ragged(encoded_chunks.indices.to_numpy(), text_offsets)
    return pretokens.dictionary, chunk_ids_by_text.substitute(
        Ragged(pretokens.indices.to_numpy(), np.array(offsets))
    )


def _mark_spaces_before_words(
    texts: Ragged, special_tokens: Sequence[str]
) -> np.ndarray:
    can_start_word = np.ones(256, bool)
    can_start_word[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False
    word_start_mask = np.append(can_start_word[texts.values], False)
    word_start_mask[texts.offsets] = False
    return (texts.values == ord(" ")) & word_start_mask[1:]


def _build_pattern(chunks: pa.Array) -> str:
    """Pin :data:`PRETOKEN_PATTERN` to Unicode 16. The exclusions are slow, so they are added only when needed."""
    new_chars = (
        "["
        + regex.sub(
            r"\s*(\w+)\s*",
            lambda match: chr(int(match[1], 16)),
            _POST_UNICODE_16_RANGES,
        )
        + "]"
    )
    if not pc.any(pc.match_substring_regex(chunks, new_chars)).as_py():
        return PRETOKEN_PATTERN
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{new_chars}]", PRETOKEN_PATTERN
    )


def _make_splitter(
    pattern: str, special_tokens: Sequence[str]
) -> Callable[[str], list[str]]:
    split_plain = regex.compile(pattern).findall
    if not special_tokens:
        return split_plain
    special_regex = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))})"
    )

    def split(text: str) -> list[str]:
        tokens = []
        for i, part in enumerate(special_regex.split(text)):
            tokens += [part] if i % 2 else split_plain(part)
        return tokens

    return split
