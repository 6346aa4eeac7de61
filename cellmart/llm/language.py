"""Compression-based language identification.

Each language has a raw-content zstandard dictionary consisting of sample text. A text is assigned to
the language whose dictionary compresses it to the fewest bytes. Only the sample is shuffled;
classification runs map-side.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.llm.blocks import as_bytes, map_texts, with_struct_fields
from cellmart.llm.words import WHITE_SPACE

UNDETERMINED = "und"

# Compress long texts in chunks of this size, or they would mostly match themselves instead of the dictionary.
_CHUNK_BYTES = 4096

_TO_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_IGNORED_CHARS = (string.digits + string.punctuation).encode()


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and remove digits and punctuation, which do not help identify the language."""
    return [
        b" " + text.translate(_TO_SPACES, _IGNORED_CHARS) + b" "
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def train_dictionaries(
    labeled_df: DataFrame,
    text: str = "text",
    language_column: str = "lang",
    passages: int = 256,
    passage_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, ordered from most to least common.

    Each language's sample is limited to one passage of ``passage_chars`` from each of at most ``passages`` texts.
    Sampling is hash-based, so it is deterministic and picks duplicates only once. Rows with a null language or
    no letters are ignored. Exceeding ``max_languages`` is an error, since every task receives all dictionaries.
    """
    training_df = labeled_df.select(*alias_columns(language=language_column, text=text))
    training_df = training_df.filter(
        F.isnotnull("language") & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            F.shiftright(text_hash, 20),
            F.greatest(F.length("text") - passage_chars + 1, F.lit(1)),
        )
        + 1
    )
    passage = F.struct(
        *alias_columns(
            draw=text_hash, text=F.substring("text", start.cast("int"), passage_chars)
        )
    )
    buckets_df = training_df.groupBy("language", F.pmod(text_hash, passages)).agg(
        *alias_columns(passage=F.min(passage), texts=F.count("*"))
    )
    sample = F.array_join(F.sort_array(F.collect_list("passage"))["text"], " ")
    samples_df = buckets_df.groupBy("language").agg(
        *alias_columns(sample=sample, texts=F.sum("texts"))
    )
    sample_rows = samples_df.orderBy(F.desc("texts"), "language").take(
        max_languages + 1
    )
    if len(sample_rows) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    return {
        row.language: _normalize_texts(pa.array([row.sample]))[0] for row in sample_rows
    }


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=(len(dictionary) + _CHUNK_BYTES).bit_length(),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=5,
    )
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        # With only one language, use an empty dictionary as the baseline for the margin.
        baselines = [b""] if len(dictionaries) == 1 else []
        self._compressors = [
            _build_compressor(dictionary)
            for dictionary in [*dictionaries.values(), *baselines]
        ]

    def __call__(self, texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        for text, has_letter in zip(
            _normalize_texts(texts),
            pc.match_substring_regex(texts, r"\pL").to_pylist(),
            strict=True,
        ):
            yield (
                self._classify(text)
                if has_letter and self._languages
                else (UNDETERMINED, 0.0, True)
            )

    def _classify(self, text: bytes) -> tuple[str, float, bool]:
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        compressed_sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=compressed_sizes.__getitem__)
        best_size = compressed_sizes.pop(best_index)
        margin = max(0.0, 1 - best_size / min(compressed_sizes))
        return self._languages[best_index], margin, margin < self._min_margin


def identify_languages(
    documents_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, replacing any existing columns with those names.

    ``score`` is the fraction of bytes (0 to 1) that the best dictionary saves over the second best on the
    untruncated text. Rows below ``min_margin`` are ``rejected`` but keep their prediction; ties go to the earlier
    dictionary. If a text is null or has no letters, or there are no dictionaries, the row is rejected as
    ``und`` with score 0. Duplicate rows are preserved, and an empty input gives an empty result.
    """
    classifier_factory = functools.partial(_Classifier, dict(dictionaries), min_margin)
    return with_struct_fields(
        documents_df,
        map_texts(
            text, classifier_factory, "lang_pred string, score double, rejected boolean"
        ),
    )
