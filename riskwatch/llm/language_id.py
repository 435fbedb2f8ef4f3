"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output. The
dictionaries are bounded in size and broadcast, so identification needs no shuffle.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.llm.batches import map_texts, cache_per_worker
from riskwatch.llm.tables import select_id_and_text, text_or_empty

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")

# ASCII digits, punctuation and control characters carry no language signal.
_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

# Zstandard skips matching in the last bytes of its input, which would be most of a short text.
_TRAILING_PADDING = bytes(24)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for dictionary fitting and language identification.

    Dictionaries are built from at most ``sample_rows`` distinct texts per language. Texts are
    compressed in segments of ``segment_bytes`` so that matches within a long text do not dominate.
    A prediction is rejected unless its compressed size is smaller than the second best by a
    fraction of at least ``min_margin``.
    """

    sample_rows: int = 2000
    max_languages: int = 500
    dictionary_bytes: int = 64 << 10
    segment_bytes: int = 4096
    level: int = 5
    min_margin: float = 0.03


def fit_dictionaries(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` of the top words by document frequency, most frequent last.

    Rows with a null ``lang`` or no words contribute nothing, and duplicate texts count once. Texts
    are sampled by hash. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    docs = labelled_docs.select(F.col("lang").cast("string"), text_or_empty()).dropna()
    docs = docs.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = docs.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts.head(settings.max_languages + 1))
    if len(counts) > settings.max_languages:
        raise ValueError(f"There are more than {settings.max_languages} languages")
    if not counts:
        return {}

    # Downsample to about twice the sample size first so a common language cannot overload one task.
    text_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    downsampled = docs.filter(
        F.col("draw") * text_count <= 2 * settings.sample_rows
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = downsampled.withColumn("rank", rank).filter(
        F.col("rank") <= settings.sample_rows
    )

    def extract_distinct_words(texts: pa.Array) -> dict[str, list]:
        return {"words": [list(set(_words(text))) for text in texts.to_pylist()]}

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top_words = (
        map_texts(
            sample.select("lang", "text"), extract_distinct_words, "words array<binary>"
        )
        .select("lang", F.explode("words").alias("word"))
        .filter(F.length("word") < settings.dictionary_bytes)
        .groupBy("lang", "word")
        .count()
        .withColumn("end", F.sum(F.length("word") + 1).over(frequency_window))
        .filter(F.col("end") <= settings.dictionary_bytes)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("end", "word")), asc=False)["word"])
    )
    return {
        lang: b" ".join([b"", *words, b""])
        for lang, words in sorted(top_words.collect())
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Return ``best_lang``, its ``score`` (0 to 1), its ``margin`` and ``lang`` for each document.

    ``lang`` is the best language, or ``und`` if it is ``rejected`` for a low margin. Ties are
    broken by language name and rejected. The result is ``und`` with score 0 if the text is null or
    has no letters, or if there are no dictionaries. Returns one row per input row, even for null or
    duplicate ids. Other input columns, including ``lang``, are ignored.
    """
    get_compressors = cache_per_worker(
        docs.sparkSession, _build_compressors, dict(dictionaries), settings.level
    )

    def predict_batch(texts: pa.Array) -> dict[str, tuple]:
        results = [
            _predict_language(text, get_compressors(), settings)
            for text in texts.to_pylist()
        ]
        return dict(
            zip(
                ("best_lang", "score", "margin"),
                zip(*results, strict=True),
                strict=True,
            )
        )

    predictions = map_texts(
        select_id_and_text(docs),
        predict_batch,
        "best_lang string, score double, margin double",
    )
    is_rejected = (F.col("margin") < settings.min_margin) | (F.col("margin") == 0)
    lang = F.when(is_rejected, UNDETERMINED).otherwise(F.col("best_lang"))
    return predictions.withColumns({"rejected": is_rejected, "lang": lang})


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


def _build_compressors(
    dictionaries: dict[str, bytes], level: int
) -> dict[str, zstandard.ZstdCompressor]:
    """Build one compressor per language, omitting the magic number and content size from frames.

    The minimum match length of 4 covers a three-letter word plus a space.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    return {
        lang: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=parameters,
        )
        for lang, content in dictionaries.items()
    }


def _predict_language(
    text: str,
    compressors: dict[str, zstandard.ZstdCompressor],
    settings: LanguageSettings,
) -> tuple[str, float, float]:
    """Return the best language, its score and its margin.

    Each extra compressed byte halves a language's weight in the score.
    """
    if not compressors or not _LETTER.search(text):
        return UNDETERMINED, 0.0, 0.0
    data = b" ".join([b"", *_words(text), b""])
    step = settings.segment_bytes
    segments = [
        data[start : start + step] + _TRAILING_PADDING
        for start in range(0, len(data), step)
    ]
    (min_size, lang), *others = sorted(
        (sum(len(compressor.compress(segment)) for segment in segments), lang)
        for lang, compressor in compressors.items()
    )
    score = 1 / (1 + sum(0.5 ** (size - min_size) for size, _ in others))
    return lang, score, 1 - min_size / others[0][0] if others else 1.0
