"""Tell a text's language by how well samples of each language help compress it.

A compressor that starts with a sample of the right language in its window finds
more of the text there than with any other, so the smallest result names the
language. Samples are raw zstandard dictionaries cut from labelled texts.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What bounds the samples: whole texts per language, and languages, the most frequent first.
SAMPLE_TEXTS, SAMPLE_LANGUAGES = 60, 200
#: Long texts are compressed in pieces of so many bytes, each with the sample in reach.
PIECE_BYTES = 16_384
UNDETERMINED = "und"


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id") -> dict[str, bytes]:
    """A sample of text for each value of ``lang``: ``SAMPLE_TEXTS`` whole texts at most.

    Texts are chosen by a hash of ``order``, so the choice depends on nothing
    else. Rows without a text or a language are left out. Each language is first
    thinned to a few times the texts wanted, so a common one is no more work for
    the task that ranks it than a rare one. Other columns are ignored.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.lit("order"), order).alias("at"))
    labelled = labelled.filter("lang IS NOT NULL AND length(trim(text)) > 0")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    sizes = sizes.orderBy(F.desc("texts"), "lang").limit(SAMPLE_LANGUAGES)
    one_in = F.greatest(F.floor(F.col("texts") / (4 * SAMPLE_TEXTS)), F.lit(1))
    some = labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("at"), one_in) == 0)
    place = F.expr("row_number() OVER (PARTITION BY lang ORDER BY at, text)")
    chosen = some.withColumn("place", place).filter(F.col("place") <= SAMPLE_TEXTS).orderBy("lang", "place")
    samples: dict[str, bytes] = {}
    for row in chosen.collect():
        samples[row.lang] = samples.get(row.lang, b"") + _as_bytes(row.text) + b"\n"
    return samples


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return sum(len(compressor.compress(data[at : at + PIECE_BYTES])) for at in range(0, len(data), PIECE_BYTES))


def _as_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> dict[str, zstandard.ZstdCompressor]:
    # Matches of three bytes count, since texts may be a few words.
    settings = zstandard.ZstdCompressionParameters.from_level(
        3,
        min_match=3,
        search_log=4,
        strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    kind = zstandard.DICT_TYPE_RAWCONTENT
    return {
        lang: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(sample, dict_type=kind), compression_params=settings
        )
        for lang, sample in samples
    }


def identify_languages(
    docs: DataFrame,
    samples: dict[str, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_margin: float = 0.01,
) -> DataFrame:
    """One row per row of ``docs``: id, ``nearest``, ``margin`` and ``lang_pred``.

    ``nearest`` is the language whose sample makes the text smallest (``und`` for
    texts that are null or have no letter; of equals, the one with the longer sample).
    ``margin`` is the share by which the next language's result is larger.
    ``lang_pred`` is ``nearest``, or ``und`` where the margin is below
    ``least_margin``. Without samples all are ``und``. Whole texts are compressed, long
    ones piece by piece, so the margin does not shrink with their length; other
    columns are ignored.
    """
    listed = tuple(sorted(samples.items(), key=lambda item: (-len(item[1]), item[0])))

    @F.pandas_udf("nearest string, margin double")
    def compared(texts: pd.Series) -> pd.DataFrame:
        compressors = _compressors(listed)
        found = []
        for text in texts:
            if not compressors or not text or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0))
                continue
            data = _as_bytes(text)
            sizes = [_compressed_size(c, data) for c in compressors.values()]
            least, *others = sorted(sizes)
            margin = 1 - least / others[0] if others else 1.0
            found.append((listed[sizes.index(least)][0], margin))
        return pd.DataFrame(found, columns=["nearest", "margin"])

    judged = docs.select(id_col, compared(F.col(text_col)).alias("found"))
    sure = F.col("found.margin") >= least_margin
    return judged.select(
        id_col, "found.nearest", "found.margin", F.when(sure, F.col("found.nearest")).otherwise(UNDETERMINED).alias("lang_pred")
    )
