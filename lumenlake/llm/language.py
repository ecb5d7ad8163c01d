"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language
gets a raw-content dictionary of sample documents; a text is compressed with
all of them and the smallest result wins, unless it wins too narrowly.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import text_sample

UNKNOWN = "und"

# Documents per language that the dictionaries are made of, and the bytes that each dictionary keeps.
SAMPLE_DOCUMENTS = 60
DICTIONARY_BYTES = 50_000

# A long document gives its share of a dictionary in pieces of this many characters.
PIECE = 200

# Texts are compressed in blocks of so many characters, so that in a long text
# the dictionary counts as much at the end as at the start.
BLOCK = 1_000
LEVEL = 6

# The winner must be smaller than the second by this share.
LEAST_MARGIN = 0.002

_WORD = re.compile(r"[^\W\d_]+")

RESULT = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def letters_only(text: str) -> str:
    """The words of a text in lower case: signs and digits say nothing about its language."""
    return " ".join(_WORD.findall(text.lower()))


def excerpt(text: str, size: int) -> str:
    """The words of a text, or ``size`` characters of them in pieces from all its parts."""
    words = letters_only(text)
    pieces = max(1, size // PIECE)
    if len(words) <= size:
        return words
    return " ".join(words[i * (len(words) - PIECE) // pieces :][:PIECE] for i in range(pieces))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from SAMPLE_DOCUMENTS of its documents, chosen by a hash of the text.

    Each document gives as much as the others, from all its parts, so that a
    header which many share does not fill the dictionary. Rows without a text or
    language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text <> '' and lang is not null")
    sample = text_sample(rows, "text", ["lang"], SAMPLE_DOCUMENTS)
    size = F.floor(DICTIONARY_BYTES / F.count(F.lit(1)).over(Window.partitionBy("lang")))

    @F.arrow_udf(returnType=T.StringType())
    def cut(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([excerpt(text.as_py(), size.as_py()) for text, size in zip(texts, sizes)], pa.string())

    samples: dict[str, list[str]] = {}
    excerpts = sample.select("lang", F.xxhash64("text").alias("hash"), cut("text", size).alias("words"))
    for row in excerpts.orderBy("lang", "hash").collect():
        samples.setdefault(row["lang"], []).append(row["words"])
    return {name: " ".join(texts).encode() for name, texts in samples.items()}


def language_of(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A column function from text to RESULT: language, confidence from 0 to 1, and whether it is clear.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted. A tie goes to the first language by name and is not accepted.
    """

    def identify(texts: pa.Array) -> pa.Array:
        compressors = []
        for name in sorted(dictionaries):
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)))
        found = []
        for text in (value.as_py() for value in texts):
            words = letters_only(text or "")
            if not any(map(str.isalpha, words)) or not compressors:
                found.append((UNKNOWN, 0.0, False))
                continue
            blocks = [words[i : i + BLOCK].encode() for i in range(0, len(words), BLOCK)]
            sizes = sorted((sum(len(c.compress(block)) for block in blocks), name) for name, c in compressors)
            best, name = sizes[0]
            second = sizes[1][0] if len(sizes) > 1 else 2 * best
            margin = 1 - best / second
            found.append((name, margin, margin >= LEAST_MARGIN))
        names, scores, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=RESULT.fieldNames(),
        )

    return F.arrow_udf(identify, returnType=RESULT)
