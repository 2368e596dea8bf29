"""Winnowed fingerprints of documents, as column expressions.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` neighbouring hashes the smallest one is
kept, the rightmost among equals, with its position. Which hash a window keeps depends only on the words
in it, so two texts that share ``WINDOW + GRAM - 1`` words in a row always share a kept hash, and the
positions say where. Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 4
# Between words; scripts written without spaces (Thai, kana, Chinese characters) count every character as a word.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F\u2000-\u206F\u3000-\u303F]+|(?<=[\u0E00-\u0E7F\u3040-\u9FFF])|(?=[\u0E00-\u0E7F\u3040-\u9FFF])"
_POSITIONS = 2**31 - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _minima(hashes: Column, window: int) -> Column:
    """The positions (from 0) that hold the smallest hash, rightmost among equals, of some window.

    The low bits of each hash make room for its position, counted from the end.
    """
    keys = F.transform(hashes, lambda h, at: h.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR(F.lit(_POSITIONS) - at))
    kept = _once(keys, lambda k: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(k) - window)),
        lambda start: F.least(*[F.get(k, start + i) for i in range(window)], F.get(k, start)))))
    return F.transform(F.filter(kept, lambda key: key.isNotNull()),
                       lambda key: (F.lit(_POSITIONS) - key.bitwiseAND(F.lit(_POSITIONS))).cast("int"))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept ``hashes`` of a text in order, and their ``positions`` in words from 0: a struct of two arrays.

    Upper and lower case count as equal, and so do all separators. A text of fewer than ``gram`` words is one
    run, and one of fewer runs than ``window`` is one window. Texts that are null or have no words have empty arrays.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAK), "")
    hashes = _once(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(w) - gram)),
        lambda start: F.xxhash64(*[F.get(w, start + i) for i in range(gram)]))).otherwise(F.array().cast("array<bigint>")))
    return _once(hashes, lambda h: _once(_minima(h, window), lambda kept: F.struct(
        F.transform(kept, lambda at: h[at]).alias("hashes"), kept.alias("positions"))))


def likeness(one: Column, other: Column) -> Column:
    """The share of two fingerprints' different hashes that both hold: 0 to 1, and 1 for two empty ones."""
    hashes = F.array(F.array_distinct(one["hashes"]), F.array_distinct(other["hashes"]))
    return _once(hashes, lambda h: _once(F.size(F.array_intersect(h[0], h[1])), lambda both: F.when(
        F.size(h[0]) + F.size(h[1]) == 0, 1.0).otherwise(
            both / F.greatest(F.lit(1), F.size(h[0]) + F.size(h[1]) - both))))


def as_text(prints: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal digits, an @ and its position, separated by spaces."""
    return F.array_join(F.zip_with(prints["hashes"], prints["positions"], lambda hash, position: F.concat_ws(
        "@", F.hex(hash), position.cast("string"))), " ")


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` with all their columns and the ``fingerprint`` of ``text``.

    Rows that repeat, or share an id, each get their own; an empty table gives an empty one. An existing
    column ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), gram, window))
