"""Language identification by compression.

A text is compressed with one raw-content dictionary per language; the
dictionary that knows its words and word parts best gives the smallest size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import hash_fold, read_documents, text_udf

UNDETERMINED = "und"
PREDICTION = "best string, language string, margin double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary content by language, and how texts are compressed with it."""

    dictionaries: dict[str, bytes]
    level: int = 6
    piece_bytes: int = 4096

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        out = {}
        for language, content in sorted(self.dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=self.level)
            out[language] = zstandard.ZstdCompressor(
                level=self.level, dict_data=known, write_checksum=False, write_content_size=False)
        return out


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                  sample_docs: int = 250, passage_chars: int = 600) -> LanguageModel:
    """Dictionaries from about ``sample_docs`` labelled texts per language.

    The sample is chosen by a hash of the text, so it does not depend on row
    order or partitioning; each chosen text gives one passage of at most
    ``passage_chars`` characters at a hashed offset.  All passages go into the
    language's dictionary, which so holds about 150,000 characters at most.  Rows without a text or
    label are left out.  The driver receives only this bounded sample.
    """
    rows = labelled.select(F.lower(F.col(text_col)).alias("text"), F.col(label_col).alias("label")).dropna()
    counts = {r["label"]: r["n"] for r in labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
              .dropna().groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel({})
    picked = F.lit(False)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    for label, n in counts.items():
        picked = picked | ((F.col("label") == F.lit(label)) & (draw < sample_docs / n))
    room = F.greatest(F.char_length("text") - passage_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", F.lit("offset")), room.cast("bigint")) + 1
    passages = rows.filter(picked).select(
        "label", F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("passage"),
        F.xxhash64("text").alias("order")).distinct().collect()
    content: dict[str, list[bytes]] = {label: [] for label in counts}
    for row in sorted(passages, key=lambda r: (r["order"], r["passage"])):
        content[row["label"]].append(row["passage"].encode())
    return LanguageModel({k: b"\n".join(v) for k, v in content.items() if len(b"\n".join(v)) >= 8})


def predict_language(text: Column, model: LanguageModel, min_margin: float = 0.01, scale_bytes: float = 4.0) -> Column:
    """A struct of ``best``, ``language``, ``margin`` and ``score`` for every whole text.

    ``best`` is the language with the smallest compressed size (the first by
    name on a tie).  ``margin`` is how much larger the second smallest size
    is, as a share.  ``language`` is ``best``, or null where the margin is
    below ``min_margin``: too close to call.  ``score`` falls from 1 towards
    ``1 / languages`` as other sizes come within a few times ``scale_bytes``.
    Null texts, texts without a letter, and any text when the model knows no
    language get ``und`` and score 0.
    """

    def start():
        compressors, has_letter, piece = model.compressors(), regex.compile(r"\p{L}").search, model.piece_bytes

        def one(value: str | None):
            if value is None or not compressors or not has_letter(value):
                return {"best": UNDETERMINED, "language": UNDETERMINED, "margin": 0.0, "score": 0.0}
            data = value.lower().encode("utf-8", "replace")
            sizes = sorted((sum(len(c.compress(data[i:i + piece])) for i in range(0, len(data), piece)), language)
                           for language, c in compressors.items())
            least, best = sizes[0]
            margin = (sizes[1][0] - least) / least if len(sizes) > 1 else 1.0
            score = 1 / sum(math.exp(-min(700.0, (size - least) / scale_bytes)) for size, _ in sizes)
            return {"best": best, "language": best if margin >= min_margin else None, "margin": margin, "score": score}

        return one

    return text_udf(start, PREDICTION)(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's most likely language, learned from the documents outside the held-out quarter.

    ``lang_pred`` is the closest language; ``accepted`` is false where the
    margin over the next one is too narrow to rely on it.
    """
    docs = read_documents(spark, tables)
    held_out = hash_fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.best").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.language").isNotNull().alias("accepted"), F.col("found.margin").alias("margin"))
