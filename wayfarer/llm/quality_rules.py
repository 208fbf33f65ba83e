"""Quality rules: basic text measures, and how far a text's make-up lies from that of its language.

Two histograms describe a text: the shares of character classes, and the shares of common words.
The same histograms averaged over all documents of a language are its reference; which words are common
in a language is counted in its documents too. A text whose Jensen-Shannon distance to every reference is
large is no running text: tables, shouting, symbol noise or one phrase over and over.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import by_portions, dense, portions, split_words
from wayfarer.session import ship_package

N_COMMON = 40  # common words of a language
MIN_DOCUMENTS = 30  # of a language before it has a reference
CLASSES = ("lower", "upper", "digit", "stop", "symbol", "other")
STOPS = ".,;:!?'\"()-"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Reference:
    """Mean shares of the CLASSES and of the common words (the last one: all other words) of a language."""

    classes: np.ndarray
    common: list[str]
    words: np.ndarray


@dataclass
class Limits:
    """A text fails with fewer words than min_words, or with a larger percentage of its words in
    repeated three-word windows than max_repeated. A text of at least min_compared words also fails
    beyond either distance: each limit is a base plus a margin over the square root of the number of
    words, since the histograms of short texts scatter more."""

    min_words: int = 50
    max_repeated: int = 50
    min_compared: int = 50
    class_distance: tuple[float, float] = (0.15, 0.65)
    word_distance: tuple[float, float] = (0.28, 0.9)


def _bare(words) -> pa.Array:
    """The different words without case and the punctuation round them."""
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), characters=".,;:")


@lru_cache(1)
def _class_of() -> np.ndarray:
    """The place in CLASSES of each code point's class."""
    places = {"Ll": 0, "Lu": 1, "Nd": 2, "Sm": 4, "Sc": 4, "Sk": 4, "So": 4}
    table = np.array([places.get(unicodedata.category(chr(point)), 5) for point in range(sys.maxunicode + 1)], np.int64)
    table[[ord(sign) for sign in STOPS]] = 3
    table[[ord(sign) for sign in "#*%&@/\\"]] = 4
    return table


def _class_shares(words) -> np.ndarray:
    """The shares of character classes in each text."""
    # Counted for each different word, then summed over the text's words.
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32)
    width = len(CLASSES)
    per_word = np.bincount(np.repeat(np.arange(len(lengths)) * width, lengths) + _class_of()[points], minlength=len(lengths) * width).reshape(-1, width)
    classes = np.column_stack([words.per_row(one.astype(float)) for one in per_word.T])
    return classes / np.maximum(classes.sum(1, keepdims=True), 1)


def _word_shares(words, bare: pa.Array, common: list[str], chosen: np.ndarray) -> np.ndarray:
    """The shares of the common words, and last of all others, in each text that the mask `chosen` marks."""
    spot = pc.fill_null(pc.index_in(bare, pa.array(common, bare.type)), len(common)).to_numpy(zero_copy_only=False).astype(np.int64)
    width, n = len(common) + 1, int(chosen.sum())
    take = chosen[words.rows]
    row = (np.cumsum(chosen) - 1)[words.rows[take]]
    counts = np.bincount(row * width + spot[words.codes[take]], minlength=n * width).reshape(-1, width)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _repeated(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which items have an equal one in the same row."""
    group = dense(*keys, rows)
    return np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)


def _measures(texts: pa.Array, words) -> np.ndarray:
    """The columns of MEASURES for each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    number = lambda array: array.to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    out[:, 0] = np.bincount(words.rows, minlength=len(texts))
    out[:, 1] = words.per_row(number(pc.utf8_length(words.vocabulary)))
    out[:, 2] = words.per_row(number(pc.count_substring_regex(words.vocabulary, SYMBOLS)))

    lines = pc.split_pattern(texts, "\n")
    of_text = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    encoded = lines.flatten().dictionary_encode()
    filled = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    keep = filled[code] if len(code) else np.zeros(0, bool)
    code, of_text = code[keep], of_text[keep]
    out[:, 3] = np.bincount(of_text, minlength=len(texts))
    if len(code):
        out[:, 3] -= np.bincount(of_text[np.unique(dense(code, of_text), return_index=True)[1]], minlength=len(texts))

    code, row = words.codes, words.rows
    if len(code) > 2:
        whole = row[2:] == row[:-2]
        again = np.zeros(len(code), bool)
        start = np.flatnonzero(whole)[_repeated(row[2:][whole], code[:-2][whole], code[1:-1][whole], code[2:][whole])]
        for step in range(3):
            again[start + step] = True
        out[:, 4] = np.bincount(row[again], minlength=len(texts))
    return out


def _languages(batch: pa.RecordBatch, name: str) -> tuple[list[str], np.ndarray]:
    """The different languages of a batch, and the number of each row's language, -1 for none."""
    encoded = batch[name].dictionary_encode()
    return encoded.dictionary.to_pylist(), pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The N_COMMON words that stand in the most documents, for each lang with MIN_DOCUMENTS that have words."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (portion for whole in batches for portion in portions(whole)):
            words = split_words(batch["text"])
            names, lang = _languages(batch, "lang")
            bare = _bare(words).dictionary_encode()
            code = bare.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            known = lang[words.rows] >= 0
            code, row = code[known], words.rows[known]
            if not len(code):
                continue
            first = np.unique(dense(code, row), return_index=True)[1]
            pairs, n = np.unique(lang[row[first]] * len(bare.dictionary) + code[first], return_counts=True)
            of_lang, of_word = np.divmod(pairs, len(bare.dictionary))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(of_lang)), bare.dictionary.take(pa.array(of_word)).cast(pa.string()),
                                              pa.array(n)], names=["lang", "word", "n"])
            every, n = np.unique(lang[np.unique(row)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(every)), pa.nulls(len(every), pa.string()), pa.array(n)],
                                             names=["lang", "word", "n"])

    counts = (docs.select("text", F.col("lang").cast("string")).mapInArrow(count, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).where("word is null or word <> ''"))
    # A null word counts all documents of the language, so it comes first.
    order = Window.partitionBy("lang").orderBy(F.desc("n"), F.asc_nulls_first("word"))
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= N_COMMON + 1).collect()
    enough = {row.lang for row in top if row.word is None and row.n >= MIN_DOCUMENTS}
    return {lang: sorted(row.word for row in top if row.lang == lang and row.word is not None) for lang in enough}


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """The reference of every value of lang, from all its documents (columns text and lang).

    Every document with a word counts once, whatever its length. The result has a few short rows per
    language. A language with fewer than MIN_DOCUMENTS documents has no reference."""
    common = common_words(docs)
    width = len(CLASSES) + N_COMMON + 1

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros(width + 1) for lang in common}
        for batch in (portion for whole in batches for portion in portions(whole)):
            words = split_words(batch["text"])
            if not len(words.codes):
                continue
            names, lang = _languages(batch, "lang")
            classes, bare = _class_shares(words), _bare(words)
            filled = np.bincount(words.rows, minlength=words.n_rows) > 0
            for k, name in enumerate(names):
                if name in common:
                    chosen = filled & (lang == k)
                    shares = _word_shares(words, bare, common[name], chosen).sum(0)
                    sums[name][: len(CLASSES)] += classes[chosen].sum(0)
                    sums[name][len(CLASSES) : len(CLASSES) + len(shares)] += shares
                    sums[name][-1] += chosen.sum()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "sums"])

    if not common:
        return {}
    partial = docs.select("text", F.col("lang").cast("string")).mapInArrow(total, "lang string, sums array<double>")
    whole = partial.groupBy("lang").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)]).alias("sums"))
    references = {}
    for row in whole.collect():
        means = np.array(row.sums[:-1]) / row.sums[-1]
        references[row.lang] = Reference(means[: len(CLASSES)], common[row.lang], means[len(CLASSES) :][: len(common[row.lang]) + 1])
    return references


def _distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to the reference: 0 for equal shares, 1 for nothing in common."""
    middle = (rows + reference) / 2
    part = lambda p: np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)
    return np.sqrt(np.clip((part(rows) + part(np.broadcast_to(reference, rows.shape))) / 2, 0, 1))


def quality(docs: DataFrame, references: dict[str, Reference], text: str = "text", limits: Limits = Limits(), lang: str = "lang") -> Column:
    """A struct with the MEASURES of each text, its distances to a reference (class_distance and
    word_distance), base_failed and kept.

    The reference is that of the text's language or, if the text is too far from it and so may be in
    another language, the closest of all. Texts whose language is null or has no reference are not
    compared, and their distances are 0. Null counts as an empty text, which has no words and fails."""

    def judge(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"]
        words = split_words(texts)
        measures = _measures(texts, words)
        n_words, repeated = measures[:, 0], measures[:, 4]
        allowed = np.column_stack([base + margin / np.sqrt(np.maximum(n_words, 1)) for base, margin in (limits.class_distance, limits.word_distance)])
        distances = np.zeros((len(texts), 2))
        if references and len(words.codes):
            classes, bare = _class_shares(words), _bare(words)

            def apart(chosen: np.ndarray, one: Reference) -> np.ndarray:
                return np.column_stack([_distance(classes[chosen], one.classes), _distance(_word_shares(words, bare, one.common, chosen), one.words)])

            for k, name in enumerate((of_row := _languages(batch, "1"))[0]):
                chosen = (of_row[1] == k) & (n_words > 0)
                if name in references and chosen.any():
                    distances[chosen] = apart(chosen, references[name])
            chosen = (distances > allowed).any(1)
            if chosen.any():
                each = np.array([apart(chosen, one) for one in references.values()])
                distances[chosen] = each[each.sum(2).argmin(0), np.arange(chosen.sum())]
        failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeated * n_words)
        far = (distances > allowed).any(1)
        kept = ~failed & ~(far & (n_words >= limits.min_compared))
        columns = [*measures.T, *distances.T, failed, kept]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                          names=[*MEASURES, "class_distance", "word_distance", "base_failed", "kept"])

    kind = ", ".join(f"{name} long" for name in MEASURES) + ", class_distance double, word_distance double, base_failed boolean, kept boolean"
    language = docs[lang].cast("string") if references else F.lit(None).cast("string")
    return F.arrow_udf(lambda texts, languages: by_portions(judge)(texts, languages), kind)(docs[text], language)
