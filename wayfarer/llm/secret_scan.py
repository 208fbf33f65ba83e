"""Secrets in texts: known formats, and strings that look random.

Long unbroken strings are put through a battery of tests. Each asks how unlikely a string so close to
random would be if it were made of words: evenness of the characters (chi-squared), number of runs of
one kind of character, and dependence of neighbouring letters. What random strings look like follows from
the encoding, which is inferred. The tests are combined, and within each document a false-discovery limit,
which grants longer strings more as they can prove more, decides which strings count as secrets. All of it
consists of Spark SQL expressions on the text column.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")  # in the order in which spans with one start are listed
SHORTEST_VALUE = 12  # of an assigned secret
FALSE_SHARE = 0.001  # of ordinary strings among those called random

# Words as they stand in names, paths and prose; their letter pairs tell the tests what ordinary strings are made of.
ORDINARY_WORDS = ("account action address against always andere archive author available because before between binary border browser buffer "
                  "business button calendar change channel children cliente client cluster collection column command common company component "
                  "computer config configuration connection content context control conversion country create current customer database default "
                  "delete description design desktop detail development device different direction directory display distance document download "
                  "driver editor element enable engine example execute export extension factory feature filter folder format forward framework "
                  "function general getting global habitat handler header height history import information install instance integer interface "
                  "international javascript journal keyboard kitchen language layout length library license machine manager market maximum "
                  "message method minimum mobile module monitor mountain native network number object office online option output oxygen package "
                  "parameter parser password people performance physical picture platform player policy position private process product profile "
                  "project property public quality question random reader record request resource response result schedule schema school search "
                  "section security sequence server service session setting should simple software source special standard string structure "
                  "system target template thread through ticket training transaction travel unique update upload version virtual visible webhook "
                  "website weight window without zwischen").split()

# Mean and deviation (of a single character) of the tests' measures over identifiers and paths made of words.
REPEATS = 0.065, 0.11  # chance that two characters are equal, whatever their case
KIND_CHANGES = 0.28, 0.28  # share of neighbours of which one is a capital, small letter or digit and the other is not
VOWEL_CHANGES = 0.62, 0.53  # the same for vowels, consonants and digits, where letters are of one case
FAMILIARITY = 0.6, 1.65  # how much likelier, as a logarithm, a character is after the one before than in a random string

PART = 256  # characters of the pieces from which masked texts are put together
SPAN = "struct<start: bigint, end: bigint, value: string>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it. Every step doubles the reach, so long arrays take hardly longer per number."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, numbers, lambda done, step: F.transform(
        done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x)))


def _found(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of the pattern with their places in code points, end exclusive."""
    def place(matches: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches,
                             lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("bigint"))
        ends = _once(lengths, lambda known: _running(known, lambda a, b: a + b))
        return F.zip_with(ends, matches, lambda end, match: F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("value")))

    return F.when(text.rlike(pattern), _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, within half a percent."""
    half = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, half).otherwise(1 - half)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _letter_pairs() -> Column:
    """Logarithms of how likely each character is after each other one in ordinary strings, at 27 * first + second.

    Characters are 1 to 26 for letters and 0 for digits, which mostly follow each other."""
    pairs, single = np.zeros((27, 27)), np.ones(27)
    for word in ORDINARY_WORDS:
        codes = np.frombuffer(word.encode(), np.uint8) - 96
        np.add.at(single, codes, 1)
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    single[0] = single[1:].sum() / 9
    chance = (pairs + 6 * single / single.sum()) / (pairs.sum(1, keepdims=True) + 6)
    chance[0] *= 0.4 / chance[0, 1:].sum()
    chance[0, 0] = 0.6
    return F.array(*[F.lit(value) for value in np.log(chance).ravel().tolist()])


def _repeats(codes: Column, n: Column) -> Column:
    """The chance that two characters are equal. Chi-squared against equal shares grows and falls with it."""
    squares = _total(F.transform(F.array_distinct(codes), lambda code: F.pow(F.size(F.filter(codes, lambda x: x == code)).cast("double"), 2.0)))
    return (squares - n) / (n * (n - 1))


def _changes(signs: Column, n: Column, capitals: str, small: str) -> Column:
    """The share of neighbours of different kinds: digits, and letters as the kinds given for A to Z and a to z."""
    kinds = F.translate(signs, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", capitals + small + "0" * 10)
    return (F.char_length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / (n - 1)


def _familiarity(codes: Column, n: Column, letter: Column, digit: Column) -> Column:
    """How much likelier characters are after the ones before than in a random string, in which a letter
    of either case has the chance `letter` and all digits together have `digit`."""
    known = _letter_pairs()
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.get(known, a * 27 + b) - F.when(b > 0, F.log(letter)).otherwise(F.log(digit)))
    return _total(pairs) / (n - 1)


def _p_value(value: Column) -> Column:
    """How likely a string made of words is to look as random as this one.

    The encoding is inferred from the characters: hexadecimal, base32, base36, base62 or letters only, in
    one case or both. Strings without letters or with fewer than 16 letters and digits get 1."""
    def battery(signs: Column) -> Column:
        n = F.char_length(signs).cast("double")
        both = signs.rlike("[a-z]") & signs.rlike("[A-Z]")
        cases = F.when(both, 2).otherwise(1)
        letters = F.when(signs.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)
        digits = F.when(~signs.rlike("[0-9]"), 0).when(signs.rlike("^([a-z2-7]+|[A-Z2-7]+)$") & (letters == 26), 6).otherwise(10)
        size = cases * letters + digits
        below = lambda measured, usual: (usual[0] - measured) * F.sqrt(n) / usual[1]
        vowels = "".join("v" if sign in "aeiou" else "c" for sign in "abcdefghijklmnopqrstuvwxyz")
        runs = F.when(both, -below(_changes(signs, n, "A" * 26, "a" * 26), KIND_CHANGES)).otherwise(below(_changes(signs, n, vowels, vowels), VOWEL_CHANGES))
        folded = F.split(F.lower(signs), "")
        numbered = F.transform(folded, lambda sign: F.greatest(F.ascii(sign) - 96, F.lit(0)))
        z = (below(_repeats(folded, n), REPEATS) + runs + 2 * _once(numbered, lambda codes: below(_familiarity(codes, n, cases / size, digits / size), FAMILIARITY))) / 6**0.5
        return F.when((n >= 16) & signs.rlike("[A-Za-z]"), _once(z, _upper_tail)).otherwise(1.0)

    return _once(F.regexp_replace(value, "[^A-Za-z0-9]", ""), battery)


def _random(candidates: Column) -> Column:
    """Those of a document's candidate spans that the false-discovery limit lets count as random.

    Spans are ranked by p-value over weight, a span's weight being its length over the mean length."""
    def passing(ranked: Column) -> Column:
        allowed = F.transform(ranked, lambda one, i: F.when(one["p"] <= FALSE_SHARE * (i + 1) / F.size(ranked), i + 1).otherwise(0))
        return F.transform(F.slice(ranked, F.lit(1), F.array_max(allowed)), lambda one: one["span"])

    def rank(mean: Column, spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda one: F.struct(
            (_p_value(one["value"]) * mean / F.char_length(one["value"])).alias("p"), one.alias("span"))))

    def choose(spans: Column) -> Column:
        mean = _total(F.transform(spans, lambda one: F.char_length(one["value"]).cast("double"))) / F.size(spans)
        return F.when(F.size(spans) > 0, _once(_once(mean, lambda m: rank(m, spans)), passing)).otherwise(spans)

    return _once(candidates, choose)


def _labelled(spans: Column, kind: str) -> Column:
    """The spans with their kind, as structs that sort by start and then in the order of KINDS."""
    return F.transform(spans, lambda one: F.struct(one["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                   F.lit(kind).alias("kind"), one["end"].alias("end"), one["value"].alias("value")))


def find_secrets(docs: DataFrame, into: str = "secrets", text: str = "text") -> DataFrame:
    """`docs` with a column of all secrets of each whole text: structs of kind, start, end and value.

    Places count code points, end exclusive, sorted by start and then in the order of KINDS. The first
    three kinds are found by format; assigned values shorter than SHORTEST_VALUE don't count. Kind
    `random` adds what only the tests find. A null text is empty and has none, repeated rows get the same
    secrets, and an empty table gives an empty one. A column named like `into` is replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    value = lambda one: F.char_length(F.regexp_extract(one["value"], ASSIGNMENT, 2))
    by_kind = {
        "assign": F.filter(_found(whole, ASSIGNMENT), lambda one: value(one) >= SHORTEST_VALUE),
        "access": _found(whole, ACCESS_KEY),
        "hex": _found(whole, HEX),
        "random": _random(_found(whole, CANDIDATE)),
    }
    ordered = F.array_sort(F.concat(*[_labelled(spans, kind) for kind, spans in by_kind.items()]))
    return docs.withColumn(into, F.transform(ordered, lambda one: F.struct(one["kind"], one["start"], one["end"], one["value"])))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """`docs` (text, n_chars) with every secret replaced by the mask; overlapping secrets get one mask.

    All rows and columns stay. n_chars is counted anew for texts that change; null texts stay null."""
    name = "_secrets"
    while name in docs.columns:
        name += "_"
    def masked(spans: Column) -> Column:
        parts = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
        return _once(F.struct(parts.alias("parts"), _running(F.transform(spans, lambda one: one["end"]), F.greatest).alias("reach")), lambda known: put_together(spans, known))

    def put_together(spans: Column, known: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PART).cast("int")
            near = F.slice(known["parts"], first + 1, F.floor(end / PART).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), (start % PART + 1).cast("int"), (end - start).cast("int"))

        before = lambda i: F.when(i > 0, F.get(known["reach"], i - 1)).otherwise(F.lit(0))
        pieces = F.transform(spans, lambda one, i: F.when(one["start"] >= before(i), F.concat(between(before(i), one["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), between(F.element_at(known["reach"], -1), F.char_length("text").cast("bigint")))

    found = find_secrets(docs, name)
    changed = F.size(name) > 0
    result = found.withColumn(name, F.when(changed, masked(F.col(name))))
    out = [F.coalesce(F.col(name), F.col(c)).alias(c) if c == "text"
           else F.when(F.col(name).isNotNull(), F.char_length(name).cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars"
           else F.col(c) for c in docs.columns]
    return result.select(*out)
