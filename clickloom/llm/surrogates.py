"""Pseudonymize PII with keyed, format-preserving surrogates, using only DataFrame operations.

Each surrogate is derived from a keyed digest of its entity, so mentions are replaced consistently
across the corpus, regardless of case or separators. Digits stay digits, letters keep their script,
case and vowel/consonant class, and card and account numbers have valid checksums. A given name maps
to another of the same gender and script.

Collisions are detected across the whole corpus. A surrogate is redrawn if it matches a real entity
or is already assigned to another. Only these overrides are joined back to the texts, and the
materialized intermediate tables contain digests and surrogates, never real values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.llm import entities
from clickloom.llm.frames import (
    join_to_corpus,
    column,
    restore_input_columns,
    nest_input_columns,
)
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

# (pattern, alphabet) pairs: a character matching the pattern is replaced from that alphabet.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áäéèíóöúü"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωά-ίό-ώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρτφχ"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
    (r"\p{IsHan}", "山川田中林木本石井水天明文安"),
    (r"\p{IsArabic}", "بتجحدرزسشعفقكلمن"),
    (r"\p{L}", "bcdfghjklmnpqrstvwxyz"),
)
HEX_LETTERS = "abcdef"
# Leading digits that are always valid for both area codes and social security numbers.
LEADING_DIGITS = "234578"
# Entity kinds identified by their letters and digits only, ignoring separators.
GROUPED_KINDS = ("phone", "card", "ssn", "iban", "mac")
# Maximum number of digest-derived digits appended when an entity exhausts its draws.
OVERFLOW_DIGITS = 18


def replace_personal_data(
    documents: DataFrame, key: str, text: str = "text", max_draws: int = 8
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``n_entities``, the replaced mention count.

    Anyone with ``key`` can test guesses against the surrogates. Its digest, which is equally
    sensitive, appears in query plans. An entity that collides on all ``max_draws`` attempts gets a
    longer surrogate, favoring uniqueness over format. Null, empty and entity-free texts are
    unchanged. Duplicate rows stay identical, and collisions resolve in favor of the smaller digest.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    rows = nest_input_columns(documents, F.xxhash64(column(text)).alias("text_key"))
    original = F.col("row")[text]
    overrides = _resolve_collisions(
        _with_entity_mentions(rows, original), secret, max_draws
    )
    annotated = _with_entity_mentions(
        join_to_corpus(rows, overrides, "text_key"), original
    )

    def replace_mention(mention: Column) -> Column:
        def build_surrogate(digest: Column) -> Column:
            draw = F.coalesce(F.try_element_at("redrawn", digest), F.lit(0))
            extra_digits = F.pmod(
                F.xxhash64(digest), F.lit(10**OVERFLOW_DIGITS)
            ).cast("string")
            suffix = F.when(draw == max_draws, extra_digits).otherwise("")
            return F.concat(
                _generate_surrogate(mention.kind, mention.body, digest, draw), suffix
            )

        body = (
            F.when(mention.kind.isNull(), mention.body)
            .when(
                mention.kind == entities.GIVEN_NAME,
                _surrogate_given_name(mention.body, secret),
            )
            .otherwise(
                _let(_digest(mention.kind, mention.body, secret), build_surrogate)
            )
        )
        return F.concat(mention.before, body, mention.after)

    segments = F.zip_with(
        entities.split_on_mentions(original, F.col("persons")),
        F.transform("mentions", replace_mention),
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    rewritten = F.when(F.size("mentions") > 0, F.array_join(segments, "")).otherwise(
        original
    )
    count = F.expr("coalesce(array_size(filter(mentions, m -> m.kind IS NOT NULL)), 0)")
    row = F.col("row").withField(identifier(text), rewritten)
    return restore_input_columns(
        annotated.select(row.alias("row"), count.alias("n_entities")), "n_entities"
    )


def _with_entity_mentions(rows: DataFrame, text: Column) -> DataFrame:
    with_persons = rows.withColumn("persons", entities.extract_name_words(text))
    return with_persons.withColumn(
        "mentions", entities.mentions(text, F.col("persons"))
    )


def _resolve_collisions(annotated: DataFrame, secret: str, max_draws: int) -> DataFrame:
    """For each ``text_key`` with collisions, map the affected digests to their final draw index."""
    kind = F.col("kind")
    body = F.col("body")
    digest = F.col("digest")
    # An outer explode stops Spark from inferring a filter that would scan each text again.
    occurrences = materialize_as_table(
        annotated.select("text_key", F.inline_outer("mentions"))
        .filter(kind != entities.GIVEN_NAME)
        .withColumn("digest", _digest(kind, body, secret))
        .select(
            "text_key",
            "digest",
            "kind",
            _generate_surrogate(kind, body, digest, F.lit(0)).alias("body"),
        )
    )
    # The first surrogate has the real value's format, so it serves as the template for later draws.
    pending = materialize_as_table(
        occurrences.drop("text_key").dropDuplicates(["digest"])
    )
    names = annotated.sparkSession.range(1).select(
        F.explode(_word_list(entities.ALL_GIVEN_NAMES))
    )
    reserved = names.select(_digest(F.lit(entities.NAME), F.col("col"), secret))
    used = pending.select("digest").union(reserved)

    collision_dfs = []
    for draw in range(max_draws):
        candidate = _digest(
            kind, _generate_surrogate(kind, body, digest, F.lit(draw)), secret
        )
        rank = F.row_number().over(
            Window.partitionBy("claim").orderBy(digest.asc_nulls_first())
        )
        candidates = pending.withColumn("claim", candidate).unionByName(
            used.toDF("claim"), True
        )
        ranked = materialize_as_table(
            candidates.withColumn("won", rank == 1).filter(digest.isNotNull())
        )
        used = used.union(ranked.filter("won").select("claim"))
        pending = ranked.filter("NOT won").select("digest", "kind", "body")
        collision_dfs.append(pending.select("digest"))
        if pending.isEmpty():
            break

    retries = (
        reduce(DataFrame.union, collision_dfs)
        .groupBy("digest")
        .agg(F.expr("int(count(*)) AS draw"))
    )
    collided = attach_lookups(occurrences, Lookup.build(retries, ["digest"])).filter(
        "draw IS NOT NULL"
    )
    draw_by_digest = F.map_from_entries(F.collect_set(F.struct("digest", "draw")))
    return materialize_as_table(
        collided.groupBy("text_key").agg(draw_by_digest.alias("redrawn"))
    )


def _digest(kind: Column, body: Column, secret: str) -> Column:
    """Return a 128-bit keyed digest of the entity's kind and normalized value."""
    normalized = _let(
        F.lower(body),
        lambda lower: F.when(
            kind.isin(*GROUPED_KINDS), _strip_separators(lower)
        ).otherwise(lower),
    )
    return F.substring(
        F.sha2(F.concat_ws(":", F.lit(secret), kind, normalized), 256), 1, 32
    )


def _generate_surrogate(
    kind: Column, body: Column, digest: Column, draw: Column
) -> Column:
    """Generate the surrogate for one draw, using ``body`` only as a format template."""

    def hash_mod(modulus: Column | int, position: Column) -> Column:
        return F.pmod(F.xxhash64(digest, draw, position), F.lit(modulus)).cast("int")

    def replace_octet(old: Column, position: Column) -> Column:
        digits = F.length(old)
        lowest, count = (
            F.lit(by_digits)[digits - 1] for by_digits in ([1, 10, 100], [9, 90, 155])
        )
        return (lowest + hash_mod(count, position)).cast("string")

    def replace_chars(is_hex: Column) -> Column:
        def replace_char(old: Column, index: Column) -> Column:
            alnum_index = F.length(_strip_separators(F.left(body, index)))
            position = F.when(kind.isin(*GROUPED_KINDS), alnum_index).otherwise(index)
            lower = F.lower(old)
            alphabet = F.when(is_hex & lower.rlike("[a-f]"), HEX_LETTERS)
            is_leading_digit = (
                kind.isin("phone", "ssn") & (position == 0) & lower.rlike(r"\d")
            )
            alphabet = alphabet.when(is_leading_digit, LEADING_DIGITS)
            for pattern, letters in ALPHABETS:
                alphabet = alphabet.when(lower.rlike(pattern), letters)
            new = _let(
                alphabet.otherwise(lower),
                lambda chars: F.substring(
                    chars, 1 + hash_mod(F.length(chars), position), 1
                ),
            )
            return _let(
                new,
                lambda letter: F.when(old == lower, letter).otherwise(F.upper(letter)),
            )

        return F.array_join(F.transform(F.split(body, ""), replace_char), "")

    def fix_checksum(new: Column) -> Column:
        card = F.when(kind == "card", _make_valid_card(body, new))
        return card.when(kind == "iban", _make_valid_iban(body, new)).otherwise(new)

    is_hex = kind.isin("secret", "ipv6", "mac") & body.rlike("^[0-9A-Fa-f:-]+$")
    ipv4 = F.array_join(F.transform(F.split(body, r"\."), replace_octet), ".")
    return F.when(kind == "ipv4", ipv4).otherwise(
        _let(_let(is_hex, replace_chars), fix_checksum)
    )


def _make_valid_iban(old: Column, new: Column) -> Column:
    """Return ``new`` with the country code of ``old`` and valid mod-97 check digits."""
    country = F.substring(old, 1, 2)
    account = F.substr(new, F.lit(5))
    rotated = F.split(F.concat(_strip_separators(account), country, F.lit("00")), "")

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    check_digits = 98 - F.aggregate(rotated, F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _make_valid_card(old: Column, new: Column) -> Column:
    """Return ``new`` with the leading network digit of ``old`` and a valid Luhn check digit."""
    payload = F.concat(F.left(old, F.lit(1)), F.substring(new, 2, F.length(new) - 2))
    digits = F.reverse(F.split(_strip_separators(payload), "")).cast("array<int>")
    terms = F.transform(digits, lambda digit, index: digit * (2 - index % 2))
    digit_sums = F.transform(
        terms, lambda term: F.when(term > 9, term - 9).otherwise(term)
    )
    total = F.aggregate(digit_sums, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate_given_name(name: Column, secret: str) -> Column:
    """Map a name one-to-one to the next name of the same gender and script in a keyed cycle."""
    old, new = [], []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda given: hashlib.sha256((secret + given).encode()).digest()
        )
        old += cycle
        new += cycle[1:] + cycle[:1]
    return F.element_at(
        _word_list(new), F.array_position(_word_list(old), name).cast("int")
    )


def _word_list(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may otherwise repeat it in lambdas."""
    return F.transform(F.array(value), func)[0]
