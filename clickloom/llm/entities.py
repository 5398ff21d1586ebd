"""Detect PII and secrets in text using Spark's built-in regex functions.

An entity has a *body* to replace, plus a prefix (*before*) and suffix (*after*) to preserve, such
as a phone number's country code, a secret's label, a top-level domain or a gendered surname ending.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by gender and script. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Petra Priya
        Rachel Sabine Sandra Sarah Sofia Sophie Susan""".split(),
    (
        "male",
        "Latin",
    ): """Ahmed Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Daniel
        David Edward François George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin
        Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre
        Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("female", "Greek"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "male",
        "Greek",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Titles and phrases that precede a name, and surname suffixes that indicate gender.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora|My name is"
GENDERED_ENDINGS = "ova|ová|eva|ska|ski|ова|ева|ина|ая|ов|ев|ин|ий|ου|ος|ης|ας"

# Street address suffixes, and prefixes of well-known access token formats.
STREET_WORDS = "Street|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
TOKEN_PREFIXES = (
    "AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-"
)

NAME, GIVEN_NAME = "name", "given name"


class EntityPattern(NamedTuple):
    """One format of an entity ``kind``, defined by three regexes without capturing groups."""

    kind: str
    before: str
    body: str
    after: str = ""


_LETTER_OR_DIGIT = r"A-Za-z0-9À-ԯ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALIZED = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?(?!\p{L})"

# Order matters: the first matching pattern takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"[{_LETTER_OR_DIGIT}][{_LETTER_OR_DIGIT}._%+-]{{0,63}}+"
        rf"@[{_LETTER_OR_DIGIT}-]++(?:\.[{_LETTER_OR_DIGIT}-]++){{0,8}}",
        r"\.\p{L}{2,}",
    ),
    EntityPattern(
        "secret",
        r"(?i:password|passwd|passphrase|pwd|(?:client)?secret|(?:access|api|auth|refresh)?token"
        r"""|(?:api|access|private|secret)[_-]?key)["']? ?[:=] ?["']?""",
        r"""[^\s"']{5,}[A-Za-z0-9]""",
    ),
    # JWTs, prefixed or bearer tokens, passwords in URLs, and private keys.
    EntityPattern("secret", "", r"eyJ[\w-]{8,}+(?:\.[\w-]{8,}+){2}"),
    EntityPattern(
        "secret",
        f"(?:(?:Bearer )?(?:{TOKEN_PREFIXES})|Bearer )",
        r"[\w-]{16,}+(?:\.[\w-]++)*+",
    ),
    EntityPattern(
        "secret",
        r"[a-z][a-z0-9+]{1,15}+://[^\s:/@]{1,64}+:",
        r"[^\s/@]{1,128}+",
        r"@[\w.-]++",
    ),
    EntityPattern(
        "secret",
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\s]{16,}+",
        "-----END",
    ),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "card", "", r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,19}"
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\(?\d{1,4}\)?(?:[ .-]?\d){6,10}"
    ),
    EntityPattern("mac", "", r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}"),
    EntityPattern(
        "phone",
        r"(?<!\d[.,])0",
        r"[1-9](?:[ .-]\d\d){4}|[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4}",
    ),
    EntityPattern(
        "street", "", rf"\d{{1,5}}(?: {_CAPITALIZED}){{1,3}}", f" (?:{STREET_WORDS})"
    ),
)

# Most words are just letters followed by a space. The lookahead skips them before any pattern is tried.
_STRUCTURED = "(?<![A-Za-z0-9])(?![a-z]++[,.]? [^:=]|\\s)(?:{})(?![A-Za-z0-9])".format(
    "|".join(
        f"{entity.before}(?:{entity.body}){entity.after}" for entity in ENTITY_PATTERNS
    )
)
_STRUCTURED_OR_CAPITALIZED = rf"{_STRUCTURED}|(?<!\p{{L}}){_CAPITALIZED}"
_GIVEN_NAME = "(?:{})".format("|".join(ALL_GIVEN_NAMES))
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLES})\.? |(?={_GIVEN_NAME} \p{{Lu}}))"
    rf"((?:{_CAPITALIZED} (?:{_GIVEN_NAME} |\p{{Lu}}\. )?)?{_CAPITALIZED}(?:-{_CAPITALIZED})?)"
)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of names that follow a title or start with a known given name.

    Every occurrence of these words in the same text is treated as a mention of a person.
    """
    names = F.regexp_extract_all(text, F.lit(_FULL_NAME), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def mentions(text: Column, name_words: Column) -> Column:
    """Return candidate entity mentions in order, as ``(kind, before, body, after)`` structs.

    ``kind`` is null for capitalized words that are not in ``name_words``.
    """
    matches = _apply_mention_pattern(
        name_words, lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    return F.transform(matches, lambda mention: _parse_mention(mention, name_words))


def split_on_mentions(text: Column, name_words: Column) -> Column:
    """Return the text segments before, between and after the ``mentions``."""
    return _apply_mention_pattern(name_words, lambda pattern: F.split(text, pattern))


def _apply_mention_pattern(
    name_words: Column, search: Callable[[str], Column]
) -> Column:
    return F.when(F.size(name_words) > 0, search(_STRUCTURED_OR_CAPITALIZED)).otherwise(
        search(_STRUCTURED)
    )


def _parse_mention(mention: Column, name_words: Column) -> Column:
    def parse_as(entity: EntityPattern) -> tuple[Column, Column]:
        pattern = rf"^({entity.before})({entity.body})({entity.after})\z"
        parts = [
            F.regexp_extract(mention, pattern, group).alias(name)
            for group, name in enumerate(EntityPattern._fields[1:], 1)
        ]
        kind = F.lit(entity.kind).cast("string").alias("kind")
        return mention.rlike(pattern), F.struct(kind, *parts)

    is_name = F.array_contains(name_words, mention)
    _, given_name = parse_as(EntityPattern(GIVEN_NAME, "", ".*"))
    _, surname = parse_as(EntityPattern(NAME, "", ".{3,}?|..", f"{GENDERED_ENDINGS}|"))
    _, non_entity = parse_as(EntityPattern(None, "", ".*"))
    parsed = F.when(is_name & mention.isin(ALL_GIVEN_NAMES), given_name).when(
        is_name, surname
    )
    for entity in ENTITY_PATTERNS:
        parsed = parsed.when(*parse_as(entity))
    return parsed.otherwise(non_entity)
