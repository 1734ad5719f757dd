"""Synthetic labelled sentences for training the PII model when no real labels are available.

Each contains one generated value surrounded by random words: either PII or a hard negative.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    lit,
    lpad,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tillworks.llm.columns import bind_once
from tillworks.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Character set for each template placeholder. "!" marks a Luhn check digit, "??" IBAN check digits.
PLACEHOLDER_CHARS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "&": digits + "abcdef",
    "|": digits + "ABCDEF",
    "*": digits + ascii_letters,
}


class TemplateFamily(NamedTuple):
    """Value templates and context words for one ``kind`` (``None`` for hard negatives)."""

    kind: str | None
    layouts: Sequence[str]
    before: Sequence[str]
    after: Sequence[str] = ("",)


def _pad_with_blanks(words: Sequence[str]) -> list[str]:
    return [*words, *[""] * len(words)]


# These formats are ambiguous; only the preceding keywords indicate whether they are PII.
CARD_LIKE_TEMPLATES = ["#" * 16, "#### #### #### ####", "####-####-####-####"]
PHONE_LIKE_TEMPLATES = ["#" * 10, "#" * 11, "###-####"]
SSN_LIKE_TEMPLATES = ["#" * 9]
SECRET_LIKE_TEMPLATES = [
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "|" * 40,
    "*" * 20,
    "*" * 32,
    "~~_" + "*" * 24,
]

EMAIL_TEMPLATES = [
    "~~~~ [at] ~~~~~ [dot] com",
    "~~~.~~~~(at)~~~~.org",
    "~~~~## @ ~~~~.net",
    "~ü~~@~~é~.de",
]
IP_ADDRESS_TEMPLATES = [
    "&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
    "2&&&:&&&::&&&&:&&&",
    "2&&&:&&&&::#",
]
CARD_TEMPLATES = [
    "#" * 15 + "!",
    "#### #### #### ###!",
    "####.####.####.###!",
    "#### ###### ####!",
]
PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "+## ### #######",
]
TRUNK_PHONE_TEMPLATES = [
    "0# ## ## ## ##",
    "0## #### ####",
    "0###/#######",
    "(0##) #### ####",
]
IBAN_TEMPLATES = [
    "^^?? #### #### #### #### ##",
    "^^??" + "#" * 18,
    "^^??^^^^" + "#" * 14,
]
DATE_TEMPLATES = [
    "20##-0#-1#",
    "0#.0#.19##",
    "1#/0#/20##",
    "2#.1#.20##",
    "19##-20##",
    "20## 20## 20##",
]
DATETIME_TEMPLATES = [
    "1#:2#:3#",
    "0#:4#:5#",
    "20##-1#-2# 1#:3#",
    "0#/1#/##",
    "2#.0#.##",
    "20##0#1#",
]
AMOUNT_TEMPLATES = [
    "## ### ###",
    "### ### ###",
    "##.###.###",
    "#####.##",
    "##.######",
    "#.##########",
]
NUMBER_TEMPLATES = ["#" * length for length in (6, 7, 8, 12, 13, 14, 18, 20)] + [
    "## ## ##",
    "## ### ## ##",
]
CODE_TEMPLATES = [
    "978-#-##-######-#",
    "^^##" + "#" * 12,
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
]
NAME_TEMPLATES = [
    "~~~~@2x.png",
    "~~~~@#.##.#",
    "~~~~~-~~~-~~~~~~-20##",
    "~~~~~~_~~~~~~~_#",
    "3##.##.###.##",
]

TEMPLATE_FAMILIES = [
    TemplateFamily(
        "email", EMAIL_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["email"])
    ),
    TemplateFamily(
        "ip", IP_ADDRESS_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["ip"])
    ),
    TemplateFamily("card", CARD_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["card"])),
    TemplateFamily("card", CARD_LIKE_TEMPLATES, CONTEXT_KEYWORDS["card"]),
    TemplateFamily(
        "phone", PHONE_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["phone"])
    ),
    TemplateFamily(
        "phone", TRUNK_PHONE_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["phone"])
    ),
    TemplateFamily("phone", PHONE_LIKE_TEMPLATES, CONTEXT_KEYWORDS["phone"]),
    TemplateFamily("ssn", ["###-##-####"], _pad_with_blanks(CONTEXT_KEYWORDS["ssn"])),
    TemplateFamily("ssn", SSN_LIKE_TEMPLATES, CONTEXT_KEYWORDS["ssn"]),
    TemplateFamily("iban", IBAN_TEMPLATES, _pad_with_blanks(CONTEXT_KEYWORDS["iban"])),
    TemplateFamily("secret", SECRET_LIKE_TEMPLATES, CONTEXT_KEYWORDS["secret"]),
    TemplateFamily(
        None,
        CARD_LIKE_TEMPLATES + PHONE_LIKE_TEMPLATES + SSN_LIKE_TEMPLATES,
        _pad_with_blanks(NON_PII_KEYWORDS),
    ),
    TemplateFamily(None, SECRET_LIKE_TEMPLATES, _pad_with_blanks(NON_PII_KEYWORDS)),
    TemplateFamily(
        None, ["###-###-####", "###-##-####", "#" * 15 + "!"], NON_PII_KEYWORDS
    ),
    TemplateFamily(None, DATE_TEMPLATES, _pad_with_blanks(NON_PII_KEYWORDS)),
    TemplateFamily(None, DATETIME_TEMPLATES, _pad_with_blanks(NON_PII_KEYWORDS)),
    TemplateFamily(
        None,
        AMOUNT_TEMPLATES,
        _pad_with_blanks(NON_PII_KEYWORDS),
        _pad_with_blanks(UNITS),
    ),
    TemplateFamily(
        None,
        NUMBER_TEMPLATES,
        _pad_with_blanks(NON_PII_KEYWORDS),
        _pad_with_blanks(UNITS),
    ),
    TemplateFamily(None, CODE_TEMPLATES, _pad_with_blanks(NON_PII_KEYWORDS)),
    TemplateFamily(None, NAME_TEMPLATES, _pad_with_blanks(NON_PII_KEYWORDS)),
]
TEMPLATE_FAMILY_SCHEMA = "struct<kind: string, layouts: array<string>, before: array<string>, after: array<string>>"


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``doc_id``, ``text`` and ground-truth ``spans``, deterministic per seed."""

    def random_index(size: Column, *salts: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), "id", *map(lit, salts)), size).cast("int")

    def random_choice(choices: Column, salt: str) -> Column:
        return choices[random_index(F.size(choices), salt)]

    def fill_template(template: Column, salt: str) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            choices = from_json(
                lit(json.dumps(PLACEHOLDER_CHARS)), "map<string, string>"
            )[char]
            replacement = substring(
                choices, random_index(F.length(choices), salt, index) + 1, 1
            )
            return coalesce(replacement, char)

        return array_join(transform(split(template, ""), fill_placeholder), "")

    families_json = json.dumps([family._asdict() for family in TEMPLATE_FAMILIES])
    family = random_choice(
        from_json(lit(families_json), f"array<{TEMPLATE_FAMILY_SCHEMA}>"), "family"
    )
    prefix = concat(
        fill_template(lit("~~~~~ ~~~ ~~~~~~ "), "lead"),
        random_choice(col("family.before"), "before"),
        random_choice(lit([" ", " ", " ", ": ", " is ", ' = "']), "link"),
    )
    value = bind_once(
        fill_template(random_choice(col("family.layouts"), "layout"), "value"),
        _with_check_digits,
    )
    suffix = concat(
        random_choice(lit([" ", " ", ", ", ". ", '" ', "\n"]), "stop"),
        random_choice(col("family.after"), "after"),
        fill_template(lit(" ~~~~ ~~~~~~~"), "tail"),
    )
    start = F.length("lead").cast("long")
    span = struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return (
        spark.range(num_rows)
        .withColumn("family", family)
        .select(
            "id",
            "family.kind",
            prefix.alias("lead"),
            value.alias("value"),
            suffix.alias("tail"),
        )
        .select(
            col("id").alias("doc_id"),
            concat("lead", "value", "tail").alias("text"),
            when(isnotnull("kind"), array(span)).otherwise(array()).alias("spans"),
        )
    )


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "!?", "00")
    luhn_digit = ((10 - luhn_remainder(extract_digits(zeroed))) % 10).cast("string")
    iban_digits = lpad((98 - iban_remainder(zeroed)).cast("string"), 2, "0")
    return (
        when(value.contains("!"), replace(value, lit("!"), luhn_digit))
        .when(value.contains("??"), replace(value, lit("??"), iban_digits))
        .otherwise(value)
    )
