"""Synthetic names, addresses and free text, generated from short word lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, initcap, lit, lpad

from tillworks.functions.draws import RandomSampler

# Consonant-vowel pairs used to build synthetic proper names.
SYLLABLES = [consonant + vowel for consonant in "bdfghjklmnprstvz" for vowel in "aeiou"]

# Reserved example domains, so that synthetic email addresses never reach a real person.
EMAIL_DOMAINS = "example.com example.net example.org".split()

# English word lists for addresses, company names, products and reviews.
STREET_SUFFIXES = "Avenue Close Drive Lane Road Square Street Way".split()
COMPANY_SUFFIXES = "Brothers Goods Imports Makers Partners Supply Trading Works".split()
PRODUCT_ADJECTIVES = (
    "Classic Compact Deluxe Everyday Folding Light Modern Portable Rugged Smart".split()
)
MATERIALS = "Bamboo Canvas Ceramic Copper Cotton Glass Leather Oak Steel Wool".split()
PRODUCT_NOUNS = "Atlas Bag Ball Bottle Chair Charger Jacket Journal Lamp Planter Racket Speaker".split()
PRODUCT_USES = (
    "camping commuting cooking gifts reading school sport travel weekends work".split()
)
REVIEW_ASPECTS = (
    "colour delivery design finish fit manual packaging price quality size".split()
)
REVIEW_ADJECTIVES = "acceptable disappointing excellent fair fine flawless good ordinary poor superb".split()


def proper_name(sampler: RandomSampler, tag: str, num_syllables: int) -> Column:
    return initcap(
        concat(*(sampler.choice(f"{tag}.{i}", SYLLABLES) for i in range(num_syllables)))
    )


def street_address(sampler: RandomSampler) -> Column:
    return concat_ws(
        " ",
        sampler.integer("house", 1, 999).cast("string"),
        proper_name(sampler, "street", 3),
        sampler.choice("street kind", STREET_SUFFIXES),
    )


def digits(sampler: RandomSampler, tag: str, num_digits: int) -> Column:
    return lpad(
        sampler.integer(tag, 0, 10**num_digits - 1).cast("string"), num_digits, "0"
    )


def phone_number(sampler: RandomSampler) -> Column:
    """Generate a phone number with the unassigned country code 999."""
    return concat_ws(
        "-", lit("+999"), *(digits(sampler, f"phone.{i}", 4) for i in range(3))
    )


def company_name(sampler: RandomSampler) -> Column:
    suffix = sampler.choice("company kind", COMPANY_SUFFIXES)
    return concat_ws(" ", proper_name(sampler, "company", 2), suffix)


def product_name(sampler: RandomSampler) -> Column:
    return concat_ws(
        " ",
        sampler.choice("quality", PRODUCT_ADJECTIVES),
        sampler.choice("material", MATERIALS),
        sampler.choice("article", PRODUCT_NOUNS),
    )


def product_description(sampler: RandomSampler) -> Column:
    return concat(
        product_name(sampler),
        lit(" from the "),
        proper_name(sampler, "range", 3),
        lit(" range, made for "),
        sampler.choice("use", PRODUCT_USES),
        lit("."),
    )


def review_text(sampler: RandomSampler, num_sentences: int = 3) -> Column:
    def build_sentence(index: int) -> Column:
        aspect = sampler.choice(f"aspect.{index}", REVIEW_ASPECTS)
        adjective = sampler.choice(f"is.{index}", REVIEW_ADJECTIVES)
        return concat(lit("The "), aspect, lit(" is "), adjective, lit("."))

    return concat_ws(" ", *map(build_sentence, range(num_sentences)))
