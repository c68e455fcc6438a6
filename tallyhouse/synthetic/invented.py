"""Column expressions for fake names and contact details. Names are built from random syllables."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, lower

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.text import flatten_address, truncate_phone

_ONSETS = "B Br C Cl D Dr F G Gr H J K L M N P R S St T Tr V W Z".split()
_MEDIAL_CONSONANTS = "b d g l ll m n nd r rr s t v".split()
_VOWELS = "a e i o u".split()
_FIRST_SYLLABLES = [onset + vowel for onset in _ONSETS for vowel in _VOWELS]
_MIDDLE_SYLLABLES = [
    consonant + vowel for consonant in _MEDIAL_CONSONANTS for vowel in _VOWELS
]

_FIRST_NAME_ENDINGS = "l n na ra s th".split()
_LAST_NAME_ENDINGS = "berg ford ley man ski son ton wood".split()
_CITY_ENDINGS = "bridge burg dale field haven mouth port ville".split()
_COMPANY_ENDINGS = "co lux tek x".split()
_COMPANY_KINDS = "Group Industries Ltd Partners Supply Trading Works".split()
_STREET_KINDS = "Avenue Court Lane Road Row Street Way".split()
_PRODUCT_ADJECTIVES = (
    "Classic Compact Daily Folding Light Modular Quiet Rugged Smart Soft".split()
)
_PRODUCT_NOUNS = "Box Bundle Case Kit Pack Set Station Tool".split()
_CAPITALS = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ")

# RFC 2606 reserves these domains for examples, so mail can never reach a real recipient.
_MAIL_HOSTS = ["example.com", "example.net", "example.org"]


def first_name(rng: DeterministicRandom) -> Column:
    return _word(rng, "first_name", _FIRST_NAME_ENDINGS)


def last_name(rng: DeterministicRandom) -> Column:
    return _word(rng, "last_name", _LAST_NAME_ENDINGS)


def email(rng: DeterministicRandom, first_name_col: str, last_name_col: str) -> Column:
    """Generate an email address from the given first and last name columns."""
    local_part = lower(
        concat_ws(".", first_name_col, last_name_col, rng.digits("mailbox", 4))
    )
    return concat_ws("@", local_part, rng.choice("host", _MAIL_HOSTS))


def phone(rng: DeterministicRandom) -> Column:
    """Generate a phone number with the unassigned country code 999."""
    return truncate_phone(concat(lit("+999"), rng.digits("phone", 11)))


def city(rng: DeterministicRandom) -> Column:
    return _word(rng, "city", _CITY_ENDINGS)


def state(rng: DeterministicRandom) -> Column:
    return concat(rng.choice("region", ["Q", "X"]), rng.choice("state", _CAPITALS))


def zip_code(rng: DeterministicRandom) -> Column:
    return rng.digits("zip_code", 5)


def address(rng: DeterministicRandom) -> Column:
    """Generate a postal address in the single-line storage format."""
    house_number = rng.integer("house", 1, 9999).cast("string")
    street = _word(rng, "street", _LAST_NAME_ENDINGS)
    lines = [
        concat_ws(" ", house_number, street, rng.choice("street_kind", _STREET_KINDS)),
        city(rng),
        concat_ws(" ", state(rng), zip_code(rng)),
    ]
    return flatten_address(concat_ws("\n", *lines))


def product_name(rng: DeterministicRandom) -> Column:
    brand = _word(rng, "brand", _COMPANY_ENDINGS)
    return concat_ws(
        " ",
        brand,
        rng.choice("quality", _PRODUCT_ADJECTIVES),
        rng.choice("good", _PRODUCT_NOUNS),
    )


def company(rng: DeterministicRandom) -> Column:
    name = _word(rng, "company", _COMPANY_ENDINGS)
    return concat_ws(" ", name, rng.choice("company_kind", _COMPANY_KINDS))


def _word(rng: DeterministicRandom, tag: str, endings: list[str]) -> Column:
    parts = (_FIRST_SYLLABLES, _MIDDLE_SYLLABLES, endings)
    return concat(
        *(rng.choice(f"{tag}/{index}", part) for index, part in enumerate(parts))
    )
