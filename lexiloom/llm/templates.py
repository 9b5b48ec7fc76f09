"""Normalize text into templates by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of currency, length, mass, volume, time and other measures. Those in _UNIT_NOUNS also have an -s plural.
_UNIT_NOUNS = """
    dollar cent euro pound rupee peso franc millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    yard mile acre hectare milligram gram kilogram kilo ounce ton tonne lb milliliter millilitre liter litre gallon
    quart pint cup teaspoon tablespoon second minute hour day week month year degree watt volt joule calorie byte
""".split()
_UNIT_FORMS = "$ € £ ¥ ₹ % percent yen mm cm km inch inches foot feet ft mg kg oz ml mph kph celsius fahrenheit".split()

# Words that are capitalized only because they start a sentence.
_SENTENCE_OPENERS = """
    a after all an and are as at because before both but by calculate can compute determine did do does during each
    every explain find for from given he her his how i if in is it its let my no of on our she since so solve some
    suppose that the their then there these they this those to was we were what when where which while who why with
    write you your
""".split()

_UNITS = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_UNIT_FORMS]
_NON_NAME_WORDS = _NUMBER_WORDS + _UNITS + _SENTENCE_OPENERS

_LETTER = r"[\p{L}\p{M}&&[^぀-鿿]]"
_NUMBER_WORD = f"(?i:{'|'.join(_NUMBER_WORDS)})(?!{_LETTER})"
_NUMBER_START = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*_NUMBER_WORDS)
)
_CAPITALIZED = r"\p{Lu}\p{M}*+\p{Ll}"
_NAME_WORD = f"(?={_CAPITALIZED})(?!(?i:{'|'.join(filter(str.isalpha, _NON_NAME_WORDS))})(?!{_LETTER})){_LETTER}++"
_TOKEN_PATTERN = "|".join(
    [
        # A multi-word name or number. The lookaheads reject almost all other words early.
        rf"(?=\p{{Lu}}{_LETTER}++[ -]\p{{Lu}}){_NAME_WORD}(?:[ -]{_NAME_WORD})++",
        f"(?=(?i:{_NUMBER_START})){_NUMBER_WORD}(?:[ -]{_NUMBER_WORD})++",
        # A run of letters, a number, a currency or percent sign, or one character of a script written without spaces.
        f"{_LETTER}++",
        r"\p{Nd}++(?:[.,/:]\p{Nd}++)*+|[\p{Sc}%぀-鿿]",
    ]
)
# Any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s\s*+(?<!\S )"
_MAX_RARITY_BITS = 14


def tokens_of(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols, preserving case. 'Mary Jane' and 'twenty-five' are one token each."""
    return F.regexp_extract_all(
        F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "), F.lit(_TOKEN_PATTERN), 0
    )


def token_rarity(token: Column) -> Column:
    """Estimate a token's surprisal in bits from its length. Common words are short, so no corpus statistics are needed."""
    num_bytes = F.octet_length(token)
    return F.least(
        F.when(_is_numeral(token), 3 * num_bytes + 4).otherwise(2 * num_bytes + 2),
        F.lit(_MAX_RARITY_BITS),
    )


def to_template(tokens: Column) -> Column:
    """Replace each token with its type's placeholder, or lowercase it. A name is a capitalized word that is not all caps."""

    def normalize_token(token: Column, lowercased: Column) -> Column:
        normalized_known_word = (
            F.when(lowercased.isin(_NUMBER_WORDS), NUMBER)
            .when(lowercased.isin(_UNITS), UNIT)
            .otherwise(lowercased)
        )
        return (
            F.when(lowercased.isin(_NON_NAME_WORDS), normalized_known_word)
            .when(_is_numeral(token), NUMBER)
            .when(
                (token.contains(" ") | token.contains("-"))
                & token.rlike(f"^{_NUMBER_WORD}"),
                NUMBER,
            )
            .when((token != lowercased) & token.rlike(f"^{_CAPITALIZED}"), NAME)
            .otherwise(lowercased)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def _is_numeral(token: Column) -> Column:
    return (token >= "0") & (token < ":")
