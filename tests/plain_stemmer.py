"""Pure-Python reference Porter2 stemmer, used to verify the Spark expression implementation.

The only irregular words handled are those ending in "-ying". The tests list others with their expected stems.
"""

VOWELS = "aeiouy"

# Rules for steps 2, 3 and 4, as suffix:replacement pairs.
STEP_2 = """
tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate ator:ate alism:al
aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble ogi:og fulli:ful
lessli:less li:
"""
STEP_3 = "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
STEP_4 = "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive: ize: ion:"

# These suffixes are only replaced when preceded by one of the given letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    if word in ("dying", "lying", "tying"):
        return word[0] + "ie"
    letters = []
    for letter in word:
        letters.append(
            "Y" if letter == "y" and (not letters or letters[-1] in VOWELS) else letter
        )
    word = "".join(letters)
    prefixes = [
        prefix for prefix in ("gener", "commun", "arsen") if word.startswith(prefix)
    ]
    r1_start = len(prefixes[0]) if prefixes else _region_after(word, 0)
    r2_start = _region_after(word, r1_start)
    word = _strip_tense_suffix(_strip_plural_suffix(word), r1_start)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    for rules, region_start in (
        (STEP_2, r1_start),
        (STEP_3, r1_start),
        (STEP_4, r2_start),
    ):
        replacements = dict(rule.split(":") for rule in rules.split())
        if suffix := max(
            (suffix for suffix in replacements if word.endswith(suffix)),
            key=len,
            default=None,
        ):
            base = word.removesuffix(suffix)
            if len(base) >= (r2_start if suffix == "ative" else region_start) and base[
                -1
            ] in REQUIRED_PRECEDING_LETTERS.get(suffix, base):
                word = base + replacements[suffix]
    last_index = len(word) - 1
    if word.endswith("e") and (
        last_index >= r2_start
        or (last_index >= r1_start and not _ends_with_short_syllable(word[:-1]))
    ):
        word = word[:-1]
    elif word.endswith("ll") and last_index >= r2_start:
        word = word[:-1]
    return word.replace("Y", "y")


def _region_after(word: str, start: int) -> int:
    region_starts = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i - 1] in VOWELS and word[i] not in VOWELS
    )
    return next(region_starts, len(word))


def _has_vowel(text: str) -> bool:
    return any(letter in VOWELS for letter in text)


def _ends_with_short_syllable(word: str) -> bool:
    pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return pattern == "vc" or (pattern.endswith("cvc") and word[-1] not in "wxY")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-3] + ("i" if len(word) > 4 else "ie")
    return (
        word[:-1]
        if word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _has_vowel(word[:-2])
        else word
    )


def _strip_tense_suffix(word: str, r1_start: int) -> str:
    suffix = next(
        (
            suffix
            for suffix in ("eedly", "ingly", "edly", "eed", "ing", "ed")
            if word.endswith(suffix)
        ),
        "",
    )
    base = word.removesuffix(suffix)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not _has_vowel(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
        return base[:-1]
    return (
        base + "e"
        if len(base) == r1_start and _ends_with_short_syllable(base)
        else base
    )
