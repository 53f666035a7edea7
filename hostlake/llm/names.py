"""Within a task: finding people's names, and inventing others of the same script and gender."""

import unicodedata
from collections.abc import Collection, Iterator
from random import Random
from typing import NamedTuple

import regex

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"


class _Script(NamedTuple):
    consonants: str
    vowels: str
    endings: dict[str, str]
    given_names: dict[str, str]


# Per script: the letters of invented names, the endings that mark their gender, and common given names.
_SCRIPTS = {
    "LATIN": _Script(
        "bdfghklmnprstv",
        "aeiou",
        {FEMALE: "ina", MALE: "o"},
        {
            FEMALE: "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
            "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María Monika Olivia Patricia Petra "
            "Sabine Sarah Sophie Susan Ursula",
            MALE: "Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier Jean "
            "John Joseph José Juan Jürgen Klaus Luis Manuel Michael Michel Miguel Nicolas Paul Peter Philippe Pierre "
            "Richard Robert Stefan Thomas William",
        },
    ),
    "CYRILLIC": _Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMALE: "ина", MALE: "ий"},
        {
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        },
    ),
    "GREEK": _Script(
        "βγδκλμνπρτ",
        "αειο",
        {FEMALE: "ία", MALE: "ος"},
        {
            FEMALE: "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία",
            MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
        },
    ),
}

# Forms of address, by the gender that they show.
_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа κυρία",
    MALE: "Mr Sir Herr Herrn Monsieur Señor Sr господин κύριος",
    None: "Dr Prof",
}

# Words that show two capitalised ones to be a person, when they stand before them and when they follow.
_CUES_BEFORE = "by|dear|said|says|asked|told|met|named|name is|I am|contact|thank|regards,|sincerely,|name:|author:"
_CUES_AFTER = "said|says|wrote|writes|told|asked|met|was born|died|sagte|schrieb|dijo|escribió|a dit|сказала?"

# After these, a given name is part of the name of a place.
_PLACE_WORDS = "San Santa São Saint Sainte St Sankt Fort Port Lake Mount Los Las"

# Chinese and Japanese forms of address, which follow the name.
_HONORIFICS = "さん|様|先生|女士|小姐"

_GENDER_OF_NAME = {
    name: gender
    for script in _SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
_GENDER_OF_TITLE = {
    title: gender for gender, titles in _TITLES.items() for title in titles.split()
}
_NAME = r"(?:\p{Lu}')?\p{Lu}[\p{Ll}\p{M}]+(?:-?\p{Lu}[\p{Ll}\p{M}]+)?"
_CAPITALISED_WORD = regex.compile(
    r"\b(?:\p{Lu}')?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?"
)
_NOT_AFTER_PLACE_WORD = rf"(?<!\b(?i:{_PLACE_WORDS.replace(' ', '|')})\.?[ -])"
_INITIAL = r"(?:\p{Lu}\. )?"
_SHOUTED = r"\p{Lu}{2,}"
_GIVEN_AND_FAMILY_NAME = (
    rf"(?!(?:\L<others>)\b)(?P<given>{_NAME}) {_INITIAL}(?P<family>{_NAME})"
)
_FULL_NAME = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{_NAME}) )?{_INITIAL}(?P<family>{_NAME})"
    rf"|(?=\p{{Lu}}[\p{{L}}\p{{M}}'-]++ \p{{Lu}}){_NOT_AFTER_PLACE_WORD}(?:"
    rf"(?:(?P<given>\L<names>) ){{1,3}}{_INITIAL}(?P<family>{_NAME}|{_SHOUTED})"
    rf"|(?<=\b(?i:{_CUES_BEFORE})\s{{1,3}}){_GIVEN_AND_FAMILY_NAME}"
    rf"|{_GIVEN_AND_FAMILY_NAME}(?= (?:{_CUES_AFTER})\b|, who\b|, [0-9]{{1,2}},| <\S{{1,64}}@)))\b",
    titles=list(_GENDER_OF_TITLE),
    names=[spelt for name in _GENDER_OF_NAME for spelt in (name, name.upper())],
    others=[*_GENDER_OF_TITLE, *_PLACE_WORDS.split(), "The"],
)
_WORD_AND_NEXT = regex.compile(
    rf"{_NOT_AFTER_PLACE_WORD}({_CAPITALISED_WORD.pattern})(?=(?: ({_NAME}|{_SHOUTED})\b)?)"
)
_IDEOGRAPHIC_NAME = regex.compile(
    rf"(?<!\p{{Han}})\p{{Han}}{{2,4}}(?={_HONORIFICS})|(?<=我叫|姓名[:：])\p{{Han}}{{2,3}}"
)
_PRONOUN = regex.compile(r"\b(?:(?P<female>she|her)|he|his|him)\b", regex.I)
_PRONOUN_WINDOW_CHARS = 120

# Russian and Greek surnames show gender and case in these endings, which are therefore kept.
SURNAME_ENDINGS = "(?:(?:ов|ев|ёв|ин)(?:а|у|е|ой|ым)?|ск(?:ий|ая|ой)|ο[ςσ]|ου|η[ςσ]|η)"
_SURNAME_ENDING = regex.compile(f"(?<=..){SURNAME_ENDINGS}$", regex.I)

NAME_PREFILTER_PATTERN = rf"(?:(?:{'|'.join(_GENDER_OF_TITLE)})\.?|\p{{Lu}}[\pL\pM]+) \p{{Lu}}|{_HONORIFICS}|我叫|姓名"

# The kind and the lower-case spelling of names.
Names = Collection[tuple[str, str]]


def surname_stem(word: str) -> str:
    """A word in lower case, without any ending that a surname changes by gender and case."""
    return _SURNAME_ENDING.sub("", word).lower()


def find_capitalised_words(text: str) -> Iterator[tuple[str, str | None]]:
    """Each such word that is no part of a place name, in lower case, and the stem of one that follows it directly."""
    for word, following in _WORD_AND_NEXT.findall(text):
        yield word.lower(), surname_stem(following) or None


def find_names(text: str, known: Names = ()) -> Iterator[tuple[str, int, int]]:
    """The kind, start and end of each part of a name.

    A person is introduced by a form of address, by a common given name, or by the words around a full name. There,
    its place says which part is the surname. Those parts, and the names that are ``known`` from elsewhere, then count
    anywhere in the text, also in capitals.
    """
    genders = {name: kind for kind, name in known if kind != FAMILY}
    kinds = {}
    placed = {}
    for person in _FULL_NAME.finditer(text):
        kinds.setdefault(surname_stem(person["family"]), FAMILY)
        placed[person.start("family")], what_follows = (
            FAMILY,
            text[person.end() : person.end() + _PRONOUN_WINDOW_CHARS],
        )
        for given, start in zip(
            person.captures("given"), person.starts("given"), strict=True
        ):
            placed[start] = genders.setdefault(
                given.lower(), _infer_gender(given, person["title"], what_follows)
            )
            kinds.setdefault(given.lower(), placed[start])
    kinds = {name: kind for kind, name in sorted(known)} | kinds
    for word in _WORD_AND_NEXT.finditer(text) if kinds else ():
        kind = placed.get(word.start()) or kinds.get(word[1].lower())
        if kind not in (None, FAMILY):
            yield kind, *word.span()
        elif kind or surname_stem(word[1]) in kinds:
            yield FAMILY, word.start(), word.start() + len(
                _SURNAME_ENDING.sub("", word[1])
            )
    if ideographic := set(_IDEOGRAPHIC_NAME.findall(text)):
        yield from (
            (FAMILY, *name.span())
            for name in regex.finditer(r"\L<names>", text, names=ideographic)
        )


def _infer_gender(given: str, title: str | None, what_follows: str) -> str:
    """By the name if it is a common one, else by the title, the next pronoun or the last letter."""
    if stated := _GENDER_OF_NAME.get(given.title()) or _GENDER_OF_TITLE.get(title):
        return stated
    if pronoun := _PRONOUN.search(what_follows):
        return FEMALE if pronoun["female"] else MALE
    return FEMALE if given.endswith(tuple("aаяαη")) else MALE


def generate_surrogate_name(kind: str, name: str, random: Random, leeway: int) -> str:
    """A name of the same kind and script, in lower case. Given names are real ones until there is ``leeway``."""
    script = _SCRIPTS.get(get_script(name[0]))
    if not script:
        return "".join(
            random.choice(get_replacement_alphabet(letter))
            for letter in name + name[0] * leeway
        )
    if kind != FAMILY and not leeway:
        return random.choice(script.given_names[kind].split()).lower()

    def stem(size: int) -> str:
        return "".join(
            random.choice(script.consonants if left % 2 else script.vowels)
            for left in range(size, 0, -1)
        )

    ending = script.endings.get(kind, "")
    return "-".join(
        stem(max(3, len(part) - len(ending)) + leeway) + ending
        for part in name.split("-")
    )


def get_script(character: str) -> str:
    """The first word of a character's Unicode name."""
    return unicodedata.name(character, "").partition(" ")[0]


def get_replacement_alphabet(character: str) -> str:
    """What may stand in for a character: letters or digits of its script and case. Anything else stays."""
    for alphabet in (
        "0123456789",
        "abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    ):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    traits = unicodedata.category(character), get_script(character)
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        other
        for other in block
        if (unicodedata.category(other), get_script(other)) == traits
    )
