"""Replacing personal data by surrogates of the same type and format.

Every surrogate comes from a keyed permutation of all values with the same
format. So the same person or account gets the same surrogate in every document,
two different values never share one, and no value is its own surrogate, without
any table of what was seen. Letters stay letters of the same script and case,
digits digits; punctuation, country codes and top-level domains stay. Common names
are exchanged within the names of their gender and script.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Given names by gender and script.
GIVEN_NAMES = {
    "female latin": ["Alice", "Anna", "Barbara", "Camille", "Carmen", "Charlotte", "Elena", "Emily", "Emma",
                     "Hannah", "Ingrid", "Jennifer", "Jessica", "Julia", "Laura", "Linda", "Lucía", "Maria",
                     "Marie", "Mary", "Olivia", "Patricia", "Sarah", "Sofia", "Sophie", "Susan"],
    "male latin": ["Andreas", "Antonio", "Carlos", "Charles", "Daniel", "David", "François", "George", "Hans",
                   "Jacques", "James", "Javier", "John", "José", "Joseph", "Jürgen", "Klaus", "Luis", "Michael",
                   "Paul", "Peter", "Pierre", "Robert", "Stefan", "Thomas", "William"],
    "female cyrillic": ["Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана"],
    "male cyrillic": ["Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей", "Юрий"],
}
SURNAMES = {
    "latin": ["Bernard", "Brown", "Davis", "Dubois", "Fernández", "Fischer", "García", "González", "Johnson",
              "Jones", "López", "Martin", "Martínez", "Meyer", "Miller", "Moreau", "Müller", "Petit", "Rodríguez",
              "Schmidt", "Schneider", "Smith", "Taylor", "Weber", "Williams", "Wilson"],
    "cyrillic": ["Волков", "Иванов", "Кузнецов", "Петров", "Попов", "Смирнов", "Соколов", "Соловьев"],
}
#: Characters that stand for each other in surrogates.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "àâçèéêëîïôùûüäößñíóúá"]
HEX = ["0123456789abcdef", "0123456789ABCDEF"]
AREA = ["01", "23456789"]

#: Long runs without a gap are read once: an address only begins where its run does.
#: The name of a secret may be part of a longer one, as in DB_PASSWORD, access_token or secretKey.
PATTERNS = re.compile(r"""
    (?<![\w.%+-])(?P<email>[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?=[APSTapst])(?i:token|password|passwd|secret|api[_-]?key)(?:(?:[\d_-]|(?<=[a-z])[A-Z])[\w-]{0,60}+)?
    ["']?\s*[=:]\s*["']?(?P<secret>(?=[A-Za-z+/_-]*\d)[\w+/-]{6,}|[\w+/-]{12,})
  | \b(?P<access_key>(?:AKIA|ASIA)[0-9A-Z]{16})\b
  | (?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?!\.?\d)
  | (?<!\w)(?P<national_id>\d{3}-\d{2}-\d{4})(?![\w-])
  | \b(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)\b
  | (?<![\w+.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])
  | (?<![\w.])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}
                       |\(\d{3}\)[ ]?\d{3}[.-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])
""", re.VERBOSE)
MARKS = re.compile(r"[@\d]|(?i:token|password|passwd|secret|api[_-]?key)")
ALL_NAMES = {name: (kind, names) for kind, names in [*GIVEN_NAMES.items(), *SURNAMES.items()] for name in names}
TITLES = ["Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: Capitals of the Latin, Greek and Cyrillic scripts.
CAPITALS = "".join(char for char in map(chr, [*range(0x530), *range(0x1E00, 0x1F00)]) if char.isupper())
#: Capitalised words that end a name instead of belonging to it.
NO_NAMES = frozenset(
    "The An And Or But Nor In On At Of For To From With By As If So Then Than When Where Who Which What How Why Is Are "
    "Was Were Has Had Have Will Would Can Could Should Did Does Not He She It They We You His Her Their My Our Your "
    "This That These Those There Here After Before Phone Tel Email Mail Fax Address Date Card Account Password Token "
    "Und Oder Der Die Das Ist Et Ou Le La Les Est El Los Las Y Es И Или Но В На С Он Она Это".split())
PARTICLES = r"(?:(?i:van|von|der|den|de|del|la|le|di|da|dos|du|zu|bin|ibn) |(?i:al|el)-|[dl]['’])*"
WORD = rf"(?:[{CAPITALS}]['’])?[{CAPITALS}][^\W\d_]+"
NAME = rf"{WORD}(?:-{WORD})*"
INITIALS = rf"(?:[{CAPITALS}]\.[ ]?)*"
FURTHER = rf"(?: {INITIALS}{PARTICLES}(?!(?:{'|'.join(NO_NAMES)})\b){NAME})"
GIVEN = [form for names in GIVEN_NAMES.values() for name in names for form in (name, name.upper())]
#: What persons do, and what is done to them: capitalised words beside these are names, too.
DEEDS = ["said", "says", "told", "met", "asked", "replied", "wrote", "writes", "lives"]
ADDRESSED = ["Dear", "told", "met", "asked", "named"]
#: Words of places and institutions that bear a person's name or look like one.
NO_PERSONS = frozenset(
    "North South East West New Saint City County State States Republic Kingdom Island Islands River Lake Mountain Valley "
    "Beach Bay Carolina Dakota Virginia Street Road Avenue Square Bridge Park Station Airport Hotel House Building Center "
    "Centre University College School Institute Academy Library Museum Hospital Clinic Church Cathedral Foundation Society "
    "Association Union League Club Team Party Committee Council Court Ministry Department Office Agency Commission Bank "
    "Company Corporation Inc Ltd Group Press Times Post Journal News Prize Award Nations United National International".split())
#: A given name that is followed by more capitalised words, or such words after a title or beside a deed.
PERSON = re.compile(
    rf"(?<!\w)(?<!\w[-'’])(?:(?P<titled>(?:{'|'.join(TITLES)})\.? {INITIALS}{PARTICLES}{NAME}{FURTHER}*)"
    rf"|(?:{'|'.join(GIVEN)})(?:-{NAME})?{FURTHER}+"
    rf"|(?!(?:{'|'.join(NO_NAMES)})\b){NAME}{FURTHER}+(?= (?:{'|'.join(DEEDS)})\b)"
    rf"|(?:{'|'.join(f'(?<={word} )' for word in ADDRESSED)})(?!(?:{'|'.join(NO_NAMES)})\b){NAME}{FURTHER}+)")
PERSON_MARKS = frozenset([*TITLES, *GIVEN, *DEEDS, *ADDRESSED])
#: The parts of names that are exchanged, each on its own.
NAME_PART = re.compile(rf"(?<![^\W_])[{CAPITALS}][^\W\d_]*(?![^\W_])")
#: Letters of names beyond those of other surrogates.
NAME_LETTERS = [*ALPHABETS, "ÀÂÇÈÉÊËÎÏÔÙÛÜÄÖÑÍÓÚÁ", "ąćęłńśźżčďěňřšťůžőűğışø", "ĄĆĘŁŃŚŹŻČĎĚŇŘŠŤŮŽŐŰĞİŞØ",
                "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώς", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩΆΈΉΊΌΎΏ", "ёіїєґўђјљњћџ", "ЁІЇЄҐЎЂЈЉЊЋЏ"]


def keyed(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode(), key=key, digest_size=32).digest(), "little")


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size`` (or its inverse): six Feistel rounds,
    repeated until the result is below ``size`` again."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = value >> half, value & low
        for turn in (range(5, -1, -1) if back else range(6)):
            if back:
                left, right = right ^ (keyed(key, size, turn, left) & low), left
            else:
                left, right = right, left ^ (keyed(key, size, turn, right) & low)
        value = left << half | right
        if value < size:
            return value


def successor(value: int, size: int, key: bytes) -> int:
    """The next value on one keyed cycle through all numbers below ``size``: never the value itself."""
    return permuted((permuted(value, size, key, back=True) + 1) % size, size, key)


def same_format(text: str, key: bytes, alphabets: list[str], keep: Callable[[int], bool] = lambda i: False) -> str:
    """Exchange each character within its alphabet, all places together; ``keep`` names fixed places."""
    places = [(i, alphabet) for i, char in enumerate(text) if not keep(i)
              for alphabet in alphabets if char in alphabet]
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
    if size == 1:
        return text
    value, out = successor(value, size, key), list(text)
    for i, alphabet in reversed(places):
        value, index = divmod(value, len(alphabet))
        out[i] = alphabet[index]
    return "".join(out)


def luhn(digits: str) -> int:
    """The checksum of payment cards: 0 for a valid number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def card_surrogate(text: str, key: bytes) -> str:
    """Keep the issuer's first digit, the spacing, and whether the checksum is right."""
    places = [i for i, char in enumerate(text) if char.isdigit()]
    digits = "".join(text[i] for i in places)
    inner = same_format(digits[:-1], key, ALPHABETS, lambda i: i == 0)
    last = (int(digits[-1]) + luhn(digits[:-1] + "0") - luhn(inner + "0")) % 10
    out = list(text)
    for i, digit in zip(places, f"{inner}{last}", strict=True):
        out[i] = digit
    return "".join(out)


def ip_surrogate(text: str, key: bytes) -> str:
    """Another address whose four numbers have as many digits each."""
    spans = [{1: (0, 10), 2: (10, 100), 3: (100, 256)}[len(part)] for part in text.split(".")]
    value, size = 0, 1
    for part, (low, high) in zip(text.split("."), spans, strict=True):
        value, size = value * (high - low) + int(part) - low, size * (high - low)
    value, out = successor(value, size, key), []
    for low, high in reversed(spans):
        value, index = divmod(value, high - low)
        out.append(str(low + index))
    return ".".join(reversed(out))


def genuine(kind: str, text: str) -> bool:
    """Whether a number that looks like a payment card or a bank account has the right checksum."""
    if kind == "card":
        digits = re.sub(r"\D", "", text)
        # Numbers of books have 13 digits, too.
        return luhn(digits) == 0 and not (len(digits) == 13 and digits.startswith(("978", "979")))
    if kind == "iban":
        plain = text.replace(" ", "")
        return int("".join(str(int(char, 36)) for char in plain[4:] + plain[:4])) % 97 == 1
    return True


def iban_surrogate(text: str, key: bytes) -> str:
    """Keep the country and the spacing, and give the new account its own right checksum."""
    made = same_format(text, key, ALPHABETS, lambda i: i < 4)
    plain = made.replace(" ", "")
    rest = int("".join(str(int(char, 36)) for char in f"{plain[4:]}{plain[:2]}00")) % 97
    return f"{made[:2]}{98 - rest:02}{made[4:]}"


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "card":
        return card_surrogate(text, key)
    if kind == "ip":
        return ip_surrogate(text, key)
    if kind == "email":
        top = text.rindex(".")
        return same_format(text, key, ALPHABETS, lambda i: i > top)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])", text)
        fixed = country.end() if country else 0
        area = next(i for i in range(fixed, len(text)) if text[i].isdigit())
        # The first digit of an area code stays a possible one.
        head = next(a for a in AREA if text[area] in a)
        out = same_format(text, key, ALPHABETS, lambda i: i <= area)
        place = head[(head.index(text[area]) + keyed(key, out[area + 1:]) % len(head)) % len(head)]
        return out[:area] + place + out[area + 1:]
    if kind == "secret":
        for digits in HEX:
            if set(text) <= set(digits):
                return same_format(text, key, [digits])
    if kind == "iban":
        return iban_surrogate(text, key)
    if kind == "access_key":
        return same_format(text, key, ALPHABETS, lambda i: i < 4)
    return same_format(text, key, ALPHABETS)


def name_surrogate(name: str, key: bytes) -> str:
    """Another name of the same gender and script, or another surname of the same script.

    Names that no list holds get other letters of the same script and case.
    """
    if len(name) > 1 and name.isupper() and name.capitalize() in ALL_NAMES:
        return name_surrogate(name.capitalize(), key).upper()
    if name not in ALL_NAMES:
        own = blake2b(b"name", key=key, digest_size=32).digest()
        name = same_format(name, own, NAME_LETTERS)
        # Listed names are the surrogates of listed ones only.
        while name in ALL_NAMES:
            name = same_format(name, own, NAME_LETTERS)
        return name
    kind, names = ALL_NAMES[name]
    return names[successor(names.index(name), len(names), blake2b(kind.encode(), key=key, digest_size=32).digest())]


def renamed(text: str, key: bytes) -> tuple[str, int]:
    """The text with other names for its persons, also where a part of a name stands alone, and their number."""
    persons = [match.span() for match in PERSON.finditer(text)
               if match["titled"] or NO_PERSONS.isdisjoint(re.split(r"\W+", match[0]))]
    known = {part for start, end in persons for part in NAME_PART.findall(text, start, end)
             if len(part) > 1}
    known = (known | {part.capitalize() for part in known if part.isupper()}) - NO_NAMES - set(TITLES)
    found, at, out = len(persons), 0, []

    def mention(match: re.Match) -> str:
        nonlocal found
        if match[0] not in known:
            return match[0]
        found += 1
        return name_surrogate(match[0], key)

    for start, end in [*persons, (len(text), len(text))] if persons else []:
        out.append(NAME_PART.sub(mention, text[at:start]))
        out.append(NAME_PART.sub(lambda part: part[0] if part[0] in TITLES else name_surrogate(part[0], key),
                                 text[start:end]))
        at = end
    return "".join(out) if persons else text, found


def replaced(text: str, key: bytes, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with surrogates, and how many entities were replaced."""
    found = 0

    def exchange(match: re.Match) -> str:
        nonlocal found
        kind = match.lastgroup
        value = match[kind]
        if not genuine(kind, value):
            return match[0]
        found += 1
        if (kind, value) not in known:
            known[kind, value] = surrogate(kind, value, key)
        start = match.start(kind) - match.start()
        return match[0][:start] + known[kind, value] + match[0][start + len(value):]

    if MARKS.search(text):
        text = PATTERNS.sub(exchange, text)
    if not PERSON_MARKS.isdisjoint(re.split(r"\W+", text)):
        text, persons = renamed(text, key)
        found += persons
    return text, found


def with_surrogates(documents: DataFrame, key: str, column: str = "text",
                    count: str | None = None) -> DataFrame:
    """Replace personal data in a text column; all other columns and all rows stay.

    E-mail and IP addresses, phone, card, bank and national numbers, passwords and
    keys, and persons are replaced; card and bank numbers only if their checksum is right. A
    person is a title or a listed given name with the capitalised words after it, or two such
    words beside what persons do, as in "met". Their names are then replaced in the whole text.
    Places and institutions stay. Texts without all these stay as they are, null texts null, and no
    rows give no rows. ``count`` names a new column with the number of replaced entities. The key
    decides the surrogates; keep it secret.
    """
    if count in documents.columns:
        raise ValueError(f"column exists already: {count}")
    schema = T.StructType([*documents.schema.fields, *([T.StructField(count, T.LongType())] if count else [])])
    place, secret = documents.columns.index(column), blake2b(key.encode(), digest_size=32).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], str] = {}
        for batch in batches:
            if len(known) > 100_000:
                known.clear()
            made = [(None, 0) if text is None else replaced(text, secret, known)
                    for text in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in made], batch.schema.field(place).type)
            if count:
                columns.append(pa.array([found for _, found in made], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema.fields])

    return documents.mapInArrow(run, schema)
