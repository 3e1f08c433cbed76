"""Brute-force Python reference for pseudonymizing card numbers, IBANs and dates.

All numbers produced by ``generate_random_text`` are synthetic.
"""

import re
from datetime import datetime, timedelta
from hashlib import sha256
from random import Random

FIRST_DAY, DAYS = datetime(1900, 1, 1), 73_049
IBAN_LENGTHS = {"NO": 15, "BE": 16, "DE": 22, "FR": 27}
# (parse format, output template) pairs, in order of precedence.
DATE_FORMATS = [
    *(
        (fmt, f"{{0:{fmt}}}")
        for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d-%m-%Y")
    ),
    ("%d.%m.%Y", "{0.day}.{0.month}.{0.year}"),
    ("%m/%d/%Y", "{0:%m/%d/%Y}"),
    ("%m/%d/%Y", "{0.month}/{0.day}/{0.year}"),
    ("%d/%m/%Y", "{0:%d/%m/%Y}"),
    ("%d/%m/%Y", "{0.day}/{0.month}/{0.year}"),
    ("%B %d, %Y", "{0:%B} {0.day}, {0.year}"),
    ("%b %d, %Y", "{0:%b} {0.day}, {0.year}"),
    ("%d %B %Y", "{0.day} {0:%B} {0.year}"),
]


def feistel_permute(
    digits: list[int], radices: list[int], domain: str, key: str
) -> list[int]:
    def digest(text):
        return sha256(text.encode()).hexdigest()

    for round_no in range(1, 11):
        seed = digest(
            f"{digest(f'{domain}|{key}')}{round_no}{radices}{digits[1 - round_no % 2 :: 2]}"
        )
        for i in range(round_no % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(f"{seed}{i}")[:15], 16)) % radices[i]
    return digits


def permute_characters(characters: str, domain: str, key: str) -> str:
    offsets = [48 if character.isdigit() else 65 for character in characters]
    digits = [ord(character) - offset for character, offset in zip(characters, offsets)]
    permuted = feistel_permute(
        digits, [10 if offset == 48 else 26 for offset in offsets], domain, key
    )
    return "".join(chr(offset + digit) for offset, digit in zip(offsets, permuted))


def permute_date(day: datetime, key: str) -> datetime:
    high, low = feistel_permute(
        [*divmod((day - FIRST_DAY).days, 4297)], [17, 4297], "date", key
    )
    return FIRST_DAY + timedelta(high * 4297 + low)


def make_card_number(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return f"{payload}{-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10}"


def make_iban(country: str, number: str) -> str:
    numeric = "".join(str(int(character, 36)) for character in f"{number}{country}00")
    return f"{country}{98 - int(numeric) % 97:02}{number}"


def grouped(number: str) -> str:
    return " ".join(re.findall(".{1,4}", number))


def pseudonym(value: str, key: str) -> str | None:
    """Return a pseudonym if all of ``value`` is a valid card number, IBAN or date, else None."""
    compact = value.replace(" ", "")
    if value in (compact, grouped(compact)):
        formatter = grouped if " " in value else str
        if (
            re.fullmatch(r"[2-6]\d{15}", compact)
            and make_card_number(compact[:-1]) == compact
        ):
            return formatter(
                make_card_number(
                    compact[0] + permute_characters(compact[1:-1], "card", key)
                )
            )
        has_iban_format = IBAN_LENGTHS.get(compact[:2]) == len(
            compact
        ) and re.fullmatch("[0-9A-Z]+", compact)
        if has_iban_format and make_iban(compact[:2], compact[4:]) == compact:
            return formatter(
                make_iban(compact[:2], permute_characters(compact[4:], "iban", key))
            )
    for parse_format, template in DATE_FORMATS:
        try:
            day = datetime.strptime(value, parse_format)
        except ValueError:
            continue
        if template.format(day) == value and 0 <= (day - FIRST_DAY).days < DAYS:
            return template.format(permute_date(day, key))
    return None


def rewrite(text: str, key: str) -> str:
    words, output = text.split(" "), []
    while words:
        candidates = (
            (size, pseudonym(" ".join(words[:size]), key)) for size in range(1, 8)
        )
        size, replacement = next(
            (pair for pair in candidates if pair[1]), (1, words[0])
        )
        output.append(replacement)
        del words[:size]
    return " ".join(output)


def generate_random_text(rng: Random) -> str:
    """Generate text mixing valid values with digit and uppercase groups that resemble them."""

    def random_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    def random_part():
        country = rng.choice([*IBAN_LENGTHS])
        formatter = rng.choice([grouped, grouped, str])
        day = FIRST_DAY + timedelta(rng.randrange(DAYS))
        valid_values = [
            formatter(make_card_number(f"4{random_digits(14)}")),
            formatter(make_iban(country, random_digits(IBAN_LENGTHS[country] - 4))),
            rng.choice(DATE_FORMATS)[1].format(day),
        ]
        return rng.choice(
            [*valid_values, "BANK", f"{country}00", random_digits(4), "2024", "and"]
        )

    # The reference only matches whole words, so a date's leading year must not complete a card.
    parts = (
        re.sub(r"^(?=\d{4}[-/])", "on ", random_part())
        for _ in range(rng.randint(1, 12))
    )
    return " ".join(parts)
