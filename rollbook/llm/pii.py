"""Format-preserving pseudonymization of personal data (PII) in native Spark SQL.

A single regex finds candidates at every position, including overlapping ones, so a candidate that
fails validation cannot hide another. Valid matches are replaced from left to right using a keyed
Feistel permutation over the valid values of their kind. A pseudonym therefore keeps the original
format and passes the same validation. Equal values get the same pseudonym across documents without
a lookup table, a shuffle or Python on the executors.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import literal
from rollbook.llm import dates
from rollbook.llm.feistel import FeistelCipher
from rollbook.llm.rows import let, unique_column_name


class PiiKind(NamedTuple):
    """Detection and replacement rules for one kind of PII. Its SQL refers to the match as ``value``.

    A kind with multiple formats can detect the format in ``layout`` for use in its pseudonym SQL.
    """

    name: str
    pattern: str
    pseudonym: Callable[[FeistelCipher], str]
    valid: str = "true"
    # Cheap prefilter regex that occurs in every match. Texts that match no hint are skipped.
    hint: str = "[0-9]"
    layout: str = "string(NULL)"


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_HITS_PER_BLOCK = 64
_DIGIT = "0-9"
_ALPHANUMERIC = "0-9A-Za-z"
_ANY_SCRIPT = r"0-9\p{L}"
_CALLING_PREFIX = r"^(?:\+[17]|\+\d\d|1(?=[ .(-]))?"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""


def _keep_chars_sql(alphabet: str, text: str = "value") -> str:
    return f"regexp_replace({text}, {literal(f'[^{alphabet}]')}, '')"


def _fill_template_sql(alphabet: str, template: str, characters: str) -> str:
    """Build SQL that replaces the ``alphabet`` characters in ``template`` with ``characters``."""
    separators = f"split({template}, {literal(f'[{alphabet}]')})"
    chars = f"split({characters}, '')"
    return f"array_join(zip_with({separators}, {chars}, (gap, c) -> concat_ws('', gap, c)), '')"


def _permute_characters(cipher: FeistelCipher, head: str = "^", tail: str = "$") -> str:
    """Build SQL that permutes the letters and digits between the ``head`` and ``tail`` matches."""
    middle = (
        "substr(value, length(head) + 1, length(value) - length(head) - length(tail))"
    )
    permuted = cipher.permute_characters(_keep_chars_sql(_ANY_SCRIPT, middle))
    joined = f"concat(head, {_fill_template_sql(_ANY_SCRIPT, middle, permuted)}, tail)"
    with_tail = let("tail", f"regexp_extract(value, {literal(tail)}, 0)", joined)
    return let("head", f"regexp_extract(value, {literal(head)}, 0)", with_tail)


def _luhn_remainder(digits: str) -> str:
    term = "IF(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5)"
    terms = f"transform(split(reverse({digits}), ''), (d, i) -> {term})"
    return f"aggregate({terms}, 0L, (total, term) -> total + term) % 10"


def _permute_card_number(cipher: FeistelCipher) -> str:
    """Build SQL that permutes a card number and recomputes its Luhn check digit.

    The first digit identifies the card network and is preserved.
    """
    account = cipher.permute_characters("substr(digits, 2, length(digits) - 2)")
    check_digit = f"(10 - {_luhn_remainder('concat(body, 0)')}) % 10"
    number = let(
        "body", f"concat(left(digits, 1), {account})", f"concat(body, {check_digit})"
    )
    return _fill_template_sql(
        _DIGIT, "value", let("digits", _keep_chars_sql(_DIGIT), number)
    )


def _iban_remainder(iban: str) -> str:
    rotated = f"split(concat(substr({iban}, 5), left({iban}, 4)), '')"
    step = "(rest * IF(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    return f"aggregate({rotated}, 0, (rest, c) -> {step})"


def _permute_iban(cipher: FeistelCipher) -> str:
    """Build SQL that permutes an IBAN, keeping the country code and recomputing check digits."""
    check_digits = (
        f"lpad(98 - {_iban_remainder('concat(left(value, 2), 0, 0, account)')}, 2, '0')"
    )
    account = cipher.permute_characters(f"substr({_keep_chars_sql(_ALPHANUMERIC)}, 5)")
    iban = let("account", account, f"concat(left(value, 2), {check_digits}, account)")
    return _fill_template_sql(_ALPHANUMERIC, "value", iban)


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries use exact lengths to avoid matching the next word."""
    known = "|".join(
        rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback = r"....(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z][A-Z]\d\d)(?:{known}|{fallback})"


def _permute_ssn(cipher: FeistelCipher) -> str:
    """Build SQL that permutes an SSN within the valid ranges.

    These are 1-899 (excluding 666) for the area, 1-99 for the group and 1-9999 for the serial.
    """
    area = "int(left(value, 3))"
    group = "int(substr(value, 5, 2))"
    serial = "int(right(value, 4))"
    indices = f"array({area} - IF({area} > 666, 2, 1), {group} - 1, {serial} - 1)"
    fields = "image[0] + IF(image[0] >= 665, 2, 1), image[1] + 1, image[2] + 1"
    permuted = cipher.permute(indices, "array(898, 99, 9999)")
    return let("image", permuted, f"format_string('%03d-%02d-%04d', {fields})")


def _permute_ip_address(cipher: FeistelCipher) -> str:
    """Build SQL that permutes each octet within 0-9, 10-99 or 100-255 to preserve its width."""
    lower_bound = "array(0, 10, 100)[length(octet) - 1]"
    permuted = cipher.permute(
        f"transform(octets, octet -> int(octet) - {lower_bound})",
        "transform(octets, octet -> array(10, 90, 156)[length(octet) - 1])",
    )
    octets = (
        f"zip_with(octets, {permuted}, (octet, place) -> string({lower_bound} + place))"
    )
    return let("octets", "split(value, '[.]')", f"array_join({octets}, '.')")


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it does not match part of a longer dotted number or word."""
    return rf"(?<!\d\.)(?:{pattern})(?![{_ALPHANUMERIC}]|\.\d)"


def date_kind(*formats: str) -> PiiKind:
    """Create a ``PiiKind`` for dates in any of ``formats``, including at the start of a timestamp.

    See ``rollbook.llm.dates``.
    """
    pattern = "|".join(dict.fromkeys(map(dates.pattern, formats)))
    return PiiKind(
        "date",
        rf"(?=[0-9A-Z])(?:{_with_number_boundaries(pattern)}|(?:{pattern})(?=T\d\d:))",
        partial(dates.pseudonym, text="value"),
        valid=f"{dates.parse_date_sql('value', formats)} IS NOT NULL",
        layout=dates.parse_date_sql("value", formats),
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Thai, Lao, Japanese and Chinese put no space before an email address, so a local part must not
# mix these scripts with other characters.
_UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u3040-\u9fff"
_LOCAL_PART_CHAR_CLASSES = (
    rf"[\p{{L}}\p{{M}}\d._%+\-&&[^{_UNSPACED_SCRIPTS}]]",
    f"[{_UNSPACED_SCRIPTS}]",
)
_LOCAL_PART = "|".join(
    f"(?<!{char_class}){char_class}++" for char_class in _LOCAL_PART_CHAR_CLASSES
)
_DOMAIN = r"(?:[\p{L}\d][\p{L}\p{M}\d-]*+\.){1,8}(?:[A-Za-z]{2,}|\p{L}{2,})"

# If multiple kinds match at the same position, the first one listed takes precedence.
PII_KINDS = (
    PiiKind(
        "email",
        f"(?:{_LOCAL_PART})@{_DOMAIN}",
        partial(_permute_characters, tail=r"\.\p{L}+$"),
        hint="@",
    ),
    PiiKind(
        "secret",
        rf"{_SECRET_LABEL}[{_ALPHANUMERIC}][{_ALPHANUMERIC}_/+!#$%&*-]{{7,}}",
        partial(_permute_characters, head=f"^{_SECRET_LABEL}"),
        hint="[=:]",
    ),
    PiiKind(
        "secret",
        _with_number_boundaries("AKIA[0-9A-Z]{16}"),
        partial(_permute_characters, head="^AKIA"),
        hint="AKIA",
    ),
    PiiKind(
        "iban",
        _with_number_boundaries(_iban_pattern()),
        _permute_iban,
        f"{_iban_remainder(_keep_chars_sql(_ALPHANUMERIC))} = 1"
        " AND substr(value, 3, 2) BETWEEN '02' AND '98'",
    ),
    PiiKind(
        "card",
        _with_number_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        ),
        _permute_card_number,
        f"{_luhn_remainder(_keep_chars_sql(_DIGIT))} = 0",
    ),
    PiiKind(
        "ssn",
        _with_number_boundaries(r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"),
        _permute_ssn,
    ),
    PiiKind(
        "ip",
        _with_number_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _permute_ip_address,
    ),
    date_kind(*dates.DATE_FORMATS),
    PiiKind(
        "phone",
        _with_number_boundaries(
            r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+[1-9](?:[ -]?\d){7,14}"
        ),
        partial(_permute_characters, head=_CALLING_PREFIX),
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    report: str = "pseudonyms",
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the replacements in the ``report`` column.

    Each entry has the ``kind``, the ``pseudonym``, its zero-based ``start`` offset in the new text
    and, for dates, the ``layout``. Candidates that fail validation, such as a wrong check digit or
    30 February, are left unchanged. If valid matches overlap, the leftmost is replaced. The
    permutation has occasional fixed points: one date in 73,049 maps to itself. Anyone with ``key``
    can recover the values with ``depseudonymize``. The subkeys appear in the query plan and the
    event log, so anyone who can read those can also recover the values.

    Rows are processed whole and independently, so null or duplicate ids and duplicate rows pass
    through, and empty input gives empty output. Null or empty text is returned unchanged with an
    empty list. An existing ``report`` column is overwritten; other columns are preserved.
    """
    if not key or not kinds:
        raise ValueError("A key and at least one kind are needed.")
    result_col = unique_column_name(docs, f"{report}_and_text")
    result_df = docs.withColumn(result_col, F.expr(_replace_pii_sql(key, kinds)))
    output_cols = {
        "text": F.col(result_col)["text"],
        report: F.col(result_col)["replaced"],
    }
    return result_df.withColumns(output_cols).drop(result_col)


def depseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    report: str = "pseudonyms",
) -> DataFrame:
    """Reverse ``pseudonymize`` on ``text``, using its ``report`` and the same key and kinds."""
    cases = " ".join(
        f"WHEN hit.kind = {literal(kind.name)} AND {_is_full_match_sql(kind)} "
        f"THEN {kind.pseudonym(FeistelCipher(key, kind.name, inverse=True))}"
        for kind in kinds
    )
    original = let(
        "value", "hit.pseudonym", let("layout", "hit.layout", f"CASE {cases} END")
    )
    ends = f"concat(array(0), transform({report}, hit -> hit.start + length(hit.pseudonym)))"
    gap = "slice(letters, since + 1, coalesce(hit.start, size(letters)) - since)"
    parts = (
        f"zip_with({ends}, {report}, (since, hit) -> concat_ws('', {gap}, {original}))"
    )
    restored = let("letters", "split(text, '')", f"array_join({parts}, '')")
    return docs.withColumn("text", F.expr(f"IF(size({report}) > 0, {restored}, text)"))


def _is_full_match_sql(kind: PiiKind) -> str:
    return f"value RLIKE {literal(f'^(?:{kind.pattern})$')}"


def _replace_pii_sql(key: str, kinds: Sequence[PiiKind]) -> str:
    """Build SQL for a struct of the pseudonymized ``text`` and the ``replaced`` entries."""
    pattern = literal(
        f"(?<![{_ALPHANUMERIC}])(?=({'|'.join(kind.pattern for kind in kinds)}))"
    )
    prefilter = " OR ".join(
        dict.fromkeys(f"text RLIKE {literal(kind.hint)}" for kind in kinds)
    )
    cases = []
    for kind in kinds:
        hit = f"""struct({literal(kind.name)} AS kind, layout AS layout, length(value) AS width,
            {kind.pseudonym(FeistelCipher(key, kind.name))} AS pseudonym)"""
        is_valid = f"IF({_is_full_match_sql(kind)}, {kind.valid}, false)"
        cases.append(f"WHEN {is_valid} THEN {let('layout', kind.layout, hit)}")
    candidates = f"IF({prefilter}, regexp_extract_all(text, {pattern}, 1), array())"
    validated = f"transform({candidates}, value -> CASE {' '.join(cases)} END)"

    # Prepend a space so that the first piece never starts with a candidate.
    parts = f"split(concat(' ', text), {pattern})"
    piece = "struct(part AS part, hit AS hit)"
    pieces = f"zip_with({parts}, array_prepend(found, NULL), (part, hit) -> {piece})"
    unchanged = "struct(text AS text, array() AS replaced)"
    result = f"IF(exists(found, hit -> hit IS NOT NULL), {_assemble_text_sql(pieces)}, {unchanged})"
    return let("found", validated, result)


def _assemble_text_sql(pieces: str) -> str:
    """Build SQL that joins ``pieces``, each a text ``part`` that may start with a valid ``hit``.

    A replaced value can span multiple parts, so each piece has a ``state``: the number of its
    characters consumed by an earlier match (``gone``) and its offset in the new text (``start``).
    """
    should_replace = "state.gone = 0 AND piece.hit IS NOT NULL"
    consumed = f"IF({should_replace}, piece.hit.width, state.gone)"
    output = f"concat(IF({should_replace}, piece.hit.pseudonym, ''), substr(piece.part, {consumed} + 1))"
    step = f"""struct(greatest({consumed} - length(piece.part), 0) AS gone,
        state.start + length({output}) AS start)"""
    entry = """struct(piece.hit.kind AS kind, piece.hit.pseudonym AS pseudonym,
        state.start AS start, piece.hit.layout AS layout)"""
    text = f"substr(array_join(zip_with(pieces, states, (piece, state) -> {output}), ''), 2)"
    entries = f"zip_with(pieces, states, (piece, state) -> IF({should_replace}, {entry}, NULL))"
    result = f"struct({text} AS text, filter({entries}, entry -> entry IS NOT NULL) AS replaced)"
    states = _scan_left_sql("pieces", "struct(0 AS gone, -1 AS start)", step)
    return let("pieces", pieces, let("states", states, result))


def _scan_left_sql(pieces: str, initial: str, step: str) -> str:
    """Build SQL for a left scan: the ``initial`` state followed by the state after each piece.

    ``step`` computes the next state from the previous ``state`` and the current ``piece``. Spark
    copies an aggregate's accumulator at every step, so states are appended in blocks.
    """
    block_size = _HITS_PER_BLOCK
    offsets = f"sequence(1, size({pieces}), {block_size})"
    appended = f"concat(recent, array({let('state', 'element_at(recent, -1)', step)}))"
    block_args = f"slice({pieces}, at, {block_size}), array(element_at(known, -1))"
    block_states = f"slice(aggregate({block_args}, (recent, piece) -> {appended}), 2, {block_size})"
    return f"aggregate({offsets}, array({initial}), (known, at) -> concat(known, {block_states}))"
