"""Local parsers that expand an anchor match into validated PII spans.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset up to which it has already
consumed the text. It returns the updated ``floor`` and any spans found. No parser consumes a character twice, so a scan
runs in linear time.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator

Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

# Context keywords that indicate nearby PII.
SECRET_CUES = (
    "password",
    "passwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
)
ACCOUNT_CUES = ("account", "acct", "ssn", "passport")
STREET_CUES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
# The house number precedes the street in French and follows it in Spanish and German. German keywords are suffixes.
FRENCH_STREET_CUES = ("rue", "avenue", "boulevard", "impasse", "chemin", "quai")
SPANISH_STREET_CUES = ("calle", "avenida", "paseo", "plaza")
GERMAN_STREET_CUES = ("straße", "strasse", "gasse", "allee", "platz", "weg")
# Access token prefixes used by common services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "AIza",
    "Bearer ",
)
# IBAN length by country, for the IBANs that are recognised without a context keyword.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}
SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)
_HEX_DIGITS = frozenset(string.hexdigits)
# Patterns for the text following an anchor. They are only matched at a fixed offset, never searched for.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_HEX_GROUPS = re.compile(r"(?:::?[0-9A-Fa-f]++)++(?:(?:\.[0-9]++){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE = re.compile(r"[.: ]{1,3}(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![0-9])")
_LOGIN = re.compile(r"[^\s/@:]*+:[^\s/@]++(?=@)")
_ASSIGNED_VALUE = re.compile(r"""["']? ?[=:] ?["']?([^\s"',;]{6,}+)""")
_KEY_ID = re.compile(r"[A-Z0-9]{16}\b")
_TOKEN = re.compile(r"[A-Za-z0-9_+/=-]{20,}+(?:\.[A-Za-z0-9_-]++)*+")
_KEY_BLOCK = re.compile(
    r"\s++([A-Za-z0-9+/=]{32,}+(?:\s++[A-Za-z0-9+/=]++)*+)\s++-----END"
)
_IBAN = re.compile(r"[: ]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_NATIONAL_IBANS = {
    country: re.compile(rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}\b")
    for country, length in IBAN_LENGTHS.items()
}
_ACCOUNT_NUMBER = re.compile(
    r"(?i:[ _](?:number|no\.?))?[ :#=]{1,4}([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19})\b"
)
_STREET_NAME = r"(?:[ -](?:(?:de|du|des|del|la|las|los) ){0,2}(?:[dl]['’])?[A-ZÀ-Ý][a-zß-ÿ]++){1,4}"
_HOUSE_NUMBER = r"[0-9]{1,4}[a-z]?\b(?![.,-]?[0-9])"
_NAME_AFTER = re.compile(_STREET_NAME)
_NAME_AND_HOUSE_AFTER = re.compile(rf"{_STREET_NAME},? {_HOUSE_NUMBER}")
_HOUSE_AFTER = re.compile(rf" {_HOUSE_NUMBER}")
# Patterns for the text preceding a street keyword, within _ADDRESS_LOOKBACK_CHARS characters.
_HOUSE_AND_NAME = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+\.?){1,3} \Z")
_HOUSE_BEFORE = re.compile(r"\b[0-9]{1,4}(?: bis| ter)?,? \Z")
_NAME_BEFORE = re.compile(r"\b(?:[A-ZÄÖÜ][a-zäöüß]+-)*[A-ZÄÖÜ][a-zäöüß]+(?:-|er )?\Z")
_ADDRESS_LOOKBACK_CHARS = 64
_GROUP = re.compile(r"[0-9]+")


def iter_anchors() -> Iterator[tuple[str, Parser]]:
    """Yield each anchor string with the parser it triggers."""
    for parser, anchors in (
        (_parse_email, ["@"]),
        (_parse_ipv4, [f".{digit}" for digit in string.digits]),
        (
            _parse_ipv6,
            [colons + digit for colons in (":", "::") for digit in string.hexdigits],
        ),
        (_parse_card, string.digits),
        (_parse_international_phone, [f"+{digit}" for digit in string.digits]),
        (_parse_national_phone, _case_variants(["tel", "phone", "mobile", "fax"])),
        (_parse_url_credentials, _case_variants(f"{scheme}://" for scheme in SCHEMES)),
        (_parse_secret, _case_variants(SECRET_CUES)),
        (_parse_key_id, ["AKIA"]),
        (_parse_token, TOKEN_PREFIXES),
        (_parse_private_key, ["PRIVATE KEY-----"]),
        (_parse_iban, _case_variants(["iban"])),
        (
            _parse_bare_iban,
            [country + digit for country in IBAN_LENGTHS for digit in string.digits],
        ),
        (_parse_account_number, _case_variants(ACCOUNT_CUES)),
        (_parse_street_address, STREET_CUES),
        (_parse_french_address, _case_variants(FRENCH_STREET_CUES)),
        (_parse_spanish_address, _case_variants(SPANISH_STREET_CUES)),
        (_parse_german_address, _case_variants(GERMAN_STREET_CUES)),
    ):
        for anchor in anchors:
            yield anchor, parser


def _case_variants(keywords: Iterable[str]) -> list[str]:
    return [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.capitalize(), keyword.upper())
    ]


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _starts_word(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _extract_digits(text: str, start: int, end: int) -> str:
    return "".join(_GROUP.findall(text, start, end))


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [("email", span_start, domain.end())])
        if domain and span_start < start
        else (floor, [])
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _expand_left(text, start, floor, _DIGITS)
    match = _THREE_OCTETS.match(text, start)
    if not match or span_start == start:
        return floor, []
    octets = (
        octet.lstrip("0").zfill(3)
        for octet in text[span_start : match.end()].split(".")
    )
    is_valid = all(len(octet) == 3 and int(octet) <= 255 for octet in octets)
    return match.end(), [("ip", span_start, match.end())] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a valid IPv6 address. Require at least three groups and a digit to exclude scoped names in source code."""
    span_start = _expand_left(text, start, floor, _HEX_DIGITS)
    end = _HEX_GROUPS.match(text, start).end()
    address = text[span_start:end]
    has_word_boundaries = (
        _starts_word(text, span_start) and not text[end : end + 1].isalnum()
    )
    is_candidate = (
        has_word_boundaries
        and len(address.replace(":", " ").split()) >= 3
        and _GROUP.search(address)
    )
    return end, (
        [("other_ip", span_start, end)] if is_candidate and _is_ipv6(address) else []
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a run of digit groups as a card number, falling back to single groups or four 4-digit groups within it."""
    end = _DIGIT_GROUPS.match(text, start).end()
    if end - start < 15:
        return end, []
    digits = _extract_digits(text, start, end)
    if 16 <= len(digits) <= 19 and _passes_luhn(digits):
        return end, [("card", start, end)]
    groups = list(_GROUP.finditer(text, start, end))
    spans = []
    for index, group in enumerate(groups):
        window = groups[index : index + 4]
        last_group = (
            window[-1] if [len(match[0]) for match in window] == [4] * 4 else group
        )
        digits = _extract_digits(text, group.start(), last_group.end())
        if 15 <= len(digits) <= 19 and digits[0] in "23456" and _passes_luhn(digits):
            spans.append(("other_card", group.start(), last_group.end()))
    return end, spans


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_international_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    """Parse an international phone number. Overlong matches are truncated at the first space beyond ten digits."""
    match = _PHONE.match(text, start)
    if not match:
        return floor, []
    if 8 <= len(_extract_digits(text, *match.span())) <= 15:
        return match.end(), [("phone", *match.span())]
    digit_count, span_end = 0, start
    for group in _GROUP.finditer(text, *match.span()):
        if digit_count + len(group[0]) > 15 or (
            digit_count > 10 and text[span_end] == " "
        ):
            break
        digit_count = digit_count + len(group[0])
        span_end = group.end()
    return match.end(), [("other_phone", start, span_end)] if digit_count >= 8 else []


def _parse_national_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _starts_word(text, start) and _NATIONAL_PHONE.match(text, end)
    if match and 7 <= len(_extract_digits(text, *match.span(1))) <= 15:
        return match.end(), [("other_phone", *match.span(1))]
    return floor, []


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _LOGIN.match(text, end)
    return (match.end(), [("secret", *match.span())]) if match else (floor, [])


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the value assigned to a secret keyword. Require a digit to avoid matching prose after a colon."""
    match = _ASSIGNED_VALUE.match(text, end)
    if not match:
        return floor, []
    return match.end(), [("secret", *match.span(1))] if _GROUP.search(match[1]) else []


def _parse_key_id(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _starts_word(text, start) and _KEY_ID.match(text, end)
    return (match.end(), [("secret", start, match.end())]) if match else (floor, [])


def _parse_token(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _starts_word(text, start) and _TOKEN.match(text, end)
    if not match:
        return floor, []
    return match.end(), (
        [("secret", start, match.end())] if _GROUP.search(match[0]) else []
    )


def _parse_private_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _KEY_BLOCK.match(text, end)
    return (match.end(), [("secret", *match.span(1))]) if match else (floor, [])


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN as the longest run of complete groups that passes the ISO 7064 checksum."""
    match = _IBAN.match(text, end)
    candidate = match[1] if match else ""
    while len(iban := candidate.replace(" ", "")) >= 15:
        if _passes_mod_97(iban):
            return match.start(1) + len(candidate), [
                ("account", match.start(1), match.start(1) + len(candidate))
            ]
        candidate = candidate.rpartition(" ")[0]
    return floor, []


def _parse_bare_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN without a context keyword, validating its country-specific length as well as its checksum."""
    match = _starts_word(text, start) and _NATIONAL_IBANS[
        text[start : start + 2]
    ].match(text, start)
    if match and _passes_mod_97(match[0].replace(" ", "")):
        return match.end(), [("account", *match.span())]
    return floor, []


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _parse_account_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _starts_word(text, start) and _ACCOUNT_NUMBER.match(text, end)
    return (match.end(), [("account", *match.span(1))]) if match else (floor, [])


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _HOUSE_AND_NAME.search(
        text, max(floor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (
        (end, [("address", match.start(), end)])
        if match and not text[end : end + 1].isalnum()
        else (floor, [])
    )


def _parse_french_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    street = _NAME_AFTER.match(text, end)
    house_number = street and _HOUSE_BEFORE.search(
        text, max(floor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (
        (street.end(), [("address", house_number.start(), street.end())])
        if house_number
        else (floor, [])
    )


def _parse_spanish_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _starts_word(text, start) and _NAME_AND_HOUSE_AFTER.match(text, end)
    return (match.end(), [("address", start, match.end())]) if match else (floor, [])


def _parse_german_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    house_number = _HOUSE_AFTER.match(text, end)
    street = house_number and _NAME_BEFORE.search(
        text, max(floor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (
        (house_number.end(), [("address", street.start(), house_number.end())])
        if street
        else (floor, [])
    )
