"""PII detection rules: patterns for certain matches, broader candidate patterns, and labeling functions for both.

A labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain. Individual functions may be noisy.
"""

import ipaddress
from collections.abc import Callable
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "name", "address")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return regex.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _has_valid_octets(address: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in address.split(".")
    )


class Pattern(NamedTuple):
    """A regex for one PII kind. If it has a group named `span`, that group is extracted instead of the full match."""

    kind: str
    expression: str
    # Stops a backtracking engine from retrying inside a character run after failing at its start.
    guard: str = ""
    accepts: Callable[[str], bool] = bool
    overlaps_itself: bool = False


# Matches of these patterns are always treated as PII.
CERTAIN_PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    Pattern("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "(?<![0-9])", _has_valid_octets),
    Pattern(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        accepts=lambda text: 16 <= len(digits := extract_digits(text)) <= 19
        and passes_luhn(digits),
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        accepts=lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
)

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}+"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Way"
)
_KEY_PREFIXES = "AKIA|ghp_|gho_|glpat-|sk-|sk_live_|xox[bp]-"
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"

# Matches of these patterns are scored by the labeling functions and the classifier.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"[\p{{L}}0-9._%+-]+{_AT}[\p{{L}}0-9-]+(?:{_DOT}[\p{{L}}0-9-]+)+",
        r"(?<![\p{L}0-9._%+-])",
    ),
    Pattern("ip", r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
    Pattern("card", r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})\b"),
    Pattern("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    Pattern(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|\b)[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b|\b[0-9]{7,12}\b",
    ),
    Pattern(
        "secret",
        rf"""(?i:{_SECRET_NAMES})["']? ?[:=] ?["']?(?P<span>[A-Za-z0-9_+/=-]{{8,}})""",
    ),
    Pattern("secret", rf"\b(?:{_KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}"),
    Pattern(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{1,3}} (?:{_STREET_SUFFIXES})\b",
    ),
    Pattern(
        "name",
        rf"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? (?P<span>{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD})?)",
    ),
    Pattern(
        "name", f"{_CAPITALIZED_WORD} {_CAPITALIZED_WORD}", r"\b", overlaps_itself=True
    ),
)

# Standard formats for each PII kind.
_STANDARD_FORMATS = {
    "email": rf".+{_AT}.+{_DOT}\p{{L}}{{2,}}",
    "ip": r"\d{1,3}(\.\d{1,3}){3}|\w{4}:.*",
    "card": r"\d{4}([ .-]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})",
    "phone": r"\+.+|\(\d+\) ?\d{3,4}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d([ .]\d\d){4}|0\d{2,4}[ /-]\d{6,8}",
    "ssn": r".+",
    "secret": r".{20,}",
    "address": r".+",
}

# Common false positives for each kind: dates, year ranges, amounts, placeholders, times and file names.
_FALSE_POSITIVE_PATTERNS = {
    "email": r".+\.(png|jpe?g|gif|svg|\d+)",
    "ip": r"\d\d?:\d\d:\d\d|(\w\w:){5}\w\w",
    "card": r"(\d)(\D?\1)+|((19|20)\d\d\D?)+",
    "phone": r"(19|20)\d\d(\D\d\d){1,4}|\d\d\D\d\d\D\d{2,4}|([12]\d{3}\D?){2,}|\d+\.\d+|\d{2,3}([ .]\d{3})+|.{,6}",
    "secret": r"(?i).*(example|changeme|placeholder|your|xxxx).*",
    "name": r"(\w+) \1",
}

# Gazetteers: common given names in English, French, German and Spanish; capitalised words that are not person names;
# common top-level domains; and the number prefixes of the major card networks.
GIVEN_NAMES = frozenset(
    """alejandro alice ana andrea andreas anna anne antonio barbara carlos carmen catherine charles christine claire
    daniel david elena elizabeth emily emma françois george hans helen isabel isabelle james jane javier jean jennifer
    jessica john jonas josé joseph juan julia jürgen karen klaus laura linda lisa louis lucía luis manuel margaret maria
    maría marie mark martin mary matthew michael michel miguel monika nancy nathalie nicolas oliver olivia pablo
    patricia paul peter philippe pierre richard robert sabine sandra sarah sophie stefan susan thomas ursula william
    wolfgang""".split()
)
NAME_STOPWORDS = frozenset(
    """a an and avenue bay church city college company county dear hotel in institute island lake license of park river
    road saint san school square st street the this university""".split()
)
MAIL_DOMAINS = frozenset(
    "at au be ca ch co com de edu es eu fr gov info io it jp mx net nl org uk us".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context keywords that typically precede each PII kind, and keywords that typically precede false positives.
CUES = {
    "email": "contact e-mail email mail mailto write",
    "ip": "address client host ip ipv6 server",
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono telephone téléphone",
    "ssn": "security social ssn",
    "secret": "api_key apikey bearer key passwd password pwd secret token",
    "name": "dear dr frau herr mme mr mrs ms name patient prof regards signed sincerely sr sra",
    "address": "address deliver live lives resides ship",
}
NEGATIVE_CUES = frozenset(
    "build checksum invoice isbn order part ref serial sku timestamp tracking version".split()
)


class Candidate(NamedTuple):
    """A text span that may be PII, with the lowercased context words `before` and `after` it."""

    kind: str
    start: int
    end: int
    is_certain: bool
    text: str
    before: list[str]
    after: list[str]


def usual_form(candidate: Candidate) -> int:
    """Return 1 if the candidate matches a standard format for its kind, else 0."""
    return int(
        candidate.kind in _STANDARD_FORMATS
        and bool(regex.fullmatch(_STANDARD_FORMATS[candidate.kind], candidate.text))
    )


def look_alike(candidate: Candidate) -> int:
    """Return -1 if the candidate matches a known false positive pattern, else 0."""
    return -int(
        candidate.kind in _FALSE_POSITIVE_PATTERNS
        and bool(
            regex.fullmatch(_FALSE_POSITIVE_PATTERNS[candidate.kind], candidate.text)
        )
    )


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


def validity(candidate: Candidate) -> int:
    """Return 1 if the candidate passes the validator for its kind, -1 if it fails, or 0 if there is no validator."""
    validators = {
        "ip": _is_ip_address,
        "card": lambda text: len(digits := extract_digits(text)) >= 13
        and passes_luhn(digits),
        "ssn": lambda text: not regex.search(r"^(000|666|9)|-00-|-0000", text),
        "secret": lambda text: regex.search(r"\d", text)
        and regex.search(r"[A-Za-z]", text)
        and len(set(text)) >= 6,
    }
    return (
        0
        if candidate.kind not in validators
        else 1 if validators[candidate.kind](candidate.text) else -1
    )


def listed(candidate: Candidate) -> int:
    """Return 1 if the candidate's given name, prefix or top-level domain is in a gazetteer.

    Unlisted cards and multi-word names get -1; everything else gets 0.
    """
    words = regex.findall(r"\w+", candidate.text.lower()) or [""]
    match candidate.kind:
        case "name":
            return 1 if words[0] in GIVEN_NAMES else -(len(words) > 1)
        case "card":
            return 1 if words[0].startswith(CARD_PREFIXES) else -1
        case "email":
            return int(words[-1] in MAIL_DOMAINS)
        case "secret":
            return int(bool(regex.match(_KEY_PREFIXES, candidate.text)))
    return 0


def listed_otherwise(candidate: Candidate) -> int:
    """Return -1 if a name candidate contains a stopword (a place, institution or common word), else 0."""
    return -int(
        candidate.kind == "name"
        and not NAME_STOPWORDS.isdisjoint(candidate.text.lower().split())
    )


def cue(candidate: Candidate) -> int:
    """Return 1 if the preceding context contains a keyword for the candidate's kind, else 0."""
    return int(not set(CUES[candidate.kind].split()).isdisjoint(candidate.before))


def counter_cue(candidate: Candidate) -> int:
    """Return -1 if the context before a numeric candidate suggests a non-PII number, such as an ISBN, else 0."""
    return -int(
        candidate.kind in ("ip", "card", "phone", "ssn")
        and not NEGATIVE_CUES.isdisjoint(candidate.before)
    )


LABELERS = (
    usual_form,
    look_alike,
    validity,
    listed,
    listed_otherwise,
    cue,
    counter_cue,
)
