"""Linear-time detection and format-preserving pseudonymisation of email addresses of any length or script."""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import regex

from rosterflow.llm.feistel import Feistel

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
# Match backwards from the @. Text in a script without spaces can directly precede a Latin local part, so stop there.
_LOCAL_PART = regex.compile(
    rf"(?r)(?=\w)(?:(?!{_UNSPACED}(?:[A-Za-z]|[0-9]{{5}}))[\w.%+'’-])+"
)
_AT_DOMAIN = regex.compile(r"@[\w-][\w.-]*+")
_LAST_LABEL = regex.compile(
    r"(?r)\.(?=(xn--[A-Za-z0-9-]+|[A-Za-z]{2,}|[\p{L}\p{M}]{2,}))"
)
_SYMBOL = regex.compile(r"[^\W\p{Pc}\p{Cf}]")

_COMMON_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)
_ALPHABET_OF = {
    symbol: alphabet for alphabet in _COMMON_ALPHABETS for symbol in alphabet
}
_MIN_ALPHABET_SIZE = 4


def find_address_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address."""
    end = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        tld_match = _LAST_LABEL.search(domain_match[0].partition("..")[0])
        if tld_match and (
            local_match := _LOCAL_PART.match(text, end, domain_match.start())
        ):
            yield local_match.start(), (end := domain_match.start() + tld_match.end(1))


def pseudonymise_address(address: str, cipher: Feistel) -> str:
    """Encrypt the local part and each domain label except the TLD, preserving script and case."""

    def encrypt_part(part: str, tweak: str) -> str:
        symbols = [_to_reversible_lower(symbol) for symbol in _SYMBOL.findall(part)]
        encrypted = iter(
            cipher.symbols(symbols, [alphabet_of(symbol) for symbol in symbols], tweak)
        )
        return _SYMBOL.sub(
            lambda match: (
                next(encrypted)
                if match[0] == _to_reversible_lower(match[0])
                else next(encrypted).upper()
            ),
            part,
        )

    local_part, domain = address.split("@")
    *labels, tld = domain.split(".")
    return f"{encrypt_part(local_part, 'mailbox')}@{'.'.join(encrypt_part(label, 'domain') for label in labels)}.{tld}"


def alphabet_of(symbol: str) -> str:
    """Return the substitution alphabet for a lowercase or caseless symbol. Rare alphabets are built lazily."""
    if symbol not in _ALPHABET_OF:
        _ALPHABET_OF.update(
            {
                symbol: alphabet
                for alphabet in _build_rare_alphabets()
                for symbol in alphabet
            }
        )
    return _ALPHABET_OF[symbol]


def _build_rare_alphabets() -> list[str]:
    """Build alphabets by script (first word of the Unicode name) and category, merging any too small to mask well."""
    groups = defaultdict(list)
    merged_groups = defaultdict(list)
    common_chars = "".join(_COMMON_ALPHABETS)
    all_chars = "".join(map(chr, [*range(0x40000), *range(0xE0000, 0xE1000)]))
    unspaced_chars = set(regex.findall(_UNSPACED, all_chars))
    for symbol in _SYMBOL.findall(all_chars):
        if symbol == _to_reversible_lower(symbol) and symbol not in common_chars:
            category = unicodedata.category(symbol)
            has_uppercase = (
                symbol == _to_reversible_lower(symbol.upper()) != symbol.upper()
            )
            script = unicodedata.name(symbol, "").partition(" ")[0]
            groups[
                (category[0], has_uppercase, symbol in unspaced_chars),
                script,
                category,
                len(symbol.encode()),
            ].append(symbol)
    for key, symbols in groups.items():
        merged_groups[key if len(symbols) >= _MIN_ALPHABET_SIZE else key[0]] += symbols
    return ["".join(symbols) for symbols in merged_groups.values()]


def _to_reversible_lower(symbol: str) -> str:
    """Lowercase a symbol if the conversion round-trips; otherwise return it unchanged."""
    return (
        symbol.lower()
        if len(symbol.lower()) == 1 and symbol.lower().upper() == symbol
        else symbol
    )
