"""PII detectors: regex patterns for candidate spans, and keyword lists for the labellers.

All patterns are Java regular expressions. They use possessive quantifiers and match only from the
start of a character run, which keeps matching linear-time and avoids stack overflows on any input.
"""

from dataclasses import dataclass

from carbonloom.llm.expressions import let


@dataclass(frozen=True)
class Detector:
    """A ``pattern`` matching candidate spans of type ``kind``, with the labellers' voting rules.

    ``lead`` must match immediately before the span and is excluded from it. ``hint`` is a cheap
    prefilter; only texts that satisfy it are searched. A ``certain`` detector emits only
    well-formed matches, which are reported regardless of the votes.

    - The format labeller votes yes if ``well_formed``, otherwise no if ``malformed``. Both are SQL
      predicates over ``value`` and the preceding text, ``before``.
    - The gazetteer votes no if the span matches ``harmless``, otherwise yes if it matches
      ``listed``.
    - The context labeller votes yes if a keyword in ``cues`` appears shortly before the span.
    """

    kind: str
    pattern: str
    hint: str = "has_digit"
    lead: str = ""
    certain: bool = False
    well_formed: str = "false"
    malformed: str = "false"
    listed: str | None = None
    harmless: str | None = None
    cues: str | None = None


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Keywords indicating that the following number or code is not PII.
NON_PII_KEYWORDS = _regex_alternation(
    "version release build isbn issn doi order invoice serial commit checksum"
)

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = _regex_alternation("""
    Alejandro Alice Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Christopher
    Claire Daniel David Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Manuel
    Margaret Maria María Marie Mary Matthew Michael Michel Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang""")

# Capitalised words that start a sentence or greeting and are not part of the name that follows.
_NAME_PREFIX_WORDS = _regex_alternation(
    "Ask Call Contact Dear Frau Hello Herr Madame Miss Monsieur Señor Señora The"
)

# Words that mark a capitalised phrase as a non-person entity, such as an organisation or place.
_NON_PERSON_WORDS = _regex_alternation(
    "Avenue Company Foundation Institute License Limited Road Street University"
)

_STREET_TYPES = _regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
_MAIL_PROVIDERS = _regex_alternation(
    "aol gmail gmx hotmail icloud mail outlook proton yahoo"
)
_PLACEHOLDERS = _regex_alternation(
    "changeme dummy example placeholder redacted xxxxxx your_"
)

# Documented access key prefixes, and issuer prefixes of the major card networks.
_KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ASIA gh[opsu]_ glpat- sk- sk_live_ xox[abp]-"
)
_CARD_ISSUER_PATTERN = r"^(?:2[2-7]|3[47]|4|5[1-5]|6[025])"

_EMAIL_KEYWORDS = _regex_alternation("e-?mail contact write kontakt courriel correo")
_IP_KEYWORDS = _regex_alternation("ip ipv6 host client address")
_CARD_KEYWORDS = _regex_alternation(
    "card visa mastercard amex kreditkarte carte tarjeta"
)
_ACCOUNT_KEYWORDS = _regex_alternation("iban account konto compte cuenta")
_PHONE_KEYWORDS = _regex_alternation(
    "call fax mobile phone tel telephone telefon téléphone teléfono"
)
_SECRET_KEYWORDS = _regex_alternation(
    "apikey bearer key passwd password passwort pwd secret token contraseña"
)

_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_EXPR = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

# IBAN checksum: after moving the first four characters to the end, the value mod 97 must be 1.
_IBAN_CHECK_EXPR = """aggregate(
    split(replace(substr(value, 5) || left(value, 4), ' '), ''), 0,
    (rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"""


def _is_card(min_digits: int) -> str:
    check_expr = f"if(length(digits) BETWEEN {min_digits} AND 19, {_LUHN_SUM_EXPR} % 10 = 0, false)"
    return let("digits", _DIGITS_EXPR, check_expr)


DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
        certain=True,
        well_formed="true",
        listed=f"@{_MAIL_PROVIDERS}",
        cues=_EMAIL_KEYWORDS,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        certain=True,
        well_formed=rf"value RLIKE r'^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$'",
        harmless=r"^(?:0|127|255)\.",
        cues=_IP_KEYWORDS,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=True,
        well_formed=_is_card(16),
        listed=_CARD_ISSUER_PATTERN,
        cues=_CARD_KEYWORDS,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="contains(text, '+')",
        certain=True,
        well_formed=f"length({_DIGITS_EXPR}) BETWEEN 8 AND 15",
        cues=_PHONE_KEYWORDS,
    ),
    Detector(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint="contains(text, '[at]') OR contains(text, '(at)')",
        well_formed="true",
        listed=_MAIL_PROVIDERS,
        cues=_EMAIL_KEYWORDS,
    ),
    Detector(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        hint="has_digit AND contains(text, ':')",
        well_formed="contains(value, '::') OR size(split(value, ':')) = 8",
        malformed="true",
        cues=_IP_KEYWORDS,
    ),
    Detector(
        "card",
        r"\d(?<!\w\d)\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{4,5})(?!\w)",
        well_formed=_is_card(14),
        malformed="true",
        listed=_CARD_ISSUER_PATTERN,
        harmless=r"^[01789]",
        cues=_CARD_KEYWORDS,
    ),
    # A card-length number that fails the Luhn check is a mistyped card number or an account number.
    Detector(
        "account",
        r"\d(?<![\w.,-]\d)\d{15}(?!\w|[.,]\d)",
        well_formed=rf"before NOT RLIKE r'(?i){NON_PII_KEYWORDS}\W*+\z'",
        harmless=r"^(\d)\1{7}",
        cues=_ACCOUNT_KEYWORDS,
    ),
    Detector(
        "phone",
        r"(?=[+(\d])(?<![\w+.-])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{6,8})(?![\w-])",
        well_formed=r"value RLIKE r'[+(]|^\d{3}([.-])\d{3}\1|^0\d '",
        harmless=r"^(?:\+?1\D?)?\(?8(?:00|66|77|88)",
        cues=_PHONE_KEYWORDS,
    ),
    Detector(
        "ssn",
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        hint="has_digit AND contains(text, '-')",
        well_formed="value NOT RLIKE '^(?:000|666|9)|-00-|-0000'",
        malformed="true",
        cues=_regex_alternation("ssn security"),
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        well_formed=_IBAN_CHECK_EXPR,
        malformed="true",
        listed=f"^{_regex_alternation('AT BE CH DE ES FR GB IE IT LU NL PL PT')}",
        cues=_ACCOUNT_KEYWORDS,
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[a-zA-Z_-]*+\d|AKIA|ASIA)[\w-]++",
        hint="has_digit OR contains(text, 'AKIA') OR contains(text, 'ASIA')",
        listed=f"^{_KEY_PREFIXES}",
        cues=_SECRET_KEYWORDS,
    ),
    Detector(
        "secret",
        r"[^\s\x22\x27,;]{6,}+",
        hint="contains(text, '=') OR contains(text, ':')",
        lead=rf"[=:](?<=(?i:{_SECRET_KEYWORDS})[\x22\x27]? ?.) ?[\x22\x27]?",
        well_formed=r"value RLIKE r'\d' AND value RLIKE '[A-Za-z]'",
        malformed=r"value RLIKE r'^\p{L}++\.?$|^[$<{]'",
        listed=f"^{_KEY_PREFIXES}",
        harmless=f"(?i){_PLACEHOLDERS}",
        cues=_SECRET_KEYWORDS,
    ),
    Detector(
        "birthday",
        r"\d(?<![\w./-]\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)",
        cues=_regex_alternation("birth birthday born dob geboren née? nacimiento"),
    ),
    Detector(
        "address",
        rf"\d(?<![\w.-]\d)\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? {_STREET_TYPES}\b",
        listed=f"{_STREET_TYPES}$",
        cues=_regex_alternation("address lives resides"),
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_NAME_PREFIX_WORDS} )\p{{Lu}}\p{{Ll}}{{2,}}+"
        r"(?: \p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?){1,2}",
        hint="true",
        malformed=r"value RLIKE r'^(\S++) \1\b'",
        listed=f"{_GIVEN_NAMES} ",
        harmless=_NON_PERSON_WORDS,
        cues=_regex_alternation(
            "dear dr frau herr madame miss monsieur mr mrs ms name prof señora? signed"
        ),
    ),
)
