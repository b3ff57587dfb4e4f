"""PII candidate patterns and their regex, gazetteer and context labeling functions."""

from typing import NamedTuple

from gridgauge.llm.spans import SpanPattern

NEVER, OTHERWISE = "(?!)", ""


class LabelingFunction(NamedTuple):
    """Votes on a span by matching regexes against its ``value``, ``before`` or ``after`` field."""

    name: str
    looks_at: str
    accepts: str = NEVER
    rejects: str = NEVER


class CandidateFamily(NamedTuple):
    """A high-recall pattern for one kind of PII, and the labelers that vote on its matches."""

    search: SpanPattern
    labelers: tuple[LabelingFunction, ...]


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given and family names in several languages, and other indicator words.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth "
    "Emily Emma Fatima Francisco Hans James Jane Jean Jennifer Jessica João John José Joseph Juan "
    "Julia Laura Linda Lucas Luis Maria María Marie Mary Michael Mohammed Olivia Patricia Paul "
    "Pedro Peter Pierre Priya Richard Robert Sarah Sofia Sophie Susan Thomas Wei William"
)
_FAMILY_NAMES = _any_of(
    "Ali Anderson Bernard Brown Chen Costa Davis Doe Dubois Fernández Fischer Garcia García "
    "González Johnson Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Moreau Müller "
    "Nguyen Oliveira Patel Pereira Rodríguez Rossi Santos Schmidt Schneider Silva Singh Smith "
    "Souza Taylor Wang Weber Williams Wilson Zhang"
)
_TITLES = _any_of("Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra")
_STREETS = _any_of("Street Avenue Road Boulevard Lane Drive Court Place St Ave Rd Blvd")
_PLACE_AND_ORG_WORDS = _any_of(
    "Airport Avenue Bank City College Company Corporation County Foundation Hospital Inc "
    "Institute License Ltd Museum Park River Road School States Street University"
)
_MAIL_HOSTS = _any_of("gmail gmx hotmail icloud mail outlook proton yahoo")
_CALLING_CODES = _any_of("1 7 31 33 34 39 44 49 52 55 61 81 86 91 351")
_CARD_ISSUERS = _any_of("4 34 37 51 52 53 54 55 6011")
_GREETINGS = _any_of("Ask Call Contact Dear Email Hello Hi Meet Patient Thanks")

_PRODUCT_CODE_LABELER = LabelingFunction(
    "product_context",
    "before",
    rejects=r"(?i)\b"
    + _any_of("build invoice isbn order part serial sku tracking version")
    + r"(?: number| no| id)?\W{0,4}$",
)
_REPEATED_DIGITS_LABELER = LabelingFunction(
    "filler_digits", "value", rejects=r"^\D*+(\d)(?:\D*+\1)++\D*+$"
)


def _make_context_labeler(keywords: str, reach: int = 20) -> LabelingFunction:
    return LabelingFunction(
        "cue_context", "before", rf"(?i)\b{_any_of(keywords)}\b[^.!?\n]{{0,{reach}}}$"
    )


def _make_format_labeler(pattern: str) -> LabelingFunction:
    return LabelingFunction("usual_shape", "value", pattern, OTHERWISE)


# Patterns match a candidate's first character before the lookbehind, which is much faster.
_FIRST_DIGIT_PATTERN = r"[0-9](?<![\w.-].)"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"

FAMILIES = {
    "mailbox": CandidateFamily(
        SpanPattern(
            r"(?<![\p{L}\d_.%+-])[\p{L}\d_.%+-]++(?:@| ?[\[(]at[\])] ?)"
            r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
            marks=("@", "at]", "at)"),
        ),
        (
            _make_format_labeler(r"(?:\.|dot[\])] ?)[A-Za-z]{2,}$"),
            LabelingFunction(
                "known_host", "value", rf"(?i)(?:@|at[\])] ?){_MAIL_HOSTS}"
            ),
            LabelingFunction(
                "file_name", "value", rejects=r"@\dx\.|\.(?:css|gif|jpe?g|js|png|svg)$"
            ),
            _make_context_labeler("contact e-?mail mail reach write"),
        ),
    ),
    "telephone": CandidateFamily(
        # Match four groups of four digits whole, or three of them would look like a phone number.
        SpanPattern(
            r"[+(0-9](?<![\w.-].)(?:\d{3}(?: \d{4}){3}|(?:[ ().-]{0,2}+[0-9]){6,14})(?!\w|[.-]\d)"
        ),
        (
            _make_format_labeler(
                r"^(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,5}[ .-]\d{4}$"
                r"|^\+(?:[ .-]?\d){8,15}$|^0\d(?:[ .]\d\d){4}$"
            ),
            LabelingFunction(
                "known_calling_code", "value", rf"^\+{_CALLING_CODES}[ .(-]"
            ),
            _make_context_labeler("call cell fax mobile phone tel telefon telephone"),
            _PRODUCT_CODE_LABELER,
            _REPEATED_DIGITS_LABELER,
        ),
    ),
    "account": CandidateFamily(
        SpanPattern(
            _FIRST_DIGIT_PATTERN + r"\d{3}(?:\d{9,15}|(?:[ -]\d{4,6}){2,3})(?!\w)"
        ),
        (
            _make_format_labeler(
                r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$|^3[47]\d\d([ -]?)\d{6}\2\d{5}$"
            ),
            LabelingFunction("known_issuer", "value", f"^{_CARD_ISSUERS}"),
            _make_context_labeler("account amex card mastercard visa"),
            _PRODUCT_CODE_LABELER,
            _REPEATED_DIGITS_LABELER,
        ),
    ),
    "identity": CandidateFamily(
        SpanPattern(
            _FIRST_DIGIT_PATTERN + r"\d\d(?:-\d\d-\d{4}|\.\d{3}\.\d{3}-\d\d)(?![\w-])",
            marks="-",
        ),
        (
            _make_format_labeler(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)|^\d{3}\."),
            _make_context_labeler("cpf security ssn taxpayer"),
            _PRODUCT_CODE_LABELER,
            _REPEATED_DIGITS_LABELER,
        ),
    ),
    "address": CandidateFamily(
        SpanPattern(_FIRST_DIGIT_PATTERN + rf"\d{{0,4}}+(?: {_NAME_PATTERN}){{2,4}}\b"),
        (
            LabelingFunction("known_street_type", "value", rf" \p{{L}}++ {_STREETS}\b"),
            _make_context_labeler("address deliver lives living resides ship", reach=8),
            _PRODUCT_CODE_LABELER,
        ),
    ),
    "person": CandidateFamily(
        SpanPattern(
            rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++(?<!{_GREETINGS})(?:(?<={_TITLES})\.)?"
            rf"(?: \p{{Lu}}\.)?(?: {_NAME_PATTERN}){{1,2}}\b"
        ),
        (
            LabelingFunction("title", "value", rf"^{_TITLES}\b"),
            LabelingFunction("known_given_name", "value", rf"\b{_GIVEN_NAMES} "),
            LabelingFunction("known_family_name", "value", rf" {_FAMILY_NAMES}$"),
            LabelingFunction(
                "place_or_body", "value", rejects=rf"\b{_PLACE_AND_ORG_WORDS}\b"
            ),
            LabelingFunction("repeated_word", "value", rejects=r"\b(\p{L}++) \1\b"),
            _make_context_labeler(
                r"contact dear name name\x20is patient regards signed sincerely",
                reach=2,
            ),
        ),
    ),
}
